"""Date and time expressions: epochs, day offsets, calendar parts, keys.

All results assume the session time zone is UTC (see ``build_session``).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def from_epoch_millis(c: Column | str, whole_seconds: bool = False) -> Column:
    """Timestamp from epoch milliseconds.

    With ``whole_seconds`` the fraction is dropped (floor to the second), as
    an interval added to the epoch in whole seconds would.
    """
    ms = _col(c).cast("long")
    if whole_seconds:
        ms = ms - F.pmod(ms, F.lit(1000))
    return F.timestamp_millis(ms)


def from_day_offset(c: Column | str, epoch: str = "1960-01-01") -> Column:
    """Date ``epoch`` plus ``c`` days; ``c`` may be a double."""
    return F.date_add(F.lit(epoch).cast("date"), _col(c).cast("int"))


def parse_datetime(c: Column | str, fmt: str, as_date: bool = False) -> Column:
    """Parse text with a datetime pattern; NULL when it does not parse."""
    ts = F.try_to_timestamp(_col(c), F.lit(fmt))
    return F.to_date(ts) if as_date else ts


def date_parts(c: Column | str) -> dict[str, Column]:
    """Hour, day of month, ISO week, month, quarter and calendar year."""
    c = _col(c)
    return {
        "hour": F.hour(c),
        "day": F.dayofmonth(c),
        "week": F.weekofyear(c),
        "month": F.month(c),
        "quarter": F.quarter(c),
        "year": F.year(c),
    }


def weekday(c: Column | str, style: str = "name") -> Column:
    """Day of week in one of four conventions.

    ``name`` gives 'Sunday'; ``sunday1`` gives Sunday = 1 .. Saturday = 7;
    ``sunday0`` gives Sunday = 0 .. Saturday = 6; ``iso`` gives Monday = 1 ..
    Sunday = 7.
    """
    c = _col(c)
    if style == "name":
        return F.date_format(c, "EEEE")
    if style == "sunday1":
        return F.dayofweek(c)
    if style == "sunday0":
        return F.dayofweek(c) - 1
    if style == "iso":
        return F.weekday(c) + 1
    raise ValueError(f"unknown weekday style {style!r}")


def date_key(c: Column | str) -> Column:
    """Integer key such as 20180204 (pattern ``yyyyMMdd``, not day-of-year)."""
    return F.date_format(_col(c), "yyyyMMdd").cast("int")


def load_date(as_of: _dt.date | str | None = None) -> Column:
    """The date of the load: a fixed date when given, else today."""
    if as_of is None:
        return F.current_date()
    return F.lit(str(as_of)).cast("date")
