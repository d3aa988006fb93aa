"""Numeric conversions that behave the same under ANSI mode."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rounded_decimal(c: Column | str, precision: int, scale: int) -> Column:
    """Round half up to ``scale`` places as ``decimal(precision, scale)``.

    Casting a double to a decimal rounds half up on its shortest decimal
    form, so 0.285 becomes 0.29, which is what an accountant expects.
    """
    return _col(c).cast(DecimalType(precision, scale))


def money(c: Column | str) -> Column:
    """An amount rounded half up to cents, as ``decimal(18,2)``."""
    return rounded_decimal(c, 18, 2)


def whole_number(c: Column | str, type_name: str = "int") -> Column:
    """The whole-number value of a double or numeric text, NULL if not a number.

    Text such as ``'1.0'`` is not a valid integer literal, so the value goes
    through ``double`` first and is then truncated to the integer type.
    """
    return _col(c).try_cast("double").try_cast(type_name)


def safe_divide(a: Column | str, b: Column | str) -> Column:
    """Division that yields NULL instead of failing on a zero divisor."""
    return F.try_divide(_col(a), _col(b))


def conform(df, mapping: dict[str, tuple[str, str]]):
    """Rename, cast and select in one projection.

    ``mapping`` is {output name: (input column, Spark type)}. Casts go
    through ``try_cast`` so a malformed value becomes NULL instead of
    failing the load; integer targets take the whole-number value of
    numeric text such as '1.0'.
    """
    cols = []
    for out, (src, type_name) in mapping.items():
        if type_name in ("int", "bigint", "smallint", "tinyint"):
            cols.append(whole_number(src, type_name).alias(out))
        else:
            cols.append(_col(src).try_cast(type_name).alias(out))
    return df.select(*cols)
