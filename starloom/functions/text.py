"""Text expressions: blanks, widths, concatenation, hashing, regex groups."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space: space, tab, line feed, vertical tab, form feed, return.
ASCII_SPACE_CLASS = "[ \\t\\n\\x0B\\f\\r]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c: Column | str) -> Column:
    """NULL for empty or all-white-space text, the text unchanged otherwise."""
    c = _col(c)
    return F.when(~c.rlike(f"^{ASCII_SPACE_CLASS}*$"), c)


def truncate_chars(c: Column | str, width: int) -> Column:
    """Cut text to at most ``width`` characters."""
    return F.substring(_col(c), 1, width)


def str_concat(*cols: Column | str) -> Column:
    """SQL concatenation: any NULL part makes the result NULL."""
    return F.concat(*[_col(c) for c in cols])


def hash_key(*cols: Column | str, sep: str | None = "|") -> Column:
    """Lower-case hex MD5 of the parts joined by ``sep``.

    With ``sep=None`` the parts are concatenated without a separator, which
    can collide ('1' + '23' = '12' + '3'); a separator avoids that. With a
    separator, NULL parts count as a NUL character, so (x, NULL) and (NULL, x)
    get different keys.
    """
    parts = [_col(c).cast("string") for c in cols]
    if sep is None:
        text = F.concat(*parts)
    else:
        text = F.concat_ws(sep, *[F.coalesce(p, F.lit("\x00")) for p in parts])
    return F.md5(text)


def regex_groups(c: Column | str, pattern: str, names: list[str]) -> dict[str, Column]:
    """Capture groups of ``pattern`` as named columns, NULL when it does not match."""
    c = _col(c)
    matched = c.rlike(pattern)
    return {
        name: F.when(matched, F.regexp_extract(c, pattern, i + 1))
        for i, name in enumerate(names)
    }
