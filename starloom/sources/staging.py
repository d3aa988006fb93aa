"""Cleansing of staged rows before they are loaded."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.text import blank_to_null, truncate_chars
from starloom.functions.time import from_epoch_millis


def stage_cleanse(
    df: DataFrame,
    widths: Mapping[str, int] | None = None,
    epoch_ms: Sequence[str] = (),
) -> DataFrame:
    """Empty and blank text becomes NULL, text is cut to its column width
    (in characters), and epoch-millisecond columns become timestamps."""
    widths = dict(widths or {})
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if f.name in epoch_ms:
            c = from_epoch_millis(c)
        elif f.dataType.simpleString() == "string":
            c = blank_to_null(c)
            if f.name in widths:
                c = truncate_chars(c, widths[f.name])
        cols.append(c.alias(f.name))
    return df.select(*cols)
