"""Row-level cleaning: required values and defaults."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def drop_missing(df: DataFrame, cols: Sequence[str], empty: bool = True) -> DataFrame:
    """Drop rows whose required columns are NULL (or, with ``empty``, empty
    text)."""
    out = df.dropna(subset=list(cols))
    if empty:
        for c in cols:
            if dict(df.dtypes)[c] == "string":
                out = out.where(F.col(c) != "")
    return out


def fill_missing(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """A default per column for NULL."""
    return df.fillna(dict(defaults))
