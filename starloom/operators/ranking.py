"""Top-k and maxima with ties.

``top_k`` is a sort with a limit, which Spark runs as a per-partition top-k
followed by a merge of k rows per partition, never a full sort in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The best ``k`` rows by ``order``; give a total order so ties are stable."""
    return df.orderBy(*order).limit(k)


def top_with_ties(df: DataFrame, measure: str) -> DataFrame:
    """Every row whose ``measure`` equals the maximum.

    The maximum is one row, so joining it is a broadcast of a single value.
    """
    best = df.agg(F.max(measure).alias("_best"))
    return df.join(F.broadcast(best), F.col(measure) == F.col("_best")).drop("_best")
