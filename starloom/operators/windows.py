"""Running counts over a user's history that stay balanced under skew.

A window partitioned by user alone sends every row of a user to one task,
and one user may hold a large share of an activity log. Here "how many
flagged rows of my key are at or after my time" is computed as two parts:

1. Inside fixed time buckets: a window partitioned by (key, bucket), ordered
   by time descending with a ``RANGE`` frame, so rows with equal time share
   one value. A heavy key is spread over its many buckets.
2. After the bucket: the flagged totals of the key's later buckets, from a
   small table with one row per (key, bucket), summed with a window per key
   (one row per bucket, so a key's group stays small).

The rows are shuffled once, on (key, bucket); the bucket totals are
aggregated from that same partitioning, and the small table of later totals
is the only other thing that moves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOUR_MS = 3_600_000


def _running_sum(
    df: DataFrame,
    by: Sequence[str],
    order_col: str,
    weight: Column,
    out: str,
    bucket_width: int,
    tie_breakers: Sequence[Column] | None,
) -> DataFrame:
    # Non-NULL stand-ins for the key (its text and a NULL flag) partition
    # the window and join the bucket totals back with plain equality, so the
    # rows keep the partitioning of their one shuffle.
    key_cols = []
    for i, k in enumerate(by):
        key_cols += [
            F.coalesce(F.col(k).cast("string"), F.lit("")).alias(f"_k{i}"),
            F.col(k).isNull().alias(f"_n{i}"),
        ]
    keys = [f"_{p}{i}" for i in range(len(by)) for p in ("k", "n")]
    rows = df.select(
        "*",
        *key_cols,
        F.floor(F.col(order_col) / F.lit(bucket_width)).alias("_bucket"),
        F.coalesce(weight, F.lit(0)).alias("_w"),
    )
    spec = Window.partitionBy(*keys, "_bucket")
    if tie_breakers is None:
        in_bucket = spec.orderBy(F.col(order_col).desc()).rangeBetween(
            Window.unboundedPreceding, Window.currentRow
        )
    else:
        in_bucket = spec.orderBy(F.col(order_col).desc(), *tie_breakers).rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
    rows = rows.withColumn("_in", F.sum("_w").over(in_bucket))
    totals = rows.groupBy(*keys, "_bucket").agg(F.sum("_w").alias("_tot"))
    later = Window.partitionBy(*keys).orderBy(F.col("_bucket").desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    after = totals.select(
        *keys, "_bucket", F.coalesce(F.sum("_tot").over(later), F.lit(0)).alias("_after")
    )
    joined = rows.join(after, [*keys, "_bucket"])
    return joined.select(*df.columns, (F.col("_in") + F.col("_after")).alias(out))


def running_sum_range(
    df: DataFrame,
    by: Sequence[str],
    order_col: str,
    weight: Column,
    out: str,
    bucket_width: int = HOUR_MS,
) -> DataFrame:
    """Add ``out``: the sum of ``weight`` over the rows of the same key whose
    ``order_col`` is greater than or equal to the row's, newest first; rows
    with equal order share one value (a range frame). ``order_col`` is
    numeric (for example epoch milliseconds); ``bucket_width`` is in its
    units. A NULL key is a key of its own."""
    return _running_sum(df, by, order_col, weight, out, bucket_width, None)


def running_sum_rows(
    df: DataFrame,
    by: Sequence[str],
    order_col: str,
    tie_breakers: Sequence[Column],
    weight: Column,
    out: str,
    bucket_width: int = HOUR_MS,
) -> DataFrame:
    """The same newest-first running sum with a row frame: rows with equal
    order get different values, settled by ``tie_breakers`` (which should
    make the order total). Balanced the same way as ``running_sum_range``."""
    return _running_sum(df, by, order_col, weight, out, bucket_width, list(tie_breakers))
