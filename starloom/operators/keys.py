"""Dense, repeatable surrogate keys without a single-task window.

A global ``row_number()`` runs in one task, and ``monotonically_increasing_id``
alone leaves gaps that depend on partitioning. Here the distinct natural
keys are range-partitioned and sorted, each row gets its position inside
its partition, and the partition sizes (one small row per partition) give
the offsets. The numbered rows are checkpointed first, so the positions and
the partition sizes come from the same materialised data even if a task is
retried. The result depends only on the set of natural keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.session import cut_lineage

_LOW_BITS = (1 << 33) - 1


def dense_keys(
    df: DataFrame, natural: str, out: str, start: int = 1
) -> DataFrame:
    """One row per distinct non-NULL ``natural`` value with ``out`` numbering
    them ``start``, ``start + 1``, ... in ascending order, without gaps."""
    ids = df.select(natural).where(F.col(natural).isNotNull()).distinct()
    # orderBy range-partitions and sorts; the id then encodes
    # (partition index << 33) + position within the partition.
    positioned = cut_lineage(
        ids.orderBy(natural).withColumn("_mid", F.monotonically_increasing_id())
    )
    sizes = positioned.groupBy(F.shiftright("_mid", 33).alias("_part")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    # One row per partition: a bounded table, safe to order in one task and
    # to broadcast.
    offsets = sizes.select(
        "_part",
        F.coalesce(
            F.sum("_n").over(
                Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("_offset"),
    )
    joined = positioned.join(
        F.broadcast(offsets), F.shiftright(positioned["_mid"], 33) == offsets["_part"]
    )
    return joined.select(
        natural,
        (F.col("_offset") + F.col("_mid").bitwiseAND(F.lit(_LOW_BITS)) + F.lit(start))
        .cast("long")
        .alias(out),
    )


def extend_keys(
    existing: DataFrame, df: DataFrame, natural: str, key: str
) -> DataFrame:
    """Keep ``existing`` keys and number unseen natural values from the stored
    maximum plus one, in ascending order."""
    # One scalar, the stored maximum, comes back to the driver.
    top = existing.agg(F.max(key)).first()[0] or 0
    unseen = (
        df.select(natural)
        .where(F.col(natural).isNotNull())
        .distinct()
        .join(existing.select(natural), natural, "left_anti")
    )
    fresh = dense_keys(unseen, natural, "_k", start=1)
    fresh = fresh.select(natural, (F.col("_k") + F.lit(top)).cast("long").alias(key))
    return existing.select(natural, key).unionByName(fresh)
