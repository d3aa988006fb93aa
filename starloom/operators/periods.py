"""Dated periods of a value that changes over time, kept up to date.

A period is a longest run of consecutive events of one key with equal values.
Runs are found in two steps: first within short slices of time, then over the
much shorter list of runs. No window so ever holds all events of a key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.session import scratch_path


def _runs(df: DataFrame, within: Sequence[str], value: str, order: Sequence[str]) -> DataFrame:
    """Neighbours of equal ``value`` by ``order`` as one row each: the first
    of them, with the ``events`` of all. One sort serves every step."""
    window = Window.partitionBy(*within).orderBy(*order)
    upto = F.sum("events").over(window.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    starts = (F.row_number().over(window) == 1) | ~F.lag(value).over(window).eqNullSafe(F.col(value))
    firsts = df.select(
        "*", starts.alias("_starts"), (upto - F.col("events")).alias("_before"),
        F.sum("events").over(Window.partitionBy(*within)).alias("_all"),
    ).where("_starts")
    until = F.coalesce(F.lead("_before").over(window), F.col("_all"))
    return firsts.withColumn("events", until - F.col("_before")).select(df.columns)


def value_periods(events: DataFrame, key: str, value: str, millis: str, order: Sequence[str], slice_millis: int = 3_600_000) -> DataFrame:
    """``key, period, value, valid_from, valid_to, is_current, events``.

    Events follow each other by ``millis`` (epoch milliseconds) and then
    ``order``; rows of a key that are equal in these are one event. A period
    is valid from its first event until the next period starts; the last one
    is current and has no end. NULL counts as a value of its own.
    """
    order = [millis, *order]
    sliced = events.select(key, value, *order, F.floor(F.col(millis) / slice_millis).alias("_slice"))
    # Dealt by slice before anything is sorted: no task then holds all events
    # of a busy key, nor a whole input split. The order in which copies are
    # found is also the one that the runs need.
    copies = Window.partitionBy(key, "_slice", *order).orderBy(value)
    single = sliced.repartition(key, "_slice").withColumn("_copy", F.row_number().over(copies)).where("_copy = 1")
    single = single.drop("_copy").withColumn("events", F.lit(1).cast("long"))
    runs = _runs(_runs(single, [key, "_slice"], value, order).drop("_slice"), [key], value, order)
    window = Window.partitionBy(key).orderBy(*order)
    start = F.timestamp_millis(millis)
    return runs.select(
        key, F.row_number().over(window).alias("period"), value,
        start.alias("valid_from"), F.lead(start).over(window).alias("valid_to"), "events",
    ).select(key, "period", value, "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current"), "events")


def merge_periods(
    batch: DataFrame, path: str, key: str, value: str, millis: str, order: Sequence[str], buckets: int = 64
) -> DataFrame:
    """Add a batch of events to the periods stored at ``path``; returns them.

    ``order`` identifies an event of the key, so an event that was loaded
    before counts once. Events are appended below ``path/events``, dealt over
    ``buckets`` by key. Then the periods of the keys in the batch, and of no
    others, are made anew from all their events, and only the buckets that
    hold such keys are written. Loads in any order and number give the same
    periods; a load that failed can be run again.
    """
    spark = batch.sparkSession
    events, periods = f"{path}/events", f"{path}/periods"
    bucket = F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")
    rows = batch.select(key, value, millis, *order, bucket.alias("bucket"))
    rows.hint("rebalance", "bucket").write.mode("append").partitionBy("bucket").parquet(events)
    touched = rows.select(key, "bucket").distinct()
    # At most one number per bucket comes back, to read only their folders.
    found = [r["bucket"] for r in touched.select("bucket").distinct().collect()]
    schema = rows.schema
    known = spark.read.schema(schema).parquet(events).where(F.col("bucket").isin(found))
    own = known.join(touched.select(key), key, "left_semi")
    made = value_periods(own, key, value, millis, order).withColumn("bucket", bucket)
    # Writing no rows creates the table on the first load and changes nothing later.
    made.limit(0).write.mode("append").partitionBy("bucket").parquet(periods)
    before = spark.read.schema(made.schema).parquet(periods).where(F.col("bucket").isin(found))
    made = made.unionByName(before.join(touched.select(key), key, "left_anti"))
    # The new rows read the folders that they replace, so they are set aside first.
    aside = scratch_path(spark, "periods")
    made.write.parquet(aside)
    rows = spark.read.schema(made.schema).parquet(aside)
    writer = rows.hint("rebalance", "bucket").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("bucket").parquet(periods)
    return spark.read.schema(made.schema).parquet(periods).drop("bucket")
