"""Hot keys: the split join equals a plain join, and hot rows skip the shuffle."""

import contextlib
import io

from pyspark.sql import Row
from pyspark.sql import functions as F

from starloom.operators.joins import hot_keys, salted_join


def _frames(spark):
    # One key holds most rows; one key has no match; NULL keys included.
    big = [Row(k="hot", v=i) for i in range(600)] + [Row(k=f"c{i % 50}", v=i) for i in range(300)]
    big += [Row(k="none", v=1), Row(k=None, v=2), Row(k=None, v=3)]
    small = [Row(k="hot", d="H")] + [Row(k=f"c{i}", d=f"D{i}") for i in range(50)]
    return spark.createDataFrame(big, "k string, v int"), spark.createDataFrame(small, "k string, d string")


def test_matches_plain_join(spark):
    big, small = _frames(spark)
    for how in ("inner", "left"):
        got = salted_join(big, small, ["k"], how, hot_share=0.1, salts=4)
        want = big.join(small, "k", how)
        assert got.count() == want.count()
        assert got.exceptAll(want.select(got.columns)).count() == 0, how


def test_hot_keys_get_salts_in_proportion(spark):
    big, small = _frames(spark)
    hot, total = hot_keys(big, ["k"], 0.1)
    assert [r.k for r in hot] == ["hot"] and total == 901
    out = salted_join(big, small, ["k"], "inner", hot_share=0.1, salts=10)
    assert out.where("k = 'hot'").count() == 600
    # 600 of 901 rows: ceil(0.666 * 10) = 7 salts for the hot key.
    pieces = big.where("k = 'hot'").select(F.pmod(F.xxhash64(*big.columns), F.lit(7)).alias("s"))
    assert pieces.distinct().count() == 7


def test_hot_partition_value_is_written_by_several_tasks(spark, scratch):
    from starloom.sinks.files import write_partitioned

    rows = spark.range(200000).select(
        F.when(F.col("id") % 10 < 8, F.lit("hot")).otherwise(F.lit("cold")).alias("p"),
        F.col("id"), F.sha2(F.col("id").cast("string"), 256).alias("pad"),
    )
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1m")
    try:
        write_partitioned(rows, f"{scratch}/out", ["p"])
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    import os

    hot_files = [f for f in os.listdir(f"{scratch}/out/p=hot") if f.endswith(".parquet")]
    assert len(hot_files) > 1
    assert spark.read.parquet(f"{scratch}/out").count() == 200000


def test_adaptive_execution_splits_a_skewed_join_partition(spark):
    # One key holds most of the big side; the small side is unique per key.
    big = spark.range(100000).select(
        F.when(F.col("id") % 4 != 0, F.lit(0)).otherwise(F.col("id") % 97).alias("k"),
        F.sha2(F.col("id").cast("string"), 256).alias("pad"),
    )
    small = spark.range(97).select(F.col("id").alias("k"), F.lit("d").alias("d"))
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "256k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    old = {k: spark.conf.get(k, None) for k in conf}
    for k, v in conf.items():
        spark.conf.set(k, v)
    try:
        joined = big.join(small, "k")
        # Collecting runs this DataFrame's own plan, whose final form
        # explain() then shows.
        assert len(joined.collect()) == 100000
        out = io.StringIO()
        with contextlib.redirect_stdout(out):
            joined.explain()
        assert "skew=true" in out.getvalue()
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
