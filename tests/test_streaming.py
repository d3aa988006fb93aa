"""File-stream ingestion: each file once, across restarts."""

import os

from pyspark.sql import functions as F

from starloom.streaming import ingest
from tests.conftest import assert_same_rows


def test_ingests_the_table(spark, sf_mid):
    out = ingest.log_stream_ingest(spark, sf_mid)
    assert_same_rows(out, sf_mid, ingest.LOG_STREAM_INGEST_SQL)


def test_restart_takes_each_file_once(spark, sf_small, scratch):
    log = spark.read.parquet(f"{sf_small}/activity_log.parquet")
    src, target, cp = f"{scratch}/in", f"{scratch}/out", f"{scratch}/cp"
    cut = log.agg(F.percentile_approx("ts", 0.5)).first()[0]
    first, second = log.where(F.col("ts") < cut), log.where(F.col("ts") >= cut)
    first.coalesce(1).write.parquet(f"{src}/batch1")
    os.makedirs(f"{src}/flat", exist_ok=True)
    for name in os.listdir(f"{src}/batch1"):
        if name.endswith(".parquet"):
            os.rename(f"{src}/batch1/{name}", f"{src}/flat/day1.parquet")
    n1 = ingest.ingest_activity_files(spark, f"{src}/flat", target, cp).count()
    assert n1 == first.count()
    # A rerun with no new files adds nothing.
    assert ingest.ingest_activity_files(spark, f"{src}/flat", target, cp).count() == n1
    # A late file arrives; only it is taken.
    second.coalesce(1).write.parquet(f"{src}/batch2")
    for name in os.listdir(f"{src}/batch2"):
        if name.endswith(".parquet"):
            os.rename(f"{src}/batch2/{name}", f"{src}/flat/day2.parquet")
    out = ingest.ingest_activity_files(spark, f"{src}/flat", target, cp)
    assert out.count() == log.count()
    assert out.drop("event_date").exceptAll(log).count() == 0
    wrong_day = out.where(F.col("event_date") != F.to_date(F.timestamp_millis("ts")))
    assert wrong_day.count() == 0


def test_json_files_with_a_late_file(spark, sf_small, scratch):
    log = spark.read.parquet(f"{sf_small}/activity_log.parquet")
    days = sorted(r.d for r in log.select(F.to_date(F.timestamp_millis("ts")).alias("d")).distinct().collect())
    early, late = days[: len(days) // 2], days[len(days) // 2:]
    day = F.to_date(F.timestamp_millis("ts"))
    src, target, cp = f"{scratch}/json", f"{scratch}/out", f"{scratch}/cp"
    log.where(day.isin(early)).write.json(f"{src}/a")
    first = ingest.ingest_activity_files(spark, f"{src}/a", target, cp, fmt="json").count()
    # Later deliveries land in the same folder as new files.
    log.where(day.isin(late)).write.mode("append").json(f"{src}/a")
    out = ingest.ingest_activity_files(spark, f"{src}/a", target, cp, fmt="json")
    assert first < out.count() == log.count()
    assert out.drop("event_date").exceptAll(log).count() == 0


def test_many_files_of_the_same_dates_give_few_files(spark, scratch):
    rows = spark.range(0, 4000, numPartitions=16).selectExpr("id % 2 * 86400000 as ts", "id as sessionId")
    rows.write.parquet(f"{scratch}/in")
    ingest.ingest_activity_files(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/progress")
    stored = spark.read.parquet(f"{scratch}/out")
    assert stored.count() == 4000
    files = stored.select("event_date", F.input_file_name().alias("file")).distinct().groupBy("event_date").count()
    assert {r["count"] <= ingest.FILES_PER_DATE for r in files.collect()} == {True}
