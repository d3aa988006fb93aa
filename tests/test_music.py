"""Song-play star: dimensions, staging, rankings and the four builds."""

import pytest
from pyspark.sql import functions as F

from starloom.plans import music


USER_SCHEMA = "user_id string, first_name string, last_name string, gender string, level string"
LOG_SCHEMA = (
    "userId string, firstName string, lastName string, gender string, level string,"
    " page string, ts long, sessionId long, itemInSession int"
)


def test_batches_give_the_same_table(spark, sf_small):
    log = music.read_log(spark, sf_small)
    whole = music.user_level_upsert(spark, sf_small)
    cut = 1767300000000
    empty = spark.createDataFrame([], USER_SCHEMA)
    step = music.load_users_upsert(empty, log.where(F.col("ts") < cut))
    step = music.load_users_upsert(step, log.where(F.col("ts") >= cut))
    assert whole.exceptAll(step).count() == 0 and step.exceptAll(whole).count() == 0
    first = music.load_users_first_seen(empty, log.where(F.col("ts") < cut))
    first2 = music.load_users_first_seen(first, log.where(F.col("ts") >= cut))
    assert first.exceptAll(first2).count() == 0


def test_artist_keys_continue_from_maximum(spark, sf_small):
    keys = music.artist_surrogate_keys(spark, sf_small)
    older = keys.where(F.col("artist_key") <= 3)
    extended = music.artist_surrogate_keys(spark, sf_small, existing=older)
    assert older.exceptAll(extended).count() == 0
    got = sorted((r.artist_id, r.artist_key) for r in extended.collect())
    assert sorted(r.artist_key for r in extended.collect()) == list(range(1, len(got) + 1))
    assert got == sorted((r.artist_id, r.artist_key) for r in keys.collect())


def test_schema_check_reports_types(spark, sf_mid):
    rows = {r.column_name: r for r in music.activity_log_schema_check(spark, sf_mid).collect()}
    assert len(rows) == 18 and all(r.ok for r in rows.values())
