"""Loads that append to the stored plays and merge their users."""

import os

from pyspark.sql import functions as F

from starloom.plans import music, play_loads
from starloom.plans.play_loads import (
    PLAY_STAR_MONTHLY_LOADS_SQL,
    append_plays,
    merge_users,
    play_star_monthly_loads,
    stored_plays,
    stored_users,
)
from starloom.sources.schemas import ACTIVITY_LOG_SCHEMA
from tests.conftest import assert_same_rows, spark_rows


def files(folder):
    return {os.path.join(f, n): os.stat(os.path.join(f, n)).st_mtime_ns for f, _, names in os.walk(folder) for n in names if n.endswith(".parquet")}


def test_second_load_appends_and_repeats_add_nothing(spark, sf_small, scratch):
    log, catalog = music.read_log(spark, sf_small), music.read_catalog(spark, sf_small)
    late = F.pmod(F.xxhash64("sessionId"), F.lit(3)) == 0
    users = merge_users(log.where(late), scratch)
    added, _ = append_plays(log.where(late), catalog, scratch)
    first = files(f"{scratch}/songplays")
    users += merge_users(log, scratch)
    more, _ = append_plays(log, catalog, scratch)
    second = files(f"{scratch}/songplays")
    assert added > 0 and more > 0 and first.items() <= second.items()
    assert append_plays(log.where(~late), catalog, scratch) == (0, 0) and merge_users(log, scratch) == 0
    plays = stored_plays(spark, scratch)
    assert plays.count() == plays.select("playid").distinct().count() == added + more
    own = stored_users(spark, scratch).select("user_id", "first_name", "last_name", "gender", "level")
    assert spark_rows(own) == spark_rows(music.users_of_plays(log)) and own.count() == users


def test_report_of_monthly_loads(spark, sf_small, scratch):
    assert_same_rows(play_star_monthly_loads(spark, sf_small, scratch), sf_small, PLAY_STAR_MONTHLY_LOADS_SQL)


def test_plays_are_written_once(spark, sf_small, scratch, monkeypatch):
    def no_copy(*_):
        raise AssertionError("new plays are set aside before they are appended")

    monkeypatch.setattr(play_loads, "scratch_path", no_copy)
    log, catalog = music.read_log(spark, sf_small), music.read_catalog(spark, sf_small)
    added, matched = append_plays(log, catalog, scratch)
    plays = stored_plays(spark, scratch)
    assert added == plays.count() > 0 and matched == plays.where("songid is not null").count()
    assert append_plays(log, catalog, scratch) == (0, 0) and stored_plays(spark, scratch).count() == added


def test_report_of_odd_rows_and_of_a_second_run(spark, sf_small, scratch):
    # Made-up events of two months: repeats, missing ids and users, a visit that isn't a play, and one without a time.
    january, february = 1_767_225_600_000, 1_769_904_000_000
    rows = [("NextSong", january, 1, 0, "u")] * 2 + [("NextSong", january, None, 0, "u"), ("NextSong", january, 0, None, None)]
    rows += [("Home", january, 1, 1, "w"), ("NextSong", None, 1, 0, "x"), ("NextSong", february, 1, 0, ""), ("NextSong", february, 2, 0, "v")]
    log = spark.createDataFrame(rows, "page string, ts long, sessionId long, itemInSession int, userId string")
    missing = [F.lit(None).cast(f.dataType).alias(f.name) for f in ACTIVITY_LOG_SCHEMA if f.name not in log.columns]
    log.select("*", *missing).select(ACTIVITY_LOG_SCHEMA.names).write.parquet(f"{scratch}/activity_log.parquet")
    music.read_catalog(spark, sf_small).write.parquet(f"{scratch}/song_catalog.parquet")
    report = [tuple(r)[1:] for r in play_star_monthly_loads(spark, scratch, f"{scratch}/star").collect()]
    assert report == [(5, 3, 0, 1, 3), (2, 2, 0, 1, 5)]
    again = [tuple(r)[1:] for r in play_star_monthly_loads(spark, scratch, f"{scratch}/star").collect()]
    assert again == [(5, 0, 0, 0, 5), (2, 0, 0, 0, 5)]
