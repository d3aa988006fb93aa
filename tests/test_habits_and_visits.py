"""Retention, next songs, web visits, bike relocations and staged trip files."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starloom.catalog import read_table
from starloom.plans import bikes, listening_habits, weblogs
from starloom.sinks.files import delimited_lines
from starloom.sources.files import lines_after, parse_lines
from tests.conftest import assert_same_rows, spark_rows

JOBS = [
    (listening_habits.listener_retention, listening_habits.LISTENER_RETENTION_SQL),
    (listening_habits.next_song_suggestions, listening_habits.NEXT_SONG_SUGGESTIONS_SQL),
    (weblogs.web_visits, weblogs.WEB_VISITS_SQL),
    (bikes.bike_relocations, bikes.BIKE_RELOCATIONS_SQL),
]


@pytest.mark.parametrize("job, sql", JOBS)
@pytest.mark.parametrize("root", ["sf_small", "odd_root"])
def test_jobs_match_their_sql(spark, request, root, job, sql):
    root = request.getfixturevalue(root)
    assert_same_rows(job(spark, root), root, sql)


def test_listeners_return_in_later_weeks(spark):
    sunday, monday = 1_767_571_199_999, 1_767_571_200_000  # around midnight before 2026-01-05
    rows = [("a", sunday), ("a", monday), ("a", monday), ("b", sunday), ("c", monday)]
    got = listening_habits.retention_of(spark.createDataFrame(rows, "userId string, ts long"))
    first, second = dt.date(2025, 12, 29), dt.date(2026, 1, 5)
    assert sorted(map(tuple, got.collect())) == [(first, 0, 2, 1.0), (first, 1, 1, 0.5), (second, 0, 1, 1.0)]


@pytest.mark.parametrize("stretch", [1, 2, 1000])
def test_successors_do_not_depend_on_the_stretch(spark, stretch):
    rows = [(1, 0, "a"), (1, 5, "b"), (1, 5, "b"), (1, 6, "b"), (1, 40, "c"), (2, 1, "d")]
    plays = spark.createDataFrame(rows, "sessionId long, itemInSession int, song string").withColumn("artist", F.lit("x"))
    got = listening_habits.songs_in_succession(plays, stretch).select("song", "next_song").collect()
    assert sorted(map(tuple, got), key=str) == [("a", "b"), ("b", "b"), ("b", "c"), ("c", None), ("d", None)]


def test_a_pause_of_exactly_the_gap_continues_a_visit(spark):
    start = dt.datetime(2026, 1, 1, 23, 50)

    def after(**gap):
        return start + dt.timedelta(**gap)

    rows = [("h", start, 5), ("h", after(minutes=30), None), ("h", after(minutes=60, microseconds=1), 7), ("H", start, None)]
    visits = weblogs.visits_of(spark.createDataFrame(rows, "host string, date_time timestamp, content_size long"))
    assert sorted((v.host, v.visit_end - v.visit_start, v.requests, v.bytes) for v in visits.collect()) == [
        ("H", dt.timedelta(0), 1, 0), ("h", dt.timedelta(0), 1, 7), ("h", dt.timedelta(minutes=30), 2, 5),
    ]


def test_relocations_balance(spark, sf_mid):
    trips = read_table(spark, sf_mid, "bike_trips")
    moves = bikes.relocations_of(trips)
    totals = moves.agg(*[F.sum(c) for c in moves.columns[1:]]).first()
    rides = trips.select("trip_id").distinct().count()
    assert totals[0] == totals[1] == rides and totals[2] == totals[3] > 0


@pytest.fixture
def small_splits(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_only_the_beginning_of_a_split_file_is_skipped(spark, scratch, small_splits):
    for name, size in (("a/long", 5000), ("b/short", 4), ("b/less", 2)):
        spark.range(size).coalesce(1).selectExpr(f"concat('{name} ', id)").write.text(f"{scratch}/{name}")
    kept = lines_after(spark, scratch, 3)
    assert kept.rdd.getNumPartitions() > 3
    assert kept.where("value like 'a/long %'").count() == 4997
    assert [r.value for r in kept.where("value not like 'a/long %'").collect()] == ["b/short 3"]
    assert lines_after(spark, scratch, 0).count() == 5006


def test_lines_keep_every_value(spark, scratch):
    texts = [None, "", " a ", 'say "hi"', "a,b", "x\ny\r\nz\r", "\\n", "\\\\\n\\", "é ", '""', "\\", "NULL"]
    rows = [(k, t, dt.datetime(2026, 1, 1, 0, 0, 0, k)) for k, t in enumerate(texts)]
    table = spark.createDataFrame(rows, "n int, text string, at timestamp").select("text", "n", "at")
    table.select(delimited_lines(table)).write.text(f"{scratch}/lines")
    back = parse_lines(lines_after(spark, f"{scratch}/lines", 0), {"text": "string", "n": "int", "at": "timestamp"})
    assert spark_rows(back) == spark_rows(table)


def test_staging_without_trips_fails(spark, scratch):
    spark.createDataFrame([("title",), ("names",)], "value string").coalesce(1).write.text(f"{scratch}/files")
    with pytest.raises(Exception, match="staging_trips"):
        bikes.stage_trip_files(spark, f"{scratch}/files", 2, f"{scratch}/table")
