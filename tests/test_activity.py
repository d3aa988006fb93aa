"""Clickstream reports against DuckDB, plus hand-made edge cases."""

import pytest
from pyspark.sql import Row

from starloom.operators.windows import running_sum_range
from starloom.plans import activity
from tests.conftest import assert_same_rows, oracle_rows

CASES = [
    (activity.top_artists_with_ties, activity.TOP_ARTISTS_WITH_TIES_SQL),
    (activity.top_artist, activity.TOP_ARTIST_SQL),
    (activity.running_play_count, activity.RUNNING_PLAY_COUNT_SQL),
    (activity.event_phases, activity.EVENT_PHASES_SQL),
    (activity.plays_between_home_visits, activity.PLAYS_BETWEEN_HOME_VISITS_SQL),
    (activity.plays_between_home_visits_by_user, activity.PLAYS_BETWEEN_HOME_VISITS_BY_USER_SQL),
    (activity.pages_never_visited_anonymously, activity.PAGES_NEVER_VISITED_ANONYMOUSLY_SQL),
    (activity.activity_log_profile, activity.ACTIVITY_LOG_PROFILE_SQL),
    (activity.plays_per_hour, activity.PLAYS_PER_HOUR_SQL),
    (activity.user_play_history, activity.USER_PLAY_HISTORY_SQL),
    (activity.users_by_gender, activity.USERS_BY_GENDER_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_mid, job, sql):
    assert_same_rows(job(spark, sf_mid), sf_mid, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_root, job, sql):
    assert_same_rows(job(spark, odd_root), odd_root, sql)


def test_approx_listeners_within_tolerance(spark, sf_mid):
    got = {r.song: r.listeners for r in activity.approx_distinct_listeners(spark, sf_mid).collect()}
    want = dict(oracle_rows(sf_mid, activity.EXACT_DISTINCT_LISTENERS_SQL))
    assert got.keys() == want.keys()
    for song, exact in want.items():
        assert abs(got[song] - exact) <= max(1, 0.05 * exact), song


def _events(spark, rows):
    return spark.createDataFrame(
        [Row(userId=u, ts=t, page=p) for u, t, p in rows], "userId string, ts long, page string"
    )


def test_tied_markers_share_a_value(spark):
    df = _events(spark, [("a", 10, "M"), ("a", 10, "M"), ("a", 5, "x"), ("a", 20, "x")])
    out = running_sum_range(df, ["userId"], "ts", (df.page == "M").cast("int"), "n")
    got = sorted((r.ts, r.n) for r in out.collect())
    assert got == [(5, 2), (10, 2), (10, 2), (20, 0)]


def test_phases_play_downgrade_play(spark):
    df = _events(spark, [("u", 1, "NextSong"), ("u", 2, "Submit Downgrade"), ("u", 3, "NextSong")])
    out = running_sum_range(df, ["userId"], "ts", (df.page == "Submit Downgrade").cast("int"), "p")
    assert [r.p for r in out.orderBy("ts").collect()] == [1, 1, 0]


def test_counts_across_buckets_and_null_keys(spark):
    # Several buckets per key, and a NULL key kept as its own group.
    rows = [("u", t, "M" if t % 3 == 0 else "x") for t in range(0, 50)] + [(None, 7, "M")]
    df = _events(spark, rows)
    out = running_sum_range(df, ["userId"], "ts", (df.page == "M").cast("int"), "n", bucket_width=7)
    got = {(r.userId, r.ts): r.n for r in out.collect()}
    for t in range(0, 50):
        assert got[("u", t)] == sum(1 for s in range(t, 50) if s % 3 == 0)
    assert got[(None, 7)] == 1


def test_mean_plays_between_home_visits(spark):
    # In time order: play, play, home, home, play -> periods of 2 and 1 plays.
    from pyspark.sql import functions as F

    df = _events(spark, [("u", 1, "NextSong"), ("u", 2, "NextSong"), ("u", 3, "Home"),
                         ("u", 4, "Home"), ("u", 5, "NextSong")])
    per = running_sum_range(df, ["userId"], "ts", (df.page == "Home").cast("int"), "period")
    g = per.groupBy("userId", "period").agg(F.sum((F.col("page") == "NextSong").cast("int")).alias("n"))
    assert g.where("n > 0").agg(F.avg("n")).first()[0] == 1.5
