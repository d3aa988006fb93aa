"""Clickstream analysis of the music-service activity log.

A play is an event with ``page = 'NextSong'``. ``ts`` is epoch
milliseconds. Logged-out and guest events have an empty ``userId``.

Per-user running counts use ``starloom.operators.windows``: a user may own
a large share of the log, so no step puts all of one user's rows in a
single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.catalog import read_table
from starloom.functions.time import from_epoch_millis
from starloom.operators.aggregates import profile
from starloom.operators.ranking import top_k, top_with_ties
from starloom.operators.windows import running_sum_range

PLAY = "NextSong"


def activity_log(spark: SparkSession, root: str) -> DataFrame:
    """The raw activity log."""
    return read_table(spark, root, "activity_log")


def is_play() -> Column:
    return F.col("page") == F.lit(PLAY)


def has_user() -> Column:
    return F.col("userId").isNotNull() & (F.col("userId") != "")


def _flag(cond: Column) -> Column:
    return F.when(cond, 1).otherwise(0)


def artist_plays(spark: SparkSession, root: str) -> DataFrame:
    """Plays per artist (exact text), repeats included."""
    log = activity_log(spark, root)
    plays = log.where(is_play() & F.col("artist").isNotNull())
    return plays.groupBy("artist").agg(F.count(F.lit(1)).alias("plays"))


def top_artists_with_ties(spark: SparkSession, root: str) -> DataFrame:
    """Every artist whose play count equals the highest play count."""
    return top_with_ties(artist_plays(spark, root), "plays")


def top_artist(spark: SparkSession, root: str) -> DataFrame:
    """The most played artist (smallest name among ties) and its plays."""
    return top_k(artist_plays(spark, root), [F.col("plays").desc(), F.col("artist").asc()], 1)


def running_play_count(spark: SparkSession, root: str) -> DataFrame:
    """For each event of a known user: that user's plays at or after it."""
    events = activity_log(spark, root).where(has_user()).select(
        "userId", "sessionId", "itemInSession", "ts", "page"
    )
    out = running_sum_range(events, ["userId"], "ts", _flag(is_play()), "plays_from_here")
    return out.select(
        "userId", "sessionId", "itemInSession", "ts", "page",
        F.col("plays_from_here").cast("long").alias("plays_from_here"),
    )


def event_phases(spark: SparkSession, root: str, marker: str = "Submit Downgrade") -> DataFrame:
    """Label events with the number of the user's downgrades still ahead
    (at or after the event); 0 means after the last downgrade."""
    events = activity_log(spark, root).where(has_user()).select(
        "userId", "sessionId", "itemInSession", "ts", "page", "level"
    )
    out = running_sum_range(events, ["userId"], "ts", _flag(F.col("page") == marker), "phase")
    return out.select(
        "userId", "sessionId", "itemInSession", "ts", "page", "level",
        F.col("phase").cast("long").alias("phase"),
    )


def _plays_per_period(spark: SparkSession, root: str) -> DataFrame:
    """``userId, period, n``: plays per period between a user's Home visits.

    A row's period is the number of the user's Home visits at or after it;
    periods without plays are left out; the open first and last periods
    count. The empty user id is one user.
    """
    events = activity_log(spark, root).select("userId", "ts", "page")
    with_period = running_sum_range(
        events, ["userId"], "ts", _flag(F.col("page") == "Home"), "period"
    )
    periods = with_period.groupBy("userId", "period").agg(F.sum(_flag(is_play())).alias("n"))
    return periods.where(F.col("n") > 0)


def plays_between_home_visits(spark: SparkSession, root: str) -> DataFrame:
    """Mean number of plays per period between Home visits, over all users."""
    return _plays_per_period(spark, root).agg(F.avg("n").cast("double").alias("mean_plays"))


def plays_between_home_visits_by_user(spark: SparkSession, root: str) -> DataFrame:
    """Periods with plays between Home visits, and the mean plays in them,
    for each user who played anything."""
    return _plays_per_period(spark, root).groupBy("userId").agg(
        F.count("*").alias("periods"), F.avg("n").cast("double").alias("mean_plays")
    )


def pages_never_visited_anonymously(spark: SparkSession, root: str) -> DataFrame:
    """Pages that events with an empty user id never reached."""
    log = activity_log(spark, root).select("page", "userId").where(F.col("page").isNotNull())
    anonymous = log.where(F.col("userId") == "").select("page").distinct()
    return log.select("page").distinct().join(anonymous, "page", "left_anti")


NUMERIC_COLUMNS = ("length", "itemInSession", "sessionId", "status", "registration", "ts")


def activity_log_profile(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, sample standard deviation, min and max of the numeric
    columns, in one pass."""
    return profile(activity_log(spark, root), list(NUMERIC_COLUMNS))


def plays_per_hour(spark: SparkSession, root: str) -> DataFrame:
    """Plays per UTC hour of day."""
    plays = activity_log(spark, root).where(is_play()).select("ts")
    return plays.groupBy(F.hour(from_epoch_millis("ts")).alias("hour")).agg(
        F.count(F.lit(1)).alias("plays")
    )


def user_play_history(spark: SparkSession, root: str, user: str = "7") -> DataFrame:
    """One user's events: name, page, song and time (a filtered scan)."""
    return activity_log(spark, root).where(F.col("userId") == user).select(
        "userId", "firstName", "page", "song", "ts"
    )


def users_by_gender(spark: SparkSession, root: str) -> DataFrame:
    """Distinct known users per gender."""
    rows = activity_log(spark, root).where(has_user() & F.col("gender").isNotNull())
    return rows.select("gender", "userId").distinct().groupBy("gender").agg(
        F.count(F.lit(1)).alias("users")
    )


def approx_distinct_listeners(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct listeners per song title (HyperLogLog++, relative
    standard deviation ``rsd``), for dashboards where an exact distinct
    count's shuffle of every (song, user) pair is not worth it."""
    plays = activity_log(spark, root).where(is_play() & F.col("song").isNotNull() & has_user())
    return plays.groupBy("song").agg(
        F.approx_count_distinct("userId", rsd).cast("long").alias("listeners")
    )


_PLAYS_SQL = "page = 'NextSong'"
_USER_SQL = "userId IS NOT NULL AND userId <> ''"

TOP_ARTISTS_WITH_TIES_SQL = f"""
WITH c AS (SELECT artist, COUNT(*) AS plays FROM activity_log
           WHERE {_PLAYS_SQL} AND artist IS NOT NULL GROUP BY artist)
SELECT artist, plays FROM c WHERE plays = (SELECT MAX(plays) FROM c)
"""

TOP_ARTIST_SQL = f"""
SELECT artist, COUNT(*) AS plays FROM activity_log
WHERE {_PLAYS_SQL} AND artist IS NOT NULL GROUP BY artist
ORDER BY plays DESC, artist ASC LIMIT 1
"""

RUNNING_PLAY_COUNT_SQL = f"""
SELECT userId, sessionId, itemInSession, ts, page,
       CAST(SUM(CASE WHEN {_PLAYS_SQL} THEN 1 ELSE 0 END) OVER (
           PARTITION BY userId ORDER BY ts DESC
           RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS plays_from_here
FROM activity_log WHERE {_USER_SQL}
"""

EVENT_PHASES_SQL = f"""
SELECT userId, sessionId, itemInSession, ts, page, level,
       CAST(SUM(CASE WHEN page = 'Submit Downgrade' THEN 1 ELSE 0 END) OVER (
           PARTITION BY userId ORDER BY ts DESC
           RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS phase
FROM activity_log WHERE {_USER_SQL}
"""

_PLAYS_PER_PERIOD_SQL = f"""
WITH p AS (
  SELECT userId, page, SUM(CASE WHEN page = 'Home' THEN 1 ELSE 0 END) OVER (
      PARTITION BY userId ORDER BY ts DESC
      RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS period
  FROM activity_log),
g AS (SELECT userId, period, SUM(CASE WHEN {_PLAYS_SQL} THEN 1 ELSE 0 END) AS n
      FROM p GROUP BY userId, period)
"""

PLAYS_BETWEEN_HOME_VISITS_SQL = f"""{_PLAYS_PER_PERIOD_SQL}
SELECT CAST(AVG(n) AS DOUBLE) AS mean_plays FROM g WHERE n > 0
"""

PLAYS_BETWEEN_HOME_VISITS_BY_USER_SQL = f"""{_PLAYS_PER_PERIOD_SQL}
SELECT userId, COUNT(*) AS periods, CAST(SUM(n) AS DOUBLE) / COUNT(*) AS mean_plays
FROM g WHERE n > 0 GROUP BY userId
"""

PAGES_NEVER_VISITED_ANONYMOUSLY_SQL = """
SELECT DISTINCT page FROM activity_log WHERE page IS NOT NULL
EXCEPT
SELECT DISTINCT page FROM activity_log WHERE userId = ''
"""

ACTIVITY_LOG_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, COUNT({c}) AS n, CAST(AVG({c}) AS DOUBLE) AS mean,
       CASE WHEN COUNT({c}) >= 2 THEN CAST(STDDEV_SAMP({c}) AS DOUBLE) END AS stddev,
       CAST(MIN({c}) AS DOUBLE) AS min, CAST(MAX({c}) AS DOUBLE) AS max
FROM activity_log"""
    for c in NUMERIC_COLUMNS
)

PLAYS_PER_HOUR_SQL = f"""
SELECT CAST(hour(epoch_ms(ts)) AS INTEGER) AS hour, COUNT(*) AS plays
FROM activity_log WHERE {_PLAYS_SQL} GROUP BY 1
"""

USER_PLAY_HISTORY_SQL = """
SELECT userId, firstName, page, song, ts FROM activity_log WHERE userId = '7'
"""

USERS_BY_GENDER_SQL = f"""
SELECT gender, COUNT(DISTINCT userId) AS users FROM activity_log
WHERE gender IS NOT NULL AND {_USER_SQL} GROUP BY gender
"""

EXACT_DISTINCT_LISTENERS_SQL = f"""
SELECT song, COUNT(DISTINCT userId) AS listeners FROM activity_log
WHERE {_PLAYS_SQL} AND song IS NOT NULL AND {_USER_SQL} GROUP BY song
"""
