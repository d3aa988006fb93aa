"""What listeners do over time: whether they come back, and what they play next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.time import from_epoch_millis
from starloom.plans.activity import activity_log, has_user, is_play

#: Items of a session that are put in order by one task.
STRETCH = 1024


def retention_of(plays: DataFrame) -> DataFrame:
    """Listeners per starting week who play again ``weeks_later``.

    ``plays`` has ``userId`` and the epoch milliseconds ``ts``. Each user is
    reduced to a set of weeks before the shuffle, however much they play.
    """
    week = F.to_date(F.date_trunc("week", from_epoch_millis("ts")))
    users = plays.groupBy("userId").agg(F.collect_set(week).alias("weeks"))
    active = users.select(F.array_min("weeks").alias("cohort_week"), F.explode("weeks").alias("week"))
    later = (F.date_diff("week", "cohort_week") / 7).cast("int")
    counts = active.groupBy("cohort_week", later.alias("weeks_later")).agg(F.count(F.lit(1)).alias("listeners"))
    # Every user plays in the week that they start with, so its count is the cohort.
    cohort = F.max(F.when(F.col("weeks_later") == 0, F.col("listeners"))).over(Window.partitionBy("cohort_week"))
    return counts.withColumn("share", F.col("listeners") / cohort)


def listener_retention(spark: SparkSession, root: str) -> DataFrame:
    """Weekly retention: of the listeners who started in a week, how many
    play in each later week."""
    return retention_of(activity_log(spark, root).where(is_play() & has_user()).select("userId", "ts"))


def songs_in_succession(plays: DataFrame, stretch: int = STRETCH) -> DataFrame:
    """Each play with the song played next in the same session, as
    ``song, artist, next_song, next_artist`` (NULL after the last play).

    Repeated deliveries of a play count once. Sessions are ordered in
    stretches of ``stretch`` items. The last play of a stretch is followed by
    the first of the session's next one, taken from a small table, so a
    session that never ends is still spread over many tasks.
    """
    cell = F.floor(F.col("itemInSession") / stretch)
    rows = plays.select("sessionId", "itemInSession", F.struct("song", "artist").alias("now"), cell.alias("cell"))
    rows = rows.repartition("sessionId", "cell").dropDuplicates(["sessionId", "cell", "itemInSession"])
    firsts = rows.groupBy("sessionId", "cell").agg(F.min_by("now", "itemInSession").alias("first"))
    onward = F.lead("first").over(Window.partitionBy("sessionId").orderBy("cell"))
    firsts = firsts.select("sessionId", "cell", onward.alias("onward"))
    inside = F.lead("now").over(Window.partitionBy("sessionId", "cell").orderBy("itemInSession"))
    pairs = rows.withColumn("inside", inside).join(firsts, ["sessionId", "cell"], "left")
    after = F.coalesce("inside", "onward")
    return pairs.select("now.song", "now.artist", after["song"].alias("next_song"), after["artist"].alias("next_artist"))


def next_song_suggestions(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """For each song, the ``k`` songs that most often come right after it."""
    named = (F.col("song") != "") & (F.col("artist") != "")
    pairs = songs_in_succession(activity_log(spark, root).where(is_play() & named))
    pairs = pairs.where(F.col("next_song").isNotNull())
    counts = pairs.groupBy(*pairs.columns).agg(F.count(F.lit(1)).alias("times"))
    best = Window.partitionBy("song", "artist").orderBy(F.col("times").desc(), "next_song", "next_artist")
    ranked = counts.withColumn("position", F.row_number().over(best)).where(F.col("position") <= k)
    return ranked.select("song", "artist", "position", "next_song", "next_artist", "times")


LISTENER_RETENTION_SQL = """
WITH active AS (
    SELECT DISTINCT userId, CAST(date_trunc('week', epoch_ms(ts)) AS DATE) AS week
    FROM activity_log WHERE page = 'NextSong' AND userId <> ''
),
started AS (SELECT userId, MIN(week) AS cohort_week FROM active GROUP BY userId),
sizes AS (SELECT cohort_week, COUNT(*) AS users FROM started GROUP BY cohort_week)
SELECT s.cohort_week, CAST((a.week - s.cohort_week) // 7 AS INTEGER) AS weeks_later,
       COUNT(*) AS listeners, COUNT(*) / ANY_VALUE(n.users) AS share
FROM active a JOIN started s USING (userId) JOIN sizes n ON n.cohort_week = s.cohort_week
GROUP BY 1, 2
"""

NEXT_SONG_SUGGESTIONS_SQL = """
WITH plays AS (
    SELECT DISTINCT ON (sessionId, itemInSession) sessionId, itemInSession, song, artist
    FROM activity_log WHERE page = 'NextSong' AND song <> '' AND artist <> ''
),
pairs AS (
    SELECT song, artist, LEAD(song) OVER w AS next_song, LEAD(artist) OVER w AS next_artist
    FROM plays WINDOW w AS (PARTITION BY sessionId ORDER BY itemInSession)
),
counts AS (
    SELECT song, artist, next_song, next_artist, COUNT(*) AS times
    FROM pairs WHERE next_song IS NOT NULL GROUP BY ALL
)
SELECT song, artist,
       CAST(ROW_NUMBER() OVER (PARTITION BY song, artist ORDER BY times DESC, next_song, next_artist) AS INTEGER) AS position,
       next_song, next_artist, times
FROM counts QUALIFY position <= 10
"""
