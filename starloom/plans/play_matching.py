"""Why plays fail to match the song catalogue."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.plans.music import at_5, plays_of, read_catalog, read_log

REASONS = ("matched", "length", "spelling", "unknown")


def _loose(text: str) -> Column:
    """Text without its case and outer spaces."""
    return F.lower(F.trim(text))


def grade_matches(plays: DataFrame, catalog: DataFrame) -> DataFrame:
    """``song, artist, plays, reason``: plays of equal song, artist and length
    are graded together, by the strictest key that finds a catalogue song.

    Every key is tried against its distinct values, so no play is multiplied,
    and a song that everyone plays is one row by then.
    """
    graded = plays.groupBy("song", "artist", at_5("length").alias("_length")).agg(F.count("*").alias("plays"))
    graded = graded.withColumns({"_song": _loose("song"), "_artist": _loose("artist")})
    songs = catalog.select(
        F.col("title").alias("song"), F.col("artist_name").alias("artist"), at_5("duration").alias("_length"),
        _loose("title").alias("_song"), _loose("artist_name").alias("_artist"),
    )
    keys = {"matched": ["song", "artist", "_length"], "length": ["song", "artist"], "spelling": ["_song", "_artist"]}
    for reason, key in keys.items():
        graded = graded.join(songs.select(*key, F.lit(reason).alias(f"found_{reason}")).distinct(), key, "left")
    return graded.select("song", "artist", "plays", F.coalesce(*[f"found_{reason}" for reason in keys], F.lit("unknown")).alias("reason"))


def play_match_diagnosis(spark: SparkSession, root: str) -> DataFrame:
    """Plays and distinct songs for each reason: matched, another length,
    another spelling, or unknown to the catalogue."""
    graded = grade_matches(plays_of(read_log(spark, root)), read_catalog(spark, root))
    found = graded.groupBy("reason").agg(
        F.sum("plays").alias("plays"), F.countDistinct(F.struct("song", "artist")).alias("songs")
    )
    reasons = spark.createDataFrame([(r,) for r in REASONS], "reason string")
    return F.broadcast(reasons).join(found, "reason", "left").fillna(0, ["plays", "songs"])


PLAY_MATCH_DIAGNOSIS_SQL = """
WITH p AS (SELECT song, artist, CAST(length AS DECIMAL(18,5)) AS len FROM activity_log WHERE page = 'NextSong'),
g AS (
  SELECT song, artist, CASE
    WHEN EXISTS (SELECT 1 FROM song_catalog c WHERE c.title = p.song AND c.artist_name = p.artist
                 AND CAST(c.duration AS DECIMAL(18,5)) = p.len) THEN 'matched'
    WHEN EXISTS (SELECT 1 FROM song_catalog c WHERE c.title = p.song AND c.artist_name = p.artist) THEN 'length'
    WHEN EXISTS (SELECT 1 FROM song_catalog c WHERE lower(trim(c.title)) = lower(trim(p.song))
                 AND lower(trim(c.artist_name)) = lower(trim(p.artist))) THEN 'spelling'
    ELSE 'unknown' END AS reason
  FROM p)
SELECT r.reason, COUNT(g.reason) AS plays, COUNT(DISTINCT CASE WHEN g.reason IS NOT NULL THEN (song, artist) END) AS songs
FROM (VALUES ('matched'), ('length'), ('spelling'), ('unknown')) r(reason) LEFT JOIN g USING (reason) GROUP BY 1
"""
