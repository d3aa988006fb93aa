"""Query-shaped tables: one copy of the data per access path.

Each table is unique on its full key and stored clustered on its partition
key (range-partitioned, so one key's rows sit in one file range) and sorted
on its clustering columns, so a lookup reads only the row groups whose
statistics cover the key. ``key_lookup`` is the read side: a pushed-down
filter plus the clustering order.

All three are built from the flattened listening history, an eleven-column
CSV of the events that name an artist.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from starloom.catalog import read_table
from starloom.session import scratch_path, table_location
from starloom.sinks.files import write_text_table
from starloom.sources.files import read_text_table
from starloom.sources.schemas import ACTIVITY_LOG_SCHEMA

ANSWER_COLUMNS = (
    "question", "session_id", "item_in_session", "user_id", "artist", "song", "length", "first_name", "last_name",
)

HISTORY_SCHEMA = StructType(
    [
        StructField("artist", StringType()),
        StructField("firstName", StringType()),
        StructField("gender", StringType()),
        StructField("itemInSession", IntegerType()),
        StructField("lastName", StringType()),
        StructField("length", DoubleType()),
        StructField("level", StringType()),
        StructField("location", StringType()),
        StructField("sessionId", LongType()),
        StructField("song", StringType()),
        StructField("userId", StringType()),
    ]
)


def listening_history_of(log: DataFrame) -> DataFrame:
    """Events that name an artist, as the eleven history columns."""
    named = log.where(F.col("artist").isNotNull() & (F.col("artist") != ""))
    return named.select(*[f.name for f in HISTORY_SCHEMA.fields])


def write_history_csv(history: DataFrame, path: str) -> None:
    """Write the history as UTF-8 CSV with a header, quotes doubled inside
    quoted fields; NULL and empty text stay distinguishable."""
    write_text_table(history, path)


def read_history_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the history CSV back under its declared schema."""
    return read_text_table(spark, path, HISTORY_SCHEMA)


def store_query_table(
    df: DataFrame, path: str, partition_key: Sequence[str], clustering: Sequence[str], in_ranges: bool = False
) -> DataFrame:
    """Write a query table clustered on ``partition_key`` and sorted on
    ``clustering`` within it; returns the stored table.

    The files are ranges of both together. A key with very many rows is spread
    over several files, and a lookup still skips all others by their
    statistics. With ``in_ranges`` the partitions of ``df`` are such ranges
    already and are not shuffled again.
    """
    key = [*partition_key, *clustering]
    ranges = df if in_ranges else df.repartitionByRange(*key)
    ranges.sortWithinPartitions(*key).write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def key_lookup(
    table: DataFrame, key_values: Mapping[str, object], clustering: Sequence[str], cols: Sequence[str] | None = None
) -> DataFrame:
    """Rows for a partition key (and optional clustering prefix), in
    clustering order. The equality filters reach the Parquet scan."""
    out = table
    for c, v in key_values.items():
        out = out.where(F.col(c) == F.lit(v))
    if cols:
        out = out.select(*cols)
    return out.orderBy(*clustering)


def session_items_of(history: DataFrame) -> DataFrame:
    """Artist, song and length per (session, item in session)."""
    rows = history.select(
        F.col("sessionId").alias("session_id"),
        F.col("itemInSession").alias("item_in_session"),
        "artist", "song", "length",
    )
    return rows.dropDuplicates(["session_id", "item_in_session"])


def user_session_playlist_of(history: DataFrame) -> DataFrame:
    """Songs per (user, session, item) with the user's name."""
    rows = history.where(F.col("userId").isNotNull() & (F.col("userId") != "")).select(
        F.col("userId").alias("user_id"),
        F.col("sessionId").alias("session_id"),
        F.col("itemInSession").alias("item_in_session"),
        "artist", "song",
        F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"),
    )
    return rows.dropDuplicates(["user_id", "session_id", "item_in_session"])


def first_listener() -> Column:
    """Session, item, user and song of the first event that names an artist,
    a user and a song, as an aggregate over the log; NULL if there is none."""
    named = (F.col("artist") != "") & (F.col("userId") != "") & (F.col("song") != "")
    return F.min(F.when(named, F.struct(
        F.col("sessionId").alias("session_id"), F.col("itemInSession").alias("item_in_session"),
        F.col("userId").alias("user_id"), "song",
    )))


def answer_questions(tables: Mapping[str, DataFrame], session_id: int, item_in_session: int, user_id: str, song: str) -> DataFrame:
    """What was played as this item of the session? What did the user play in
    the session? Who listened to the song? Each is a lookup by key in the
    table made for it; ``question`` numbers the answers."""
    lookups = [
        ("session_items", {"session_id": session_id, "item_in_session": item_in_session}, ["item_in_session"]),
        ("user_session_playlist", {"user_id": user_id, "session_id": session_id}, ["item_in_session"]),
        ("song_listeners", {"song": song}, ["user_id"]),
    ]
    answers = None
    for number, (name, key, clustering) in enumerate(lookups, 1):
        found = key_lookup(tables[name], key, clustering).withColumn("question", F.lit(number))
        answers = found if answers is None else answers.unionByName(found, allowMissingColumns=True)
    return answers.select(*ANSWER_COLUMNS).orderBy("question", "item_in_session", "user_id")


def _stored(spark: SparkSession, name: str, df: DataFrame, key, clustering, out: str | None) -> DataFrame:
    out = out or scratch_path(spark, name)
    return store_query_table(df, out, key, clustering)


def session_items(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Query table by session and item in session."""
    history = listening_history_of(read_table(spark, root, "activity_log"))
    return _stored(spark, "session_items", session_items_of(history), ["session_id"], ["item_in_session"], out)


def user_session_playlist(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Query table by user and session, ordered by item in session."""
    history = listening_history_of(read_table(spark, root, "activity_log"))
    return _stored(
        spark, "user_session_playlist", user_session_playlist_of(history),
        ["user_id", "session_id"], ["item_in_session"], out,
    )


LISTENING_HISTORY_TABLE_SQL = """
SELECT artist, firstName, gender, itemInSession, lastName, length, level, location, sessionId,
       song, userId
FROM activity_log WHERE artist IS NOT NULL AND artist <> ''
"""

SESSION_ITEMS_SQL = """
SELECT DISTINCT ON (sessionId, itemInSession) sessionId AS session_id,
       itemInSession AS item_in_session, artist, song, length
FROM activity_log WHERE artist IS NOT NULL AND artist <> ''
"""

USER_SESSION_PLAYLIST_SQL = """
SELECT DISTINCT ON (userId, sessionId, itemInSession) userId AS user_id, sessionId AS session_id,
       itemInSession AS item_in_session, artist, song, firstName AS first_name, lastName AS last_name
FROM activity_log
WHERE artist IS NOT NULL AND artist <> '' AND userId IS NOT NULL AND userId <> ''
"""

SONG_LISTENERS_SQL = """
SELECT song, userId AS user_id,
       arg_max_null(firstName, (ts, sessionId, itemInSession)) AS first_name,
       arg_max_null(lastName, (ts, sessionId, itemInSession)) AS last_name
FROM activity_log
WHERE page = 'NextSong' AND song IS NOT NULL AND userId IS NOT NULL AND userId <> ''
GROUP BY song, userId
"""

LISTENING_HISTORY_ANSWERS_SQL = """
WITH l AS (SELECT DISTINCT * FROM activity_log),
k AS (SELECT sessionId AS s, itemInSession AS i, userId AS u, song AS t FROM l
      WHERE artist <> '' AND userId <> '' AND song <> '' ORDER BY sessionId, itemInSession LIMIT 1)
SELECT 1 AS question, sessionId AS session_id, itemInSession AS item_in_session, NULL AS user_id, artist, song, length,
       NULL AS first_name, NULL AS last_name
FROM l, k WHERE sessionId = s AND itemInSession = i AND artist <> ''
UNION ALL
SELECT 2, sessionId, itemInSession, userId, artist, song, NULL, firstName, lastName
FROM l, k WHERE userId = u AND sessionId = s AND artist <> ''
UNION ALL
SELECT 3, NULL, NULL, userId, NULL, song, NULL, firstName, lastName
FROM (SELECT * FROM l, k WHERE page = 'NextSong' AND song = t AND userId <> ''
      QUALIFY row_number() OVER (PARTITION BY userId ORDER BY ts DESC, sessionId DESC, itemInSession DESC) = 1)
"""
