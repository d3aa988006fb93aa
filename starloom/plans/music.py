"""Dimensions, staging and rankings of the song-play star.

Sources are the song catalogue (one document per song) and the activity
log. Both are read with declared schemas. A play matches catalogue songs
on title, artist name and duration (compared at 5 decimals), text exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from starloom.catalog import table_path
from starloom.functions.text import blank_to_null
from starloom.functions.time import from_epoch_millis, weekday
from starloom.operators.joins import salted_join
from starloom.operators.keys import dense_keys, extend_keys
from starloom.operators.merge import first_per_key, insert_ignore, last_per_key, upsert_columns
from starloom.operators.quality import check_constraints, check_schema
from starloom.sinks.tables import replace_table
from starloom.sources.files import scan_json_tree
from starloom.sources.staging import stage_cleanse
from starloom.sources.schemas import ACTIVITY_LOG_SCHEMA, SONG_CATALOG_SCHEMA

PLAY = "NextSong"
SONG_STAGING_COLUMNS = (
    "num_songs", "artist_id", "artist_latitude", "artist_longitude", "artist_location", "artist_name", "song_id",
    "title", "duration", "year",
)
ARRIVAL_ORDER = ("ts", "sessionId", "itemInSession")


def read_log(spark: SparkSession, root: str) -> DataFrame:
    """The activity log under its declared schema."""
    return spark.read.schema(ACTIVITY_LOG_SCHEMA).parquet(table_path(root, "activity_log"))


def read_catalog(spark: SparkSession, root: str) -> DataFrame:
    """The song catalogue under its declared schema."""
    return spark.read.schema(SONG_CATALOG_SCHEMA).parquet(table_path(root, "song_catalog"))


def plays_of(log: DataFrame) -> DataFrame:
    return log.where(F.col("page") == PLAY)


def known_user() -> Column:
    return F.col("userId").isNotNull() & (F.col("userId") != "")


def at_5(c: Column | str) -> Column:
    """A duration compared at 5 decimals (rounded half up)."""
    c = F.col(c) if isinstance(c, str) else c
    return c.cast("decimal(18,5)")


def song_matches(catalog: DataFrame) -> DataFrame:
    """One row per (title, artist name, duration at 5 decimals) with the
    smallest matching song id and that song's artist id."""
    keyed = catalog.select(
        "title", "artist_name", at_5("duration").alias("dur5"), "song_id", "artist_id"
    )
    return keyed.groupBy("title", "artist_name", "dur5").agg(
        F.min_by(F.struct("song_id", "artist_id"), F.col("song_id")).alias("_m")
    ).select("title", "artist_name", "dur5", "_m.song_id", "_m.artist_id")


def match_plays(
    plays: DataFrame, catalog: DataFrame, how: str = "left", key_source: DataFrame | None = None
) -> DataFrame:
    """Attach ``song_id`` and ``artist_id`` of the one best catalogue match
    (smallest song id); with ``how='left'`` unmatched plays keep NULL ids.

    The catalogue side is reduced to one row per match key first, so a play
    never multiplies. A handful of songs are played by everyone, so the
    join salts those hot match keys (``salted_join``) and spreads their
    plays over many tasks. Hot keys are found on ``key_source`` (plays in
    any cheaper form, for example before deduplication), by default on
    ``plays`` itself.
    """
    matches = song_matches(catalog).select(
        F.col("title").alias("_song"), F.col("artist_name").alias("_artist"),
        F.col("dur5").alias("_len5"), "song_id", "artist_id",
    )

    def keyed(df: DataFrame) -> DataFrame:
        return df.select("*", F.col("song").alias("_song"), F.col("artist").alias("_artist"),
                         at_5("length").alias("_len5"))

    source = keyed(key_source) if key_source is not None else None
    joined = salted_join(keyed(plays), matches, ["_song", "_artist", "_len5"], how, key_source=source)
    return joined.select(*plays.columns, "song_id", "artist_id")


def songs_dimension_of(catalog: DataFrame) -> DataFrame:
    """One row per song id; repeated documents of a song are copies."""
    return catalog.dropDuplicates(["song_id"]).select(
        "song_id", "title", "artist_id", "year", F.col("duration").cast("decimal(12,5)").alias("duration")
    )


def artists_dimension_of(catalog: DataFrame) -> DataFrame:
    """One row per artist id, all attributes from its smallest song id."""
    rows = catalog.select(
        "artist_id",
        "song_id",
        F.col("artist_name").alias("name"),
        blank_to_null("artist_location").alias("location"),
        F.col("artist_latitude").alias("latitude"),
        F.col("artist_longitude").alias("longitude"),
    )
    return first_per_key(rows, ["artist_id"], ["song_id"]).select(
        "artist_id", "name", "location", "latitude", "longitude"
    )


def users_of_plays(log: DataFrame) -> DataFrame:
    """One row per known user, attributes from the latest play."""
    plays = plays_of(log).where(known_user()).select(
        F.col("userId").alias("user_id"),
        F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"),
        "gender",
        "level",
        *ARRIVAL_ORDER,
    )
    return last_per_key(plays, ["user_id"], list(ARRIVAL_ORDER)).select(
        "user_id", "first_name", "last_name", "gender", "level"
    )


def time_dimension_of(start_time: Column, weekday_style: str = "name") -> list[Column]:
    return [
        F.hour(start_time).alias("hour"),
        F.dayofmonth(start_time).alias("day"),
        F.weekofyear(start_time).alias("week"),
        F.month(start_time).alias("month"),
        F.year(start_time).alias("year"),
        weekday(start_time, weekday_style).alias("weekday"),
    ]


def songs_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Songs dimension: one row per catalogue song."""
    return songs_dimension_of(read_catalog(spark, root))


def artists_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Artists dimension: one consistent row per artist id."""
    return artists_dimension_of(read_catalog(spark, root))


def play_users_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Users dimension: the plan and names of each listener's latest play."""
    return users_of_plays(read_log(spark, root))


def play_time_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Calendar parts of every distinct play timestamp (UTC)."""
    times = plays_of(read_log(spark, root)).select("ts").distinct()
    start = from_epoch_millis("ts")
    return times.select(start.alias("start_time"), *time_dimension_of(start))


def cleanse_text(df: DataFrame) -> DataFrame:
    """Every text value that is empty or only white space becomes NULL."""
    return df.select(
        *[
            blank_to_null(f.name).alias(f.name) if isinstance(f.dataType, StringType) else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def stage_events(log: DataFrame) -> DataFrame:
    """Typed, cleansed staging rows of the log: blanks to NULL, ``ts`` to a
    UTC timestamp, ``length`` to decimal(12,5), ``userId`` to a number."""
    clean = cleanse_text(log)
    return clean.select(
        *[
            from_epoch_millis("ts").alias("ts") if c == "ts"
            else F.col("length").cast("decimal(12,5)").alias("length") if c == "length"
            else F.col("userId").try_cast("bigint").alias("userId") if c == "userId"
            else F.col(c)
            for c in clean.columns
        ]
    )


def stage_log_events(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Stage the raw log into a typed, cleansed table. The previous
    staging table is replaced, and the stored rows are returned."""
    return replace_table(stage_events(read_log(spark, root)), "staging_events", out)


def stage_song_files(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Stage the song documents found at any depth below ``folder``: blanks
    to NULL, text cut to 256 characters, durations as decimals. The previous
    staging table is replaced, and the stored rows are returned."""
    songs = scan_json_tree(spark, folder, schema=SONG_CATALOG_SCHEMA)
    texts = [f.name for f in SONG_CATALOG_SCHEMA.fields if f.dataType == StringType()]
    clean = stage_cleanse(songs, dict.fromkeys(texts, 256)).withColumn("duration", F.col("duration").cast("decimal(12,5)"))
    return replace_table(clean.select(*SONG_STAGING_COLUMNS), "staging_songs", out)


def play_rankings_by_user(spark: SparkSession, root: str) -> DataFrame:
    """Plays per listener name (names from each user's latest play), most
    plays first. Each user is combined map-side before the shuffle."""
    plays = plays_of(read_log(spark, root)).where(known_user())
    per_user = plays.groupBy("userId").agg(
        F.count(F.lit(1)).alias("n"),
        F.max_by(F.struct("firstName", "lastName"), F.struct(*ARRIVAL_ORDER)).alias("_name"),
    )
    ranked = per_user.groupBy(
        F.col("_name.firstName").alias("first_name"), F.col("_name.lastName").alias("last_name")
    ).agg(F.sum("n").cast("long").alias("num_plays"))
    return ranked.orderBy(
        F.col("num_plays").desc(), F.col("first_name").asc_nulls_last(), F.col("last_name").asc_nulls_last()
    )


def play_rankings_by_song(spark: SparkSession, root: str) -> DataFrame:
    """Plays per matched song and artist, most plays first.

    Plays are counted per match key before the join, so a heavily played
    song reaches the join as one row.
    """
    catalog = read_catalog(spark, root)
    per_key = plays_of(read_log(spark, root)).groupBy(
        "song", "artist", at_5("length").alias("len5")
    ).agg(F.count(F.lit(1)).alias("n"))
    matches = song_matches(catalog)
    hit = per_key.join(
        matches,
        (per_key.song == matches.title)
        & (per_key.artist == matches.artist_name)
        & (per_key.len5 == matches.dur5),
    )
    artists = artists_dimension_of(catalog).select("artist_id", F.col("name").alias("artist_display"))
    songs = songs_dimension_of(catalog).select("song_id", F.col("title").alias("song_title"))
    named = hit.select("song_id", "artist_id", "n").join(songs, "song_id").join(artists, "artist_id")
    ranked = named.groupBy(
        F.col("song_title").alias("song"), F.col("artist_display").alias("artist")
    ).agg(F.sum("n").cast("long").alias("num_plays"))
    return ranked.orderBy(
        F.col("num_plays").desc(), F.col("song").asc_nulls_last(), F.col("artist").asc_nulls_last()
    )


USER_COLUMNS = ("user_id", "first_name", "last_name", "gender", "level")


def user_batch(log: DataFrame) -> DataFrame:
    """Known users' plays as user rows with their arrival order."""
    return plays_of(log).where(known_user()).select(
        F.col("userId").alias("user_id"),
        F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"),
        "gender",
        "level",
        *ARRIVAL_ORDER,
    )


def empty_users(spark: SparkSession) -> DataFrame:
    """An empty users table. Built from an empty range so the optimizer
    knows it has no rows and joins against it by broadcast."""
    return spark.range(0).select(*[F.lit(None).cast("string").alias(c) for c in USER_COLUMNS])


def load_users_upsert(target: DataFrame, log: DataFrame) -> DataFrame:
    """Users loaded insert-or-update: ``level`` follows the latest play,
    names and gender keep their first value."""
    return upsert_columns(target, user_batch(log), ["user_id"], ["level"], list(ARRIVAL_ORDER))


def load_users_first_seen(target: DataFrame, log: DataFrame) -> DataFrame:
    """Users loaded insert-if-absent: an existing or first row never changes."""
    return insert_ignore(target, user_batch(log), ["user_id"], list(ARRIVAL_ORDER))


def user_level_upsert(spark: SparkSession, root: str) -> DataFrame:
    """The users table after an insert-or-update load of the whole log."""
    return load_users_upsert(empty_users(spark), read_log(spark, root))


def users_first_seen(spark: SparkSession, root: str) -> DataFrame:
    """The users table after an insert-if-absent load of the whole log."""
    return load_users_first_seen(empty_users(spark), read_log(spark, root))


def artist_surrogate_keys(spark: SparkSession, root: str, existing: DataFrame | None = None) -> DataFrame:
    """Dense artist keys in ascending artist id order; with ``existing``
    keys, those stay and new artists continue from the maximum."""
    catalog = read_catalog(spark, root)
    if existing is None:
        return dense_keys(catalog, "artist_id", "artist_key")
    return extend_keys(existing, catalog, "artist_id", "artist_key")


def song_catalog_constraints(spark: SparkSession, root: str) -> DataFrame:
    """Duplicate song ids, missing titles and artist ids, over-long text."""
    return check_constraints(
        read_table_plain(spark, root, "song_catalog"),
        key="song_id",
        not_null=["title", "artist_id"],
        widths={"title": 256, "artist_name": 256},
    )


def read_table_plain(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A raw table with its stored schema (for checks of that schema)."""
    return spark.read.parquet(table_path(root, name))


def activity_log_schema_check(spark: SparkSession, root: str) -> DataFrame:
    """The raw log's columns and types against the declared log schema."""
    expected: Sequence[tuple[str, str]] = [
        (f.name, f.dataType.simpleString()) for f in ACTIVITY_LOG_SCHEMA.fields
    ]
    return check_schema(spark, read_table_plain(spark, root, "activity_log"), expected)


_MATCH_SQL = """
  SELECT title, artist_name, CAST(duration AS DECIMAL(18,5)) AS dur5,
         MIN(song_id) AS song_id, arg_min_null(artist_id, song_id) AS artist_id
  FROM song_catalog GROUP BY 1, 2, 3
"""

SONGS_DIMENSION_SQL = """
SELECT DISTINCT song_id, title, artist_id, year, CAST(duration AS DECIMAL(12,5)) AS duration
FROM song_catalog
"""

ARTISTS_DIMENSION_SQL = """
SELECT artist_id, arg_min_null(artist_name, song_id) AS name,
       arg_min_null(CASE WHEN regexp_matches(artist_location, '^[ \\t\\n\\x0B\\f\\r]*$') THEN NULL
                    ELSE artist_location END, song_id) AS location,
       arg_min_null(artist_latitude, song_id) AS latitude, arg_min_null(artist_longitude, song_id) AS longitude
FROM song_catalog GROUP BY artist_id
"""

PLAY_USERS_DIMENSION_SQL = """
SELECT userId AS user_id,
       arg_max_null(firstName, (ts, sessionId, itemInSession)) AS first_name,
       arg_max_null(lastName, (ts, sessionId, itemInSession)) AS last_name,
       arg_max_null(gender, (ts, sessionId, itemInSession)) AS gender,
       arg_max_null(level, (ts, sessionId, itemInSession)) AS level
FROM activity_log WHERE page = 'NextSong' AND userId IS NOT NULL AND userId <> ''
GROUP BY userId
"""

PLAY_TIME_DIMENSION_SQL = """
SELECT epoch_ms(ts) AS start_time, CAST(hour(epoch_ms(ts)) AS INTEGER) AS hour,
       CAST(day(epoch_ms(ts)) AS INTEGER) AS day, CAST(weekofyear(epoch_ms(ts)) AS INTEGER) AS week,
       CAST(month(epoch_ms(ts)) AS INTEGER) AS month, CAST(year(epoch_ms(ts)) AS INTEGER) AS year,
       dayname(epoch_ms(ts)) AS weekday
FROM (SELECT DISTINCT ts FROM activity_log WHERE page = 'NextSong')
"""

PLAY_RANKINGS_BY_USER_SQL = """
WITH u AS (
  SELECT userId, COUNT(*) AS n,
         arg_max_null(firstName, (ts, sessionId, itemInSession)) AS first_name,
         arg_max_null(lastName, (ts, sessionId, itemInSession)) AS last_name
  FROM activity_log WHERE page = 'NextSong' AND userId IS NOT NULL AND userId <> ''
  GROUP BY userId)
SELECT first_name, last_name, CAST(SUM(n) AS BIGINT) AS num_plays FROM u
GROUP BY first_name, last_name
ORDER BY num_plays DESC, first_name, last_name
"""

PLAY_RANKINGS_BY_SONG_SQL = f"""
WITH m AS ({_MATCH_SQL}),
a AS (SELECT artist_id, arg_min_null(artist_name, song_id) AS name FROM song_catalog GROUP BY artist_id),
s AS (SELECT song_id, any_value(title) AS title FROM song_catalog GROUP BY song_id)
SELECT s.title AS song, a.name AS artist, COUNT(*) AS num_plays
FROM activity_log l
JOIN m ON l.song = m.title AND l.artist = m.artist_name AND CAST(l.length AS DECIMAL(18,5)) = m.dur5
JOIN s ON m.song_id = s.song_id JOIN a ON m.artist_id = a.artist_id
WHERE l.page = 'NextSong'
GROUP BY 1, 2 ORDER BY num_plays DESC, song, artist
"""

USER_LEVEL_UPSERT_SQL = """
SELECT userId AS user_id,
       arg_min_null(firstName, (ts, sessionId, itemInSession)) AS first_name,
       arg_min_null(lastName, (ts, sessionId, itemInSession)) AS last_name,
       arg_min_null(gender, (ts, sessionId, itemInSession)) AS gender,
       arg_max_null(level, (ts, sessionId, itemInSession)) AS level
FROM activity_log WHERE page = 'NextSong' AND userId IS NOT NULL AND userId <> ''
GROUP BY userId
"""

USERS_FIRST_SEEN_SQL = """
SELECT userId AS user_id,
       arg_min_null(firstName, (ts, sessionId, itemInSession)) AS first_name,
       arg_min_null(lastName, (ts, sessionId, itemInSession)) AS last_name,
       arg_min_null(gender, (ts, sessionId, itemInSession)) AS gender,
       arg_min_null(level, (ts, sessionId, itemInSession)) AS level
FROM activity_log WHERE page = 'NextSong' AND userId IS NOT NULL AND userId <> ''
GROUP BY userId
"""

ARTIST_SURROGATE_KEYS_SQL = """
SELECT artist_id, CAST(ROW_NUMBER() OVER (ORDER BY artist_id COLLATE "C") AS BIGINT) AS artist_key
FROM (SELECT DISTINCT artist_id FROM song_catalog WHERE artist_id IS NOT NULL)
"""

SONG_CATALOG_CONSTRAINTS_SQL = """
SELECT 'duplicate_song_id' AS check_name,
       (SELECT COUNT(*) FROM (SELECT song_id FROM song_catalog GROUP BY song_id HAVING COUNT(*) > 1)) AS failures
UNION ALL SELECT 'null_title', COUNT(*) FILTER (WHERE title IS NULL) FROM song_catalog
UNION ALL SELECT 'null_artist_id', COUNT(*) FILTER (WHERE artist_id IS NULL) FROM song_catalog
UNION ALL SELECT 'title_over_256', COUNT(*) FILTER (WHERE length(title) > 256) FROM song_catalog
UNION ALL SELECT 'artist_name_over_256', COUNT(*) FILTER (WHERE length(artist_name) > 256) FROM song_catalog
"""
SONG_CATALOG_CONSTRAINTS_SQL = f"""
SELECT check_name, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed
FROM ({SONG_CATALOG_CONSTRAINTS_SQL})
"""

STAGE_LOG_EVENTS_SQL = """
SELECT
  CASE WHEN regexp_matches(artist, '^[ \\t\\n\\x0B\\f\\r]*$') THEN NULL ELSE artist END AS artist,
  CASE WHEN regexp_matches(auth, '^[ \\t\\n\\x0B\\f\\r]*$') THEN NULL ELSE auth END AS auth,
  CASE WHEN regexp_matches(firstName, '^[ \\t\\n\\x0B\\f\\r]*$') THEN NULL ELSE firstName END AS firstName,
  CASE WHEN regexp_matches(gender, '^[ \\t\\n\\x0B\\f\\r]*$') THEN NULL ELSE gender END AS gender,
  itemInSession,
  CASE WHEN regexp_matches(lastName, '^[ \\t\\n\\x0B\\f\\r]*$') THEN NULL ELSE lastName END AS lastName,
  CAST(length AS DECIMAL(12,5)) AS length,
  CASE WHEN regexp_matches(level, '^[ \\t\\n\\x0B\\f\\r]*$') THEN NULL ELSE level END AS level,
  CASE WHEN regexp_matches(location, '^[ \\t\\n\\x0B\\f\\r]*$') THEN NULL ELSE location END AS location,
  CASE WHEN regexp_matches(method, '^[ \\t\\n\\x0B\\f\\r]*$') THEN NULL ELSE method END AS method,
  CASE WHEN regexp_matches(page, '^[ \\t\\n\\x0B\\f\\r]*$') THEN NULL ELSE page END AS page,
  registration, sessionId,
  CASE WHEN regexp_matches(song, '^[ \\t\\n\\x0B\\f\\r]*$') THEN NULL ELSE song END AS song,
  status, epoch_ms(ts) AS ts,
  CASE WHEN regexp_matches(userAgent, '^[ \\t\\n\\x0B\\f\\r]*$') THEN NULL ELSE userAgent END AS userAgent,
  TRY_CAST(userId AS BIGINT) AS userId
FROM activity_log
"""
