"""The song-play star loaded piece by piece.

A play id is made from the play's time, so a play that was loaded before lies
among the stored plays of the same day. Each load reads only the days that
it brings plays for, appends what is new, and leaves all earlier files as
they are. Users keep the time of their latest play, so that loads can come in
any order.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from starloom.functions.time import from_epoch_millis
from starloom.operators.merge import last_per_key
from starloom.operators.quality import check_has_rows, raise_on_failure
from starloom.plans.music import ARRIVAL_ORDER, known_user, plays_of, read_catalog, read_log
from starloom.plans.play_star import checked_plays
from starloom.session import scratch_path

FACT_SCHEMA = (
    "playid string, start_time timestamp, userid string, level string, songid string, artistid string, "
    "sessionid long, location string, user_agent string, start_date date"
)
USERS_SCHEMA = (
    "user_id string, first_name string, last_name string, gender string, level string, "
    "ts long, sessionId long, itemInSession long"
)
REPORT_SCHEMA = "load_month date, staged_rows long, plays_added long, matched_plays long, users_added long, plays_total long"


def stored_plays(spark: SparkSession, path: str) -> DataFrame:
    """All plays loaded to ``path`` so far."""
    spark.createDataFrame([], FACT_SCHEMA).write.mode("append").partitionBy("start_date").parquet(f"{path}/songplays")
    return spark.read.schema(FACT_SCHEMA).parquet(f"{path}/songplays")


def stored_users(spark: SparkSession, path: str) -> DataFrame:
    """One row per listener, as of the latest play loaded to ``path``."""
    spark.createDataFrame([], USERS_SCHEMA).write.mode("append").parquet(f"{path}/users")
    return spark.read.schema(USERS_SCHEMA).parquet(f"{path}/users")


def append_plays(log: DataFrame, catalog: DataFrame, path: str) -> tuple[int, int]:
    """Append the plays of ``log`` that ``path`` lacks; how many these are,
    and how many of them match a song."""
    spark = log.sparkSession
    first, last = plays_of(log).agg(F.min("ts"), F.max("ts")).first()
    if first is None:
        return 0, 0
    days = [dt.datetime.fromtimestamp(ms / 1000, dt.timezone.utc).date() for ms in (first, last)]
    known = stored_plays(spark, path).where(F.col("start_date").between(*days))
    new = checked_plays(catalog, log, known).withColumn("start_date", F.to_date("start_time"))
    # Counted after the last shuffle, by the tasks that append the rows.
    counts = Observation()
    new = new.hint("rebalance", "start_date").observe(
        counts, F.count(F.lit(1)).alias("added"), F.count("songid").alias("matched")
    )
    new.write.mode("append").partitionBy("start_date").parquet(f"{path}/songplays")
    return counts.get["added"], counts.get["matched"]


def merge_users(log: DataFrame, path: str) -> int:
    """Bring the users up to date with the plays of ``log``; how many are new."""
    spark = log.sparkSession
    before = stored_users(spark, path)
    batch = plays_of(log).where(known_user()).select(
        F.col("userId").alias("user_id"), F.col("firstName").alias("first_name"), F.col("lastName").alias("last_name"),
        "gender", "level", "ts", "sessionId", F.col("itemInSession").cast("long").alias("itemInSession"),
    )
    both = before.unionByName(batch)
    # The merged rows read the table that they replace, so they are set aside first.
    aside = scratch_path(spark, "users")
    last_per_key(both, ["user_id"], list(ARRIVAL_ORDER)).select(before.columns).write.parquet(aside)
    merged = spark.read.schema(USERS_SCHEMA).parquet(aside)
    # Every listener has one row, and none is ever removed.
    added = merged.count() - before.count()
    merged.write.mode("overwrite").parquet(f"{path}/users")
    return added


def play_star_monthly_loads(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Load the log month by month; one row for each load with what it added.

    Loading a month again adds nothing. The run fails if no play or no user
    was loaded.
    """
    out = out or scratch_path(spark, "play_star_loads")
    log, catalog = read_log(spark, root), read_catalog(spark, root)
    month = F.to_date(F.date_trunc("month", from_epoch_millis("ts")))
    staged = log.groupBy(month.alias("month")).count().where("month is not null").orderBy("month").collect()
    report, total = [], stored_plays(spark, out).count()
    for start, rows in staged:
        end = (start + dt.timedelta(days=32)).replace(day=1)
        low, high = (int(dt.datetime(d.year, d.month, 1, tzinfo=dt.timezone.utc).timestamp() * 1000) for d in (start, end))
        part = log.where((F.col("ts") >= low) & (F.col("ts") < high))
        users = merge_users(part, out)
        added, matched = append_plays(part, catalog, out)
        total += added
        report.append((start, rows, added, matched, users, total))
    tables = {"songplays": stored_plays(spark, out), "users": stored_users(spark, out)}
    raise_on_failure(check_has_rows(tables), "monthly play loads")
    return spark.createDataFrame(report, REPORT_SCHEMA)


PLAY_STAR_MONTHLY_LOADS_SQL = """
WITH l AS (SELECT *, CAST(date_trunc('month', epoch_ms(ts)) AS DATE) AS load_month FROM activity_log),
s AS (SELECT load_month, COUNT(*) AS staged_rows FROM l GROUP BY 1),
p AS (SELECT DISTINCT load_month, sessionId, itemInSession, ts, song, artist, CAST(length AS DECIMAL(18,5)) AS len
      FROM l WHERE page = 'NextSong'),
m AS (SELECT DISTINCT title, artist_name, CAST(duration AS DECIMAL(18,5)) AS len FROM song_catalog),
a AS (SELECT p.load_month, COUNT(*) AS plays_added, COUNT(m.title) AS matched_plays
      FROM p LEFT JOIN m ON p.song = m.title AND p.artist = m.artist_name AND p.len = m.len GROUP BY 1),
f AS (SELECT userId, MIN(load_month) AS load_month FROM l WHERE page = 'NextSong' AND userId <> '' GROUP BY 1),
u AS (SELECT load_month, COUNT(*) AS users_added FROM f GROUP BY 1)
SELECT load_month, staged_rows, COALESCE(plays_added, 0) AS plays_added, COALESCE(matched_plays, 0) AS matched_plays,
       COALESCE(users_added, 0) AS users_added,
       CAST(SUM(COALESCE(plays_added, 0)) OVER (ORDER BY load_month) AS BIGINT) AS plays_total
FROM s LEFT JOIN a USING (load_month) LEFT JOIN u USING (load_month)
"""
