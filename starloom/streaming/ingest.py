"""Take each newly arrived file exactly once, partitioned by event date.

The file source remembers which files it has taken in its checkpoint, and
the Parquet sink commits each micro-batch in its metadata log, so a stop
and restart neither loses nor repeats a file, and a run with no new files
adds nothing. ``availableNow`` processes what has arrived and stops, which
suits a scheduled load; the same query runs continuously with another
trigger.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StructType

from starloom.functions.time import from_epoch_millis
from starloom.session import checkpoint_dir
from starloom.sources.schemas import ACTIVITY_LOG_SCHEMA

#: Most files that a batch adds to a date.
FILES_PER_DATE = 4


def ingest_new_files(
    spark: SparkSession,
    source_dir: str,
    target: str,
    checkpoint: str,
    schema: StructType,
    event_date: Column,
    fmt: str = "parquet",
    file_pattern: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Append every new file under ``source_dir`` to ``target`` with an
    ``event_date`` partition column, then return the target table.

    The schema is declared; a stream never infers one. Rows keep their own
    event date, so late rows land in the partition they belong to. Rows are
    dealt out by date first, each date to at most ``FILES_PER_DATE`` tasks, so
    that a task sorts few rows and opens few files, whatever size the new
    files have.
    """
    reader = spark.readStream.schema(schema).format(fmt)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    rows = reader.load(source_dir).withColumn("event_date", event_date)
    hashed = [f.name for f in schema.fields if not isinstance(f.dataType, MapType)]
    rows = rows.repartition("event_date", F.pmod(F.xxhash64(*hashed), F.lit(FILES_PER_DATE)))
    query = (
        rows.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .partitionBy("event_date")
        .outputMode("append")
        .trigger(availableNow=True)
        .start(target)
    )
    query.awaitTermination()
    return spark.read.parquet(target)


def ingest_activity_files(
    spark: SparkSession, source_dir: str, target: str, checkpoint: str,
    file_pattern: str | None = None, fmt: str = "parquet",
) -> DataFrame:
    """Ingest activity-log files; ``event_date`` is the UTC date of ``ts``."""
    return ingest_new_files(
        spark, source_dir, target, checkpoint, ACTIVITY_LOG_SCHEMA,
        F.to_date(from_epoch_millis("ts")), fmt=fmt, file_pattern=file_pattern,
    )


def log_stream_ingest(spark: SparkSession, root: str, target: str | None = None,
                      checkpoint: str | None = None) -> DataFrame:
    """Ingest the activity log's files from data folder ``root`` into an
    event-date partitioned table. Target and stream checkpoint default to
    fresh folders under the session's checkpoint folder; pass the same ones
    again to resume."""
    base = checkpoint_dir(spark).rstrip("/")
    import uuid

    run = uuid.uuid4().hex[:12]
    target = target or f"{base}/activity_by_date-{run}"
    checkpoint = checkpoint or f"{base}/activity_stream-{run}"
    # A pattern, since a stream takes a folder or a pattern but no single
    # file: the table is one file or a folder of part files.
    return ingest_activity_files(spark, f"{root.rstrip('/')}/activity_log.parque[t]", target, checkpoint)


LOG_STREAM_INGEST_SQL = """
SELECT *, CAST(epoch_ms(ts) AS DATE) AS event_date FROM activity_log
"""
