"""List input files with their line counts before a load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def source_manifest(spark: SparkSession, path: str, pattern: str | None = None) -> DataFrame:
    """One row per input file with at least one line: ``file_path`` and
    ``line_count``. Counting runs in the executors over every file; empty
    files have no lines and so no row."""
    reader = spark.read.option("recursiveFileLookup", True)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    lines = reader.text(path).select(F.col("_metadata.file_path").alias("file_path"))
    return lines.groupBy("file_path").agg(F.count(F.lit(1)).alias("line_count"))


def dated_manifest(manifest: DataFrame, date_pattern: str = r"(\d{4}-\d{2}-\d{2})") -> DataFrame:
    """Manifest rows keyed by the date in each file name."""
    return manifest.select(
        F.to_date(F.regexp_extract("file_path", date_pattern, 1)).alias("file_date"), "line_count"
    )
