"""Row counts and covered time spans of the timed raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.catalog import read_table
from starloom.functions.time import from_day_offset, from_epoch_millis
from starloom.operators.quality import table_census as census_of


def table_census(spark: SparkSession, root: str) -> DataFrame:
    """One row per timed table: rows, first and last time (UTC)."""
    return census_of(
        {
            "activity_log": (read_table(spark, root, "activity_log"), from_epoch_millis("ts")),
            "bike_trips": (read_table(spark, root, "bike_trips"), F.col("start_time")),
            "arrivals": (
                read_table(spark, root, "arrivals"),
                from_day_offset("arrdate").cast("timestamp"),
            ),
        }
    )


TABLE_CENSUS_SQL = """
SELECT 'activity_log' AS table_name, COUNT(*) AS row_count, epoch_ms(MIN(ts)) AS first_time,
       epoch_ms(MAX(ts)) AS last_time FROM activity_log
UNION ALL
SELECT 'bike_trips', COUNT(*), CAST(MIN(start_time) AS TIMESTAMP), CAST(MAX(start_time) AS TIMESTAMP)
FROM bike_trips
UNION ALL
SELECT 'arrivals', COUNT(*),
       CAST(DATE '1960-01-01' + CAST(trunc(MIN(arrdate)) AS INTEGER) AS TIMESTAMP),
       CAST(DATE '1960-01-01' + CAST(trunc(MAX(arrdate)) AS INTEGER) AS TIMESTAMP)
FROM arrivals
"""
