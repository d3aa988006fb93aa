"""The raw sources of the arrivals star, each in its own file format, and an
assessment of their columns before modelling."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.sources.files import read_text_table, scan_json_multiline, scan_parquet

AIRLINES_SCHEMA = (
    "Airline_ID int, Name string, Alias string, IATA string, ICAO string, Callsign string, Country string, Active string"
)
COUNTRIES_SCHEMA = "code string, country_name string"


def read_arrival_sources(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The seven sources below ``folder``, by name. Airlines have no header
    and take a declared schema; the other text files are read as text."""
    return {
        "city_demographics": read_text_table(spark, f"{folder}/city_demographics", sep=";"),
        "airport_codes": read_text_table(spark, f"{folder}/airport_codes"),
        "visa_codes": read_text_table(spark, f"{folder}/visa_codes"),
        "travel_modes": read_text_table(spark, f"{folder}/travel_modes"),
        "airlines": read_text_table(spark, f"{folder}/airlines", AIRLINES_SCHEMA, header=False),
        "country_codes": scan_json_multiline(spark, f"{folder}/country_codes", COUNTRIES_SCHEMA),
        "arrivals": scan_parquet(spark, f"{folder}/arrivals"),
    }


def assess_columns(df: DataFrame) -> DataFrame:
    """``column_name, row_count, null_count, distinct_count`` for every column,
    exactly and in one pass.

    Each row becomes one value per column. Equal values are counted before
    they are sent, so a value that fills a column costs one row per task.
    """
    values = [F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("string").alias("value")) for c in df.columns]
    counted = df.select(F.explode(F.array(*values)).alias("v")).groupBy("v.column_name", "v.value").agg(F.count("*").alias("n"))
    return counted.groupBy("column_name").agg(
        F.sum("n").alias("row_count"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("null_count"),
        F.count("value").alias("distinct_count"),
    )


def arrival_sources_assessment(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, NULLs and distinct values of every column of the seven sources."""
    tables = read_arrival_sources(spark, folder)
    found = [assess_columns(df).select(F.lit(name).alias("source"), "*") for name, df in tables.items()]
    return reduce(DataFrame.union, found)
