"""Reading the raw tables of a data folder.

A data folder holds one Parquet file (or folder) per table, named
``<table>.parquet``. Reads are lazy: Catalyst prunes columns and pushes
filters into the Parquet scan, so callers select only what they use.

``FIXED_TABLES`` lists the code lists and lookup tables whose size does
not grow with the data (hundreds to a few thousand rows). Only these are
hinted for broadcast; every growing table is left to Spark's size-checked
broadcast decision (``spark.sql.autoBroadcastJoinThreshold`` and adaptive
execution's runtime statistics), with a shuffled join beyond it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Lookup tables whose row count is bounded independently of the data size.
FIXED_TABLES = frozenset(
    {
        "region",
        "nation",
        "bike_stations",
        "country_codes",
        "visa_codes",
        "travel_modes",
        "airport_codes",
        "city_demographics",
        "airlines",
    }
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Lazily read table ``name`` from data folder ``root``."""
    return spark.read.parquet(table_path(root, name))


def read_dimension(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a table meant for the build side of a join.

    Fixed-size lookup tables get a broadcast hint; growing tables are
    returned plain so that the optimizer decides from their measured size.
    """
    df = read_table(spark, root, name)
    return F.broadcast(df) if name in FIXED_TABLES else df
