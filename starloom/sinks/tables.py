"""Table loads: materialise, replace, append, bucketed layouts, JDBC."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starloom.session import table_location


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Replace the table at ``path`` with ``df`` (drop, then create as
    select) and return the stored table.

    Writing over a path that ``df`` itself reads would destroy the input, so
    callers write derived tables to their own paths.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def replace_table(df: DataFrame, name: str, path: str | None = None) -> DataFrame:
    """Store ``df`` as the catalogue table ``name`` in place of the previous
    one, and return the stored table.

    The files lie at ``path``, by default in the warehouse under the table's
    name. ``df`` must not read the table that it replaces.
    """
    path = path or table_location(df.sparkSession, name)
    df.write.mode("overwrite").option("path", path).saveAsTable(name)
    return df.sparkSession.table(name)


def load_append(df: DataFrame, path: str) -> None:
    """``INSERT ... SELECT`` semantics: add rows, no deduplication."""
    df.write.mode("append").parquet(path)


def load_replace(df: DataFrame, path: str) -> None:
    """Empty the table, then load it: the usual load for a dimension."""
    df.write.mode("overwrite").parquet(path)


def write_distributed(
    df: DataFrame,
    table: str,
    path: str,
    buckets: int,
    dist_key: str,
    sort_key: str | None = None,
) -> DataFrame:
    """Store ``df`` bucketed on ``dist_key`` (and sorted within buckets).

    Two tables bucketed the same way on the join key join without a
    shuffle. The table is external at ``path``; returns it from the catalog.
    """
    # Rows meet in the partition of their bucket first, so a bucket is one file.
    rows = df.repartition(buckets, dist_key)
    writer = rows.write.mode("overwrite").option("path", path).bucketBy(buckets, dist_key)
    if sort_key:
        writer = writer.sortBy(sort_key)
    writer.saveAsTable(table)
    return df.sparkSession.table(table)


def reset_tables(
    spark: SparkSession, namespace: str, schemas: Mapping[str, StructType], location: str
) -> None:
    """Drop and recreate a namespace with empty Parquet tables, repeatably."""
    spark.sql(f"DROP DATABASE IF EXISTS {namespace} CASCADE")
    spark.sql(f"CREATE DATABASE {namespace} LOCATION '{location}'")
    for name, schema in schemas.items():
        spark.createDataFrame([], schema).write.mode("overwrite").saveAsTable(
            f"{namespace}.{name}"
        )


def write_database(df: DataFrame, url: str, table: str, mode: str = "append",
                   properties: Mapping[str, str] | None = None) -> None:
    """Write rows to a relational table over JDBC, one connection per task."""
    df.write.jdbc(url, table, mode=mode, properties=dict(properties or {}))
