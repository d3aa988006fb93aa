"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starloom.session import scratch_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once and read back.

    Later branches then agree with each other, survive lost executors, read
    only the columns they need, and are planned from the table's real size.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
