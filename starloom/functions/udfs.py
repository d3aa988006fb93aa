"""The extension point for Python logic, from fastest to slowest.

Built-in expressions stay inside generated code and should be the first
choice. When Python is needed, these helpers run it over Arrow batches so a
call handles thousands of rows at once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, MapType, StringType, StructType


def vectorized_udf(fn: Callable[..., pd.Series], return_type: DataType | str) -> Callable[..., Column]:
    """A pandas UDF: ``fn`` takes and returns pandas Series, one Arrow batch
    per call."""
    return F.pandas_udf(fn, return_type)


def python_udf(fn: Callable, return_type: DataType | str = StringType()) -> Callable[..., Column]:
    """A per-value Python function, still moved in Arrow batches. Without a
    return type the result is a string, as an untyped UDF's would be."""
    return F.udf(fn, return_type, useArrow=True)


def register_sql_function(
    spark: SparkSession, name: str, fn: Callable[..., pd.Series], return_type: DataType | str
) -> None:
    """Make a vectorized Python function callable from SQL as ``name``."""
    spark.udf.register(name, F.pandas_udf(fn, return_type))


def map_udf(fn: Callable[[str], dict | None]) -> Callable[..., Column]:
    """A function from text to a string-to-string map (NULL for no map)."""
    return F.udf(fn, MapType(StringType(), StringType()), useArrow=True)


def map_batches(
    df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame], schema: StructType | str
) -> DataFrame:
    """Lazy element-wise map over Arrow batches of rows."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            yield fn(pdf)

    return df.mapInPandas(run, schema)
