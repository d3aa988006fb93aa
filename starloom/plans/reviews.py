"""Product reviews: best-rated titles, and the columnar copy of review files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, StringType, StructField, StructType

from starloom.operators.ranking import top_k
from starloom.sinks.files import to_columnar
from starloom.sources.files import read_text_table

REVIEW_SCHEMA = StructType(
    [
        StructField("customer_id", StringType()),
        StructField("review_date", DateType()),
        StructField("review_rating", IntegerType()),
        StructField("product_id", StringType()),
        StructField("product_title", StringType()),
    ]
)


def top_rated(reviews: DataFrame, year: int = 1998, k: int = 20) -> DataFrame:
    """The ``k`` titles with the best mean rating among reviews of ``year``.

    The year is a date range, which reaches a Parquet scan as pushed
    filters; ``year(date) = n`` would not.
    """
    lo = F.lit(f"{year}-01-01").cast("date")
    hi = F.lit(f"{year + 1}-01-01").cast("date")
    dated = reviews.where(
        (F.col("review_date") >= lo) & (F.col("review_date") < hi) & F.col("review_rating").isNotNull()
    )
    means = dated.groupBy(F.col("product_title").alias("title")).agg(
        F.avg("review_rating").cast("double").alias("avg_rating")
    )
    return top_k(means, [F.col("avg_rating").desc(), F.col("title").asc_nulls_last()], k)


def reviews_to_columnar(spark: SparkSession, src: str, dst: str, codec: str = "zstd") -> DataFrame:
    """Copy review text files (CSV with a header) to compressed Parquet under
    the declared review schema; the row counts of both must agree."""
    copied = to_columnar(spark, src, dst, REVIEW_SCHEMA, header=True, codec=codec)
    text_rows = read_text_table(spark, src).count()
    if copied.count() != text_rows:
        raise RuntimeError(f"columnar copy has {copied.count()} rows, text has {text_rows}")
    return copied
