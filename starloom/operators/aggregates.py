"""Aggregation helpers: summaries, pivots, ratios, profiles, line counts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.values import rounded_decimal


def fact_summary(df: DataFrame, fact: str, by: str, extra: Sequence[Column] = ()) -> DataFrame:
    """Per group: ``max_<fact>``, ``min_<fact>`` and ``average_<fact>`` (an
    exact decimal mean for decimal facts), plus any ``extra`` aggregates, in
    one aggregation."""
    return df.groupBy(by).agg(
        *extra,
        F.max(fact).alias(f"max_{fact}"),
        F.min(fact).alias(f"min_{fact}"),
        F.avg(fact).alias(f"average_{fact}"),
    )


def pivot_sum(
    df: DataFrame,
    keys: Sequence[str],
    pivot_col: str,
    values: Sequence[str],
    measure: str,
    fill: int | float = 0,
) -> DataFrame:
    """Long to wide: one column per listed value, missing cells ``fill``.

    The value list is given, so Spark needs no extra job to discover it. A
    value outside the list is an error; rows without a value add to no column.
    """
    value = F.col(pivot_col)
    unknown = F.raise_error(F.concat(F.lit(f"{pivot_col} has a value without a column: "), value.cast("string")))
    checked = df.withColumn(pivot_col, F.when(value.isNull() | value.isin(list(values)), value).otherwise(unknown))
    wide = checked.groupBy(*keys).pivot(pivot_col, list(values)).sum(measure)
    return wide.fillna({v: fill for v in values})


def share_of_total(part: Column, total: Column, scale: int = 2) -> Column:
    """Ratio of two whole-number sums, rounded half up; NULL when the total
    is zero.

    The operands are ``decimal(20,0)`` so the exact quotient keeps 18
    decimals before the final rounding, which avoids rounding twice.
    """
    return rounded_decimal(
        F.try_divide(part.cast("decimal(20,0)"), total.cast("decimal(20,0)")), 38, scale
    )


def profile(df: DataFrame, cols: Sequence[str], name_col: str = "column_name") -> DataFrame:
    """Count, mean, sample standard deviation, min and max per column, as
    doubles, in one aggregation pass (one row per column after a stack)."""
    aggs = []
    for c in cols:
        x = F.col(c).cast("double")
        aggs += [
            F.count(x).alias(f"{c}__n"),
            F.avg(x).alias(f"{c}__mean"),
            F.stddev_samp(x).alias(f"{c}__stddev"),
            F.min(x).alias(f"{c}__min"),
            F.max(x).alias(f"{c}__max"),
        ]
    wide = df.agg(*aggs)
    stack = ", ".join(
        f"'{c}', `{c}__n`, `{c}__mean`, `{c}__stddev`, `{c}__min`, `{c}__max`" for c in cols
    )
    return wide.selectExpr(
        f"stack({len(cols)}, {stack}) as ({name_col}, n, mean, stddev, min, max)"
    ).select(
        name_col,
        F.col("n").cast("long").alias("n"),
        F.col("mean").cast("double").alias("mean"),
        F.when(F.col("n") >= 2, F.col("stddev")).cast("double").alias("stddev"),
        F.col("min").cast("double").alias("min"),
        F.col("max").cast("double").alias("max"),
    )


def count_values(df: DataFrame, col: str, out: str = "count") -> DataFrame:
    """Occurrences of each distinct value of ``col`` (map, combine, reduce)."""
    return df.groupBy(col).agg(F.count(F.lit(1)).alias(out))


def agg_having(
    df: DataFrame, keys: Sequence[str], measures: Mapping[str, Column], predicate: Column
) -> DataFrame:
    """Aggregate, then keep the groups that satisfy ``predicate``."""
    return df.groupBy(*keys).agg(*[m.alias(n) for n, m in measures.items()]).where(predicate)
