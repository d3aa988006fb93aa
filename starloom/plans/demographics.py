"""The state demographics dimension of the arrivals star.

City rows arrive once per (city, race) with the city-level columns repeated
on each. Pivoting first gives one row per city with a column per race, so
that summing to states counts each city's population once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.catalog import read_dimension
from starloom.functions.values import whole_number
from starloom.operators.aggregates import pivot_sum, share_of_total

# The race groups of the demographics source, as they appear in its rows.
RACES = (
    "American Indian and Alaska Native",
    "Asian",
    "Black or African-American",
    "Hispanic or Latino",
    "White",
)

CITY_COLUMNS = (
    "city", "state", "median_age", "male_population", "female_population", "total_population",
    "number_of_veterans", "foreign_born", "average_household_size", "state_code",
)


def _snake(name: str) -> str:
    return name.lower().replace(" ", "_").replace("-", "_")


def city_demographics_wide(demographics: DataFrame) -> DataFrame:
    """One row per city with a count column per race (missing races 0)."""
    rows = demographics.withColumn("count", whole_number("count", "long"))
    return pivot_sum(rows, list(CITY_COLUMNS), "race", list(RACES), "count")


def demographics_dimension_of(demographics: DataFrame) -> DataFrame:
    """Per state: population totals, race counts and their shares of the
    total population, rounded half up to two places."""
    wide = city_demographics_wide(demographics)
    measures = ["total_population", "male_population", "female_population"]
    sums = [F.sum(whole_number(c, "long")).alias(c) for c in measures]
    sums += [F.sum(F.col(f"`{r}`")).cast("long").alias(_snake(r)) for r in RACES]
    states = wide.groupBy("state_code", "state").agg(*sums)
    parts = ["male_population", "female_population", *[_snake(r) for r in RACES]]
    return states.select(
        "*",
        *[share_of_total(F.col(p), F.col("total_population")).cast("decimal(10,2)").alias(f"{p}_ratio")
          for p in parts],
    )


def demographics_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Per-state population totals, race counts and their shares."""
    return demographics_dimension_of(read_dimension(spark, root, "city_demographics"))


def _sum_race(r: str) -> str:
    return f"SUM(CASE WHEN race = '{r}' THEN CAST(trunc(TRY_CAST(count AS DOUBLE)) AS BIGINT) ELSE 0 END)"


_CITY_SQL = f"""
SELECT {", ".join(CITY_COLUMNS)},
       {", ".join(f'{_sum_race(r)} AS {_snake(r)}' for r in RACES)}
FROM city_demographics GROUP BY {", ".join(CITY_COLUMNS)}
"""


def _ratio_sql(p: str) -> str:
    return (
        f"CASE WHEN total_population = 0 OR total_population IS NULL OR {p} IS NULL THEN NULL ELSE "
        f"CAST(CAST(({p} * 200 + total_population) // (2 * total_population) AS DECIMAL(38,0))"
        f" * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(10,2)) END AS {p}_ratio"
    )


DEMOGRAPHICS_DIMENSION_SQL = f"""
SELECT *, {", ".join(_ratio_sql(p) for p in
                     ["male_population", "female_population", *[_snake(r) for r in RACES]])}
FROM (
  SELECT state_code, state,
         SUM(CAST(trunc(TRY_CAST(total_population AS DOUBLE)) AS BIGINT)) AS total_population,
         SUM(CAST(trunc(TRY_CAST(male_population AS DOUBLE)) AS BIGINT)) AS male_population,
         SUM(CAST(trunc(TRY_CAST(female_population AS DOUBLE)) AS BIGINT)) AS female_population,
         {", ".join(f'CAST(SUM({_snake(r)}) AS BIGINT) AS {_snake(r)}' for r in RACES)}
  FROM ({_CITY_SQL}) c GROUP BY state_code, state)
"""
