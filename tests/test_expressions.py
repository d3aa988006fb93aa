"""Column expressions and small aggregations on known values."""

import datetime as dt

from pyspark.sql import functions as F

from starloom.functions import date_parts, parse_datetime, safe_divide, str_concat
from starloom.operators.aggregates import agg_having, count_values


def test_text_and_number_expressions(spark):
    df = spark.createDataFrame([("a", "b", 6, 3), ("a", None, 1, 0)], "x string, y string, n int, d int")
    got = df.orderBy(F.desc("n")).select(str_concat("x", "y"), safe_divide("n", "d")).collect()
    assert [tuple(r) for r in got] == [("ab", 2.0), (None, None)]


def test_dates_are_parsed_and_taken_apart(spark):
    df = spark.createDataFrame([("31/12/2024 23:05",), ("no date",)], "t string")
    parsed = df.select(parse_datetime("t", "dd/MM/yyyy HH:mm").alias("at"), parse_datetime("t", "dd/MM/yyyy HH:mm", as_date=True).alias("day"))
    good, bad = parsed.orderBy(F.desc_nulls_last("day")).select("day", *[c.alias(n) for n, c in date_parts("at").items()]).collect()
    assert tuple(good) == (dt.date(2024, 12, 31), 23, 31, 1, 12, 4, 2024)
    assert set(bad) == {None}


def test_counts_and_filtered_groups(spark):
    df = spark.createDataFrame([("a", 1), ("a", 5), ("b", 2), (None, 9)], "k string, v int")
    assert {tuple(r) for r in count_values(df, "k").collect()} == {("a", 2), ("b", 1), (None, 1)}
    kept = agg_having(df, ["k"], {"total": F.sum("v")}, F.col("total") > 5)
    assert {tuple(r) for r in kept.collect()} == {("a", 6), (None, 9)}
