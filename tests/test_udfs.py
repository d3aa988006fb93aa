"""Each Python extension point gives the same result as its built-in twin."""

import pandas as pd
from pyspark.sql import Row
from pyspark.sql import functions as F

from starloom.functions import udfs
from starloom.functions.values import conform
from starloom.plans import weblogs
from starloom.sources.files import from_rows, sql_over_views


def test_vectorized_hour_equals_builtin(spark, sf_small):
    log = spark.read.parquet(f"{sf_small}/activity_log.parquet").select("ts")
    hour = udfs.vectorized_udf(
        lambda ts: pd.to_datetime(ts, unit="ms", utc=True).dt.hour.astype("int32"), "int"
    )
    out = log.select(hour("ts").alias("a"), F.hour(F.timestamp_millis("ts")).alias("b"))
    assert out.where(F.col("a") != F.col("b")).count() == 0


def test_python_udf_defaults_to_string(spark):
    df = spark.createDataFrame([Row(n=1), Row(n=None)])
    flag = udfs.python_udf(lambda n: None if n is None else n > 0)
    out = df.select(flag("n").alias("f"))
    assert dict(out.dtypes)["f"] == "string"
    assert sorted(str(r.f) for r in out.collect()) == ["None", "true"]


def test_sql_function_equals_builtin(spark):
    udfs.register_sql_function(spark, "lower_py", lambda s: s.str.lower(), "string")
    df = spark.createDataFrame([Row(s="AbC"), Row(s="é")])
    df.createOrReplaceTempView("udf_words")
    out = spark.sql("SELECT lower_py(s) AS a, lower(s) AS b FROM udf_words").collect()
    assert all(r.a == r.b for r in out)


def test_map_udf_parses_like_builtin(spark):
    import re

    pattern = re.compile(r'^(\S+) (\S+) (\S+) \[([\w:/]+\s[+\-]\d{4})\] "(\S+) (\S+)\s*(\S*)" (\d{3}) (\S+)',
                         re.ASCII)

    def parse(line):
        m = pattern.search(line or "")
        return None if m is None else {"host": m.group(1), "endpoint": m.group(6)}

    # Made-up log lines for the test.
    lines = spark.createDataFrame([Row(value='h1 - - [01/Mar/2026:00:01:30 +0000] "GET /a HTTP/1.1" 200 5'),
                                   Row(value="junk")])
    fields = udfs.map_udf(parse)
    got = lines.select("value", fields("value").alias("m"))
    parsed = weblogs.parse_access_log(lines)
    joined = got.join(parsed, "value")
    rows = joined.select(F.col("m")["host"].alias("a"), F.col("host").alias("b")).collect()
    assert all(r.a == r.b for r in rows)


def test_map_batches_equals_builtin(spark):
    df = spark.range(100).withColumnRenamed("id", "n")
    doubled = udfs.map_batches(df, lambda pdf: pdf.assign(n=pdf.n * 2), "n long")
    assert doubled.exceptAll(df.select((F.col("n") * 2).alias("n"))).count() == 0


def test_conform_rows_and_views(spark):
    raw = from_rows(spark, [("1.0", "x", "2.5"), ("bad", "y", None)], "a string, b string, c string")
    out = conform(raw, {"code": ("a", "int"), "name": ("b", "string"), "value": ("c", "double")})
    assert [tuple(r) for r in out.orderBy("name").collect()] == [(1, "x", 2.5), (None, "y", None)]
    res = sql_over_views(spark, "SELECT name FROM conformed WHERE code = 1", conformed=out)
    assert [r.name for r in res.collect()] == ["x"]
