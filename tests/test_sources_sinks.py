"""Round trips through every reader and writer, on rows built from the
tables or by hand."""

import gzip
import os

from pyspark.sql import Row
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from starloom.plans.music import read_log
from starloom.sinks import files as sinks
from starloom.sinks import tables as table_sinks
from starloom.sources import database, files, manifest, staging
from starloom.sources.schemas import ACTIVITY_LOG_SCHEMA


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_json_lines_and_tree(spark, sf_small, scratch):
    log = read_log(spark, sf_small)
    log.write.json(f"{scratch}/a/b/c")
    assert same(files.scan_json(spark, f"{scratch}/a/b/c", ACTIVITY_LOG_SCHEMA), log)
    tree = files.scan_json_tree(spark, f"{scratch}/a", "*.json", ACTIVITY_LOG_SCHEMA)
    assert same(tree, log)


def test_multiline_json(spark, scratch):
    path = f"{scratch}/doc.json"
    with open(path, "w") as f:
        f.write('[\n {"a": 1,\n  "b": "x"},\n {"a": 2, "b": "y"}\n]\n')
    df = files.scan_json_multiline(spark, path)
    assert sorted((r.a, r.b) for r in df.collect()) == [(1, "x"), (2, "y")]


def test_csv_forms_with_quotes_blanks_and_gzip(spark, scratch):
    # Made-up rows with quotes, commas, blanks and NULLs.
    rows = [Row(a='say "hi", ok', b=1), Row(a=" padded ", b=None), Row(a="", b=3), Row(a=None, b=4)]
    df = spark.createDataFrame(rows, "a string, b int")
    sinks.write_csv(df, f"{scratch}/csv", null_value="\\N")
    typed = files.scan_csv_typed(spark, f"{scratch}/csv", df.schema, null_value="\\N")
    assert same(typed, df)
    assert files.scan_csv(spark, f"{scratch}/csv").schema.fields[1].dataType == StringType()
    sinks.write_csv(df, f"{scratch}/csv_plain")
    inferred = files.scan_csv_inferred(spark, f"{scratch}/csv_plain")
    assert inferred.schema["b"].dataType == IntegerType()
    os.makedirs(f"{scratch}/gz", exist_ok=True)
    for i in range(3):
        with gzip.open(f"{scratch}/gz/part-{i}.csv.gz", "wt") as f:
            f.write(f"{i};x{i}\n{i + 10};y{i}\n")
    schema = StructType([StructField("n", IntegerType()), StructField("s", StringType())])
    parts = files.scan_gzip_parts(spark, f"{scratch}/gz/part-", sep=";", schema=schema, partitions=4)
    assert parts.count() == 6 and parts.rdd.getNumPartitions() == 4


def test_csv_dir_and_skip_lines(spark, scratch):
    os.makedirs(f"{scratch}/days", exist_ok=True)
    for d in ("01", "02"):
        with open(f"{scratch}/days/2018-11-{d}-events.csv", "w") as f:
            f.write("title line\nname,n\n" + f"a{d},1\nb{d},2\n")
    schema = StructType([StructField("name", StringType()), StructField("n", IntegerType())])
    staged = files.stage_csv(spark, f"{scratch}/days", schema, skip=2)
    assert sorted(r.name for r in staged.collect()) == ["a01", "a02", "b01", "b02"]
    listing = manifest.source_manifest(spark, f"{scratch}/days", "*.csv")
    assert sorted(r.line_count for r in listing.collect()) == [4, 4]
    dated = manifest.dated_manifest(listing)
    assert dated.where(F.col("file_date").isNull()).count() == 0


def test_text_parquet_period_and_columnar(spark, sf_small, scratch):
    with open(f"{scratch}/t.txt", "w") as f:
        f.write("one\ntwo\n\nthree\n")
    assert files.scan_text(spark, f"{scratch}/t.txt").count() == 4
    trips = spark.read.parquet(f"{sf_small}/bike_trips.parquet").withColumns(
        {"year": F.year("start_time"), "month": F.month("start_time")}
    )
    sinks.write_partitioned(trips, f"{scratch}/lake", ["year", "month"])
    nov = files.scan_period(spark, f"{scratch}/lake", 2025, 11)
    assert nov.count() == trips.where("year = 2025 AND month = 11").count()
    assert set(nov.columns) == set(trips.columns)
    sinks.write_csv(trips.drop("year", "month"), f"{scratch}/trips_csv")
    schema = spark.read.parquet(f"{sf_small}/bike_trips.parquet").schema
    copied = sinks.to_columnar(spark, f"{scratch}/trips_csv", f"{scratch}/trips_pq", schema)
    assert same(copied, trips.drop("year", "month"))


def test_json_staging(spark, scratch):
    path = f"{scratch}/stage.json"
    with open(path, "w") as f:
        f.write('{"n": "39", "s": "x", "extra": 1}\n{"n": "bad", "S": "y"}\n{"s": "z"}\n')
    schema = StructType([StructField("n", IntegerType()), StructField("s", StringType())])
    got = sorted(files.stage_json_auto(spark, path, schema).collect(), key=str)
    assert [tuple(r) for r in got] == sorted([(39, "x"), (None, None), (None, "z")], key=str)
    by_path = files.stage_json_paths(spark, path, schema, ["$.n", "$.s"])
    assert by_path.where(F.col("n") == 39).count() == 1


def test_stage_cleanse(spark):
    df = spark.createDataFrame([Row(a="", b="  ", c="abcdef", ts=1541105830796)])
    out = staging.stage_cleanse(df, widths={"c": 3}, epoch_ms=["ts"]).first()
    assert (out.a, out.b, out.c) == (None, None, "abc")
    assert str(out.ts) == "2018-11-01 20:57:10.796000"


def test_jdbc_round_trip(spark, scratch):
    url = f"jdbc:derby:{scratch}/derby;create=true"
    df = spark.createDataFrame([Row(id=i, name=f"n{i}") for i in range(20)])
    table_sinks.write_database(df, url, "people", mode="overwrite")
    back = database.scan_database(spark, url, "people", "id", 0, 20, 4)
    assert back.rdd.getNumPartitions() == 4
    assert sorted(r.ID if "ID" in back.columns else r.id for r in back.collect()) == list(range(20))


def test_table_loads(spark, scratch):
    df = spark.createDataFrame([Row(k=1, v="a")])
    table_sinks.load_replace(df, f"{scratch}/t")
    table_sinks.load_append(df, f"{scratch}/t")
    assert spark.read.parquet(f"{scratch}/t").count() == 2
    table_sinks.load_replace(df, f"{scratch}/t")
    assert spark.read.parquet(f"{scratch}/t").count() == 1
    schemas = {"users": StructType([StructField("id", IntegerType())])}
    table_sinks.reset_tables(spark, "starloom_test_ns", schemas, f"{scratch}/ns")
    table_sinks.reset_tables(spark, "starloom_test_ns", schemas, f"{scratch}/ns")
    assert spark.table("starloom_test_ns.users").count() == 0


def test_concurrent_writes_store_all_and_surface_errors(spark, scratch):
    import pytest

    good = {f"t{i}": spark.range(10 * (i + 1)) for i in range(5)}
    stored = sinks.write_parquet_tables(spark, good, f"{scratch}/many")
    assert {n: df.count() for n, df in stored.items()} == {f"t{i}": 10 * (i + 1) for i in range(5)}
    bad = {"ok": spark.range(3), "bad": spark.range(3).select(F.expr("raise_error('boom')").alias("x"))}
    with pytest.raises(Exception, match="boom"):
        sinks.write_parquet_tables(spark, bad, f"{scratch}/bad")


def test_text_table_can_be_compressed(spark, scratch):
    rows = spark.createDataFrame([(1, "a\n\"b\"", "x"), (2, "", "x"), (3, None, "y")], "id int, text string, part string")
    sinks.write_text_table(rows, f"{scratch}/packed", by=["part"], compression="gzip")
    assert all(f.endswith(".gz") for _, _, names in os.walk(f"{scratch}/packed/part=x") for f in names if f.startswith("part-"))
    assert same(files.read_text_table(spark, f"{scratch}/packed", "id int, text string, part string"), rows)
