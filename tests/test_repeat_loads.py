"""Loads that run again, tables stored as part files, and keys with NULLs."""

import pytest
from pyspark.sql import functions as F

from starloom.catalog import read_table
from starloom.functions.text import hash_key
from starloom.plans import corpus
from starloom.sources.files import stage_json_paths
from starloom.streaming.ingest import log_stream_ingest


@pytest.mark.parametrize("parts", [0, 3])
def test_log_ingest_takes_a_file_or_a_folder_of_parts(spark, sf_small, scratch, parts):
    log = read_table(spark, sf_small, "activity_log")
    root = sf_small
    if parts:
        root = f"{scratch}/tables"
        log.repartition(parts).write.parquet(f"{root}/activity_log.parquet")
    got = log_stream_ingest(spark, root, f"{scratch}/target", f"{scratch}/progress")
    assert got.count() == log.count()


def test_hash_keys_tell_null_parts_apart(spark):
    rows = spark.createDataFrame([("x", None), (None, "x"), ("x", "")], "a string, b string")
    assert rows.select(hash_key("a", "b")).distinct().count() == 3


def test_json_paths_must_match_the_columns(spark, scratch):
    schema = spark.createDataFrame([], "a string, b string").schema
    with pytest.raises(ValueError):
        stage_json_paths(spark, scratch, schema, ["$.a"])


def test_german_common_nouns_are_not_names(spark):
    docs = spark.createDataFrame([("Gestern sah Maria den Hund im Garten.",), ("Word " * 20_000,)], "text string")
    names = corpus.capitalisation_tags(docs).where("tag = 'NNP' and word <> 'Word'")
    assert [r.word for r in names.select(F.col("word")).collect()] == ["Maria"]
