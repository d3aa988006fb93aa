"""Stages of the corpus pipeline on rows with odd ids."""

import random

import corpus_pipeline


def test_only_near_duplicates_are_dropped(spark):
    rng = random.Random(4)
    a, b, c, d, e = (" ".join(f"w{rng.randrange(10_000)}" for _ in range(80)) for _ in range(5))
    rows = [(None, a), (None, b), (7, c), (7, d), (3, e), (9, e), (None, e + " end"), (5, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.near_duplicates(spark, docs, "").collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(None, a), (None, b), (7, c), (7, d), (3, e), (5, None)], key=str)
