"""From raw documents to packed training sequences, in five stages.

Every stage but the last returns a table with the columns of ``documents``;
it is written as Parquet and read back as the next stage's input.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.catalog import read_table
from starloom.llm.contamination import find_contamination
from starloom.llm.near_duplicates import group_near_duplicates
from starloom.llm.packing import pack_documents
from starloom.llm.quality import judge_quality
from starloom.llm.secrets import redact_secrets
from starloom.llm.stored import stored


def quality_rules(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return judge_quality(docs).where("kept").select(docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one row of each near-duplicate group, that with the smallest id.

    Rows are told apart by their place in the order of ids, so rows without
    an id, or with that of another text, are lost only as near-duplicates.
    """
    ordered = docs.orderBy(F.asc_nulls_last("doc_id"), F.xxhash64("text"))
    rows = stored(ordered.withColumn("_row", F.monotonically_increasing_id()), "numbered-rows")
    kept = group_near_duplicates(rows.select(F.col("_row").alias("doc_id"), "text")).where("kept")
    return rows.join(kept.select(F.col("doc_id").alias("_row")), "_row", "left_semi").select(docs.columns)


def decontamination(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold benchmark passages."""
    found = find_contamination(docs, read_table(spark, root, "benchmark"))
    return found.where("not contaminated").select(docs.columns)


def secret_redaction(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Mask credentials; every document stays."""
    return redact_secrets(docs)


def packing(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pack the documents into training sequences."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(docs, tokenizer, end=1)


STAGES = [
    ("quality rules", quality_rules),
    ("near-duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("secret scan", secret_redaction),
    ("packing", packing),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages applied to the ``documents`` table of a data folder."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, root)
