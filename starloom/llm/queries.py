"""The operators of this package applied to the tables of a data folder.

Each query takes ``(spark, root)`` and returns one row per document (or page
or piece) with counts and digests that make results comparable.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.catalog import read_table
from starloom.llm import (
    contamination,
    main_text,
    near_duplicates,
    packing,
    phrases,
    quality,
    repeated_text,
    secrets,
    suffix_tree_model,
    trie_encoding,
)
from starloom.llm import token_files as files
from starloom.llm.stored import stored
from starloom.session import scratch_path


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "lang")
    judged = quality.judge_measured(stored(quality.measure_quality(docs).drop("text"), "quality-measures"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "character_distance", "word_distance",
    )


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Credential spans of every document, and counts of the strong kinds."""
    found = secrets.scan_secrets(read_table(spark, root, "documents").select("doc_id", "text"))

    def count(rank: int):
        return F.size(F.filter("base", lambda s: s["rank"] == rank)).cast("long")

    return found.select(
        "doc_id",
        count(0).alias("n_assign"),
        count(1).alias("n_access"),
        count(2).alias("n_hex"),
        F.sha2(secrets.describe_spans(F.col("base")).cast("binary"), 256).alias("base_sha256"),
        secrets.describe_spans(F.col("spans")).alias("spans"),
    )


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate group of every document, on four-word shingles."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return near_duplicates.group_near_duplicates(docs, near_duplicates.Similarity(shingle=4))


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items in every document and the words they cover."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    found = contamination.find_contamination(docs, read_table(spark, root, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        "contaminated",
    )


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_files(spark: SparkSession, root: str) -> DataFrame:
    """All documents written as token-id files and read back."""
    out = scratch_path(spark, "token-files")
    docs = read_table(spark, root, "documents")
    files.write_token_files(docs, out, _tokenizer("byte_bpe_50k.json"), end=2)
    return files.read_token_files(spark.read.parquet(out))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens."""
    docs = read_table(spark, root, "documents")
    return packing.pack_documents(docs, _tokenizer("word_bpe_49k.json"), end=1)


def text_scores(spark: SparkSession, root: str) -> DataFrame:
    """Language-model scores of every document."""
    return suffix_tree_model.score_texts(read_table(spark, root, "documents").select("doc_id", "text"))


def repeated_substrings(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the 50-byte strings of earlier documents."""
    found = repeated_text.remove_repeats(read_table(spark, root, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def page_text(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page."""
    found = main_text.extract_main_text(read_table(spark, root, "pages"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return phrases.find_collocations(read_table(spark, root, "documents"))


def word_encodings(spark: SparkSession, root: str) -> DataFrame:
    """Digests of the token ids of every document and of their decoded text."""
    path = _tokenizer("word_bpe_49k.json")
    found = trie_encoding.decode_ids(trie_encoding.encode_words(read_table(spark, root, "documents"), path), path)
    return found.select(
        "doc_id",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"),
    )
