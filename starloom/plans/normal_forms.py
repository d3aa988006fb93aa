"""Normalization jobs: first normal form and entity splits (2NF/3NF)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.catalog import read_table
from starloom.operators.normalize import split_entity, to_first_normal_form


def order_parts_1nf(lists: DataFrame) -> DataFrame:
    """A list-valued table (``order_key``, ``parts``) as one row per part
    with its position in the list."""
    return to_first_normal_form(lists, ["order_key"], "parts", "position", "part_key")


def order_lines_with_parts(spark: SparkSession, root: str) -> DataFrame:
    """The wide order-line table: each line with its part's name and brand."""
    lines = read_table(spark, root, "lineitem").select("l_orderkey", "l_linenumber", "l_partkey")
    parts = read_table(spark, root, "part").select("p_partkey", "p_name", "p_brand")
    return lines.join(parts, F.col("l_partkey") == F.col("p_partkey")).drop("p_partkey")


def normalize_split_entity(spark: SparkSession, root: str) -> DataFrame:
    """Move part name and brand out of the wide order-line table into a
    keyed part table; the remaining line rows join back to it on part key."""
    entity, _ = split_entity(order_lines_with_parts(spark, root), "l_partkey", ["p_name", "p_brand"])
    return entity.select(
        F.col("l_partkey").alias("part_key"),
        F.col("p_name").alias("part_name"),
        F.col("p_brand").alias("brand"),
    )


NORMALIZE_SPLIT_ENTITY_SQL = """
SELECT DISTINCT l.l_partkey AS part_key, p.p_name AS part_name, p.p_brand AS brand
FROM lineitem l JOIN part p ON l.l_partkey = p.p_partkey
"""
