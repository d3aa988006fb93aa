"""Connected components of a distributed edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.session import cut_lineage


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Link each node's neighbours to the smallest node around it.

    The large star moves the neighbours above the node, the small star those
    below it (and the node itself); neither breaks a component apart.
    """
    both = edges.union(edges.select("b", "a")).toDF("u", "v") if larger else edges.select(F.col("b").alias("u"), F.col("a").alias("v"))
    least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    moved = both.join(least, "u").select("v", "m", "u")
    links = moved.where(F.col("v") > F.col("u")).select("m", "v") if larger else moved.select("m", "v").union(least.select("m", "u"))
    return links.toDF("a", "b").where("a < b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (``a``, ``b``), where
    the component is its smallest node.

    Alternates large and small stars until nothing changes; the edges then
    form one star per component. Each pass is checkpointed. Self-links and
    repeated links are ignored; an empty edge list has no nodes.
    """
    edges = edges.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a < b").distinct()
    seen = None
    while True:
        edges = cut_lineage(_star(_star(edges, larger=True), larger=False))
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    roots = edges.select(F.col("a").alias("node")).distinct().select("node", F.col("node").alias("component"))
    return edges.select(F.col("b").alias("node"), F.col("a").alias("component")).union(roots)
