"""Near-duplicate groups by one-permutation MinHash.

One hash of every shingle fills all bins of a signature; empty bins borrow
from full ones by a fixed random probing order (optimal densification).
Signatures are cut into bands, and texts that agree in a band share a
bucket. Within a bucket, texts are not compared pair by pair but with a few
centres, so the number of candidates grows with the number of members. Every
candidate is confirmed on the full shingle sets. A text is first compared
with the centre it meets most often; the other centres follow only where that
left them in different groups. Only members that no centre
could connect are then compared with the rest of their bucket.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.components import connected_components
from starloom.llm.stored import stored
from starloom.llm.word_arrays import NOT_SPACE, mix, slices, split_words, window_hashes


@dataclass(frozen=True)
class Similarity:
    """Texts are linked when ``100 * common >= percent * all`` shingles.

    With 32 bands of 4 bins a pair at 80 percent is missed with a
    probability below one in ten million.
    """

    shingle: int = 5
    percent: int = 80
    bands: int = 32
    rows: int = 4
    #: Comparisons with centres before members are compared directly.
    centres: int = 3
    #: Texts that share a shingle of at most so many texts are compared.
    rare: int = 8


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text. A text with fewer words
    than a shingle has one, of all its words; without words it has none."""
    for part in slices(texts):
        words = split_words(part, NOT_SPACE)
        windows = window_hashes(words.hash, size)
        for begin, end in zip(words.bounds[:-1], words.bounds[1:]):
            if end - begin >= size:
                yield np.unique(windows[begin : end - size + 1])
            else:
                yield window_hashes(words.hash[begin:end], int(end - begin)) if end > begin else windows[:0]


@lru_cache(maxsize=4)
def _probes(bins: int) -> np.ndarray:
    """For each bin, the order in which it looks for a full one."""
    tries = 16 * bins
    order = mix(np.arange(1, bins * tries + 1, dtype=np.uint64)).reshape(bins, tries)
    return (order % np.uint64(bins)).astype(np.int64)


def signature(shingles: np.ndarray, bins: int) -> np.ndarray:
    """One-permutation MinHash of sorted shingle hashes, densified."""
    width = np.uint64((1 << 64) // bins)
    edges = np.arange(bins, dtype=np.uint64) * width
    first = np.searchsorted(shingles, edges)
    full = np.diff(first, append=len(shingles)) > 0
    values = shingles[np.minimum(first, len(shingles) - 1)]
    empty = np.flatnonzero(~full)
    source = np.arange(bins)
    for tries in (16, None):
        if len(empty):
            found = full[_probes(bins)[empty, :tries]]
            hit = found.any(axis=1)
            source[empty[hit]] = _probes(bins)[empty[hit], found[hit].argmax(axis=1)]
            empty = empty[~hit]
    source[empty] = np.flatnonzero(full)[0]
    return values[source]


def sign(docs: DataFrame, rule: Similarity) -> DataFrame:
    """``doc_id, n_shingles, digest, bands`` of every row; ``digest`` names
    the whole shingle set and ``bands`` holds its buckets."""

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        salt = mix(np.arange(1, rule.bands + 1, dtype=np.uint64))[:, None]
        for batch in batches:
            sizes, digests, bands = [], [], []
            for shingles in shingle_sets(batch.column(1), rule.shingle):
                sizes.append(len(shingles))
                digests.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest())
                if len(shingles):
                    grid = signature(shingles, rule.bands * rule.rows).reshape(rule.bands, rule.rows)
                    keys = window_hashes(np.hstack([salt, grid]).ravel(), rule.rows + 1)[:: rule.rows + 1]
                    bands.append(keys.view(np.int64))
                else:
                    bands.append(None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "digest", "bands"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        signed, "doc_id long, n_shingles long, digest binary, bands array<long>"
    )


def _full_sets(docs: DataFrame, ids: DataFrame, rule: Similarity) -> DataFrame:
    """``id, shingles`` of the documents named in ``ids``."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [s.view(np.int64) for s in shingle_sets(batch.column(1), rule.shingle)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.int64()))], ["id", "shingles"])

    chosen = docs.select(F.col("doc_id").cast("long").alias("id"), "text").join(ids, "id", "left_semi")
    return chosen.mapInArrow(sets, "id long, shingles array<long>")


def _confirmed(pairs: DataFrame, sets: DataFrame, rule: Similarity) -> DataFrame:
    """The pairs (``a``, ``b``) whose full shingle sets are similar enough."""
    common = F.size(F.array_intersect("left", "right"))
    return (
        pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("left")), "a")
        .join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("right")), "b")
        .where(100 * common >= rule.percent * (F.size("left") + F.size("right") - common))
        .select("a", "b")
    )


def _pair(left: Column, right: Column) -> list[Column]:
    return [F.least(left, right).alias("a"), F.greatest(left, right).alias("b")]


def _sizes_fit(left: Column, right: Column, rule: Similarity) -> Column:
    return 100 * F.least(left, right) >= rule.percent * F.greatest(left, right)


def _star_pairs(members: DataFrame, rule: Similarity) -> DataFrame:
    """``id, centre, shared``: members with the centres of their buckets, and
    the number of buckets in which they meet."""
    ranks = [F.col("id")] + [F.xxhash64("id", F.lit(k)) for k in range(1, rule.centres)]
    node = F.struct("id", "size")
    centres = members.groupBy("bucket").agg(
        F.min("id").alias("low"), F.max("id").alias("high"), *[F.min_by(node, rank).alias(f"c{k}") for k, rank in enumerate(ranks)]
    )
    stars = (
        members.join(centres.where("low < high").drop("low", "high"), "bucket")
        .withColumn("centre", F.explode(F.array_distinct(F.array(*[f"c{k}" for k in range(rule.centres)]))))
    )
    return (
        stars.where((F.col("id") != F.col("centre.id")) & _sizes_fit(F.col("size"), F.col("centre.size"), rule))
        .groupBy("id", F.col("centre.id").alias("centre"))
        .agg(F.count("*").alias("shared"))
    )


def _nearest(stars: DataFrame) -> DataFrame:
    """One pair for each member: the centre it meets in most buckets."""
    best = stars.groupBy("id").agg(F.max_by("centre", F.struct("shared", -F.col("centre"))).alias("centre"))
    return best.select(*_pair(F.col("id"), F.col("centre"))).distinct()


def _still_apart(stars: DataFrame, components: DataFrame) -> DataFrame:
    """The pairs whose ends are not in one component yet."""
    own = components.toDF("id", "own")
    other = components.toDF("centre", "other")
    joined = stars.join(own, "id", "left").join(other, "centre", "left")
    apart = F.coalesce("own", "id") != F.coalesce("other", "centre")
    return joined.where(apart).select(*_pair(F.col("id"), F.col("centre"))).distinct()


def _extended(components: DataFrame, links: DataFrame) -> DataFrame:
    """The components after more links."""
    if links.isEmpty():
        return components
    return connected_components(components.toDF("a", "b").union(links))


def _rare_shingles(sets: DataFrame, ids: DataFrame, rule: Similarity) -> DataFrame:
    """``shingle, id`` of shingles that few texts of ``ids`` have."""
    held = sets.join(ids, "id", "left_semi").select(F.explode("shingles").alias("shingle"), "id")
    few = held.groupBy("shingle").agg(F.count("*").alias("texts")).where(F.col("texts") <= rule.rare)
    return held.join(few.select("shingle"), "shingle")


def _leftover_pairs(members: DataFrame, components: DataFrame, sets: DataFrame, rule: Similarity) -> DataFrame:
    """Pairs that the centres left open: members outside their bucket's main
    component, with members of the bucket in other components.

    Such a pair either has a rare shingle in common, and is found by it, or
    has at most its frequent shingles in common. In a large group of edited
    copies that bound rules out the copies with too many edits, so they are
    not paired with the whole group.
    """
    placed = members.join(components, members["id"] == components["node"], "left").select(
        "bucket", "id", "size", F.coalesce("component", "id").alias("component")
    )
    main = (
        placed.groupBy("bucket", "component").agg(F.count("*").alias("count"), F.min("size").alias("least"))
        .groupBy("bucket")
        .agg(F.max_by("component", "count").alias("main"), F.count("*").alias("parts"), F.sum("count").alias("members"), F.min("least").alias("least"))
        .where(f"parts > 1 and members > {min(2, rule.centres + 1)}")
    )
    open_ = stored(placed.join(main.select("bucket", "main", "least"), "bucket"), "open-buckets")
    rare = stored(_rare_shingles(sets, open_.select("id").distinct(), rule), "rare-shingles")

    def fits(common: Column, sizes: Column) -> Column:
        return (100 + rule.percent) * common >= rule.percent * sizes

    # An id that stands for several texts has the rare shingles of all.
    several = sets.groupBy("id").count().where("count > 1").select("id")
    own = rare.join(several, "id", "left_anti").groupBy("id").agg(F.count("*").alias("own"))
    open_ = open_.join(own, "id", "left").withColumn("frequent", F.col("size") - F.coalesce("own", F.lit(0)))
    outside = open_.where((F.col("component") != F.col("main")) & fits(F.col("frequent"), F.col("size") + F.col("least")))
    other = outside.select("bucket", *[F.col(c).alias(f"other_{c}") for c in ("id", "size", "frequent", "component")])
    by_bucket = open_.join(other, "bucket").where(
        (F.col("component") != F.col("other_component"))
        & _sizes_fit(F.col("size"), F.col("other_size"), rule)
        & fits(F.least("frequent", "other_frequent"), F.col("size") + F.col("other_size"))
    )
    texts = open_.select("id", "size", "component").distinct()
    holders = rare.join(texts, "id")
    others = holders.select("shingle", *[F.col(c).alias(f"other_{c}") for c in ("id", "size", "component")])
    by_shingle = holders.join(others, "shingle").where(
        (F.col("id") < F.col("other_id"))
        & (F.col("component") != F.col("other_component"))
        & _sizes_fit(F.col("size"), F.col("other_size"), rule)
    )
    pair = _pair(F.col("id"), F.col("other_id"))
    return by_bucket.select(*pair).union(by_shingle.select(*pair)).distinct()


def group_near_duplicates(docs: DataFrame, rule: Similarity = Similarity()) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs``.

    Rows whose shingle sets are similar are linked, and ``component_id`` is
    the smallest ``doc_id`` reachable over links; that document is the one
    ``kept``. Texts without words, NULL included, are linked with nothing.
    Rows that share a ``doc_id`` are one document with several texts. Rows
    without a ``doc_id`` that equal others join their group; else their
    ``component_id`` is NULL. They are kept only in that last case.
    """
    signed = stored(sign(docs, rule), "signatures")
    classes = (
        signed.where("n_shingles > 0 and doc_id is not null")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("id"), F.first("n_shingles").alias("size"), F.first("bands").alias("bands"))
    )
    members = classes.select("id", "size", F.explode("bands").alias("bucket"))
    crowded = members.groupBy("bucket").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high")
    members = stored(members.join(crowded.select("bucket"), "bucket"), "buckets")
    sets = stored(_full_sets(docs, members.select("id").distinct(), rule), "shingles")
    stars = stored(_star_pairs(members, rule), "stars")
    components = connected_components(stored(_confirmed(_nearest(stars), sets, rule), "links"))
    for pairs in (lambda: _still_apart(stars, components), lambda: _leftover_pairs(members, components, sets, rule)):
        components = _extended(components, stored(_confirmed(pairs(), sets, rule), "links"))
    groups = classes.select("digest", "id").join(components, F.col("id") == F.col("node"), "left").select(
        F.col("digest").alias("_digest"), F.coalesce("component", "id").alias("component_id")
    )
    found = signed.drop("bands").join(groups, F.col("digest") == F.col("_digest"), "left")
    component = F.coalesce("component_id", "doc_id")
    return found.select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, component.isNull()).alias("kept")
    )
