"""Collocations by dynamic itemset counting.

The texts are dealt over shards, which are scanned in a circle. At first only
single words are counted. Once its two subphrases (all but its last word and
all but its first) have both reached their share of the threshold in a shard,
a phrase is counted from the next shard on, until the circle is closed. So
phrases of several lengths are counted in the same scan, and every count is
exact.

What a scan needs to know is when the subphrases reached the threshold. That
lies in a table of fixed size, one byte for each hash. A hash that two phrases
share can only start the count of a phrase too early, which costs a little
work and changes no count.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.stored import stored
from starloom.llm.word_arrays import LOWER, mix, slices, split_words, window_hashes
from starloom.session import scratch_path

#: Bytes that end a piece, and those that separate words within one.
BREAKS = np.isin(np.arange(256), [*b".,;:!?", *range(10, 14)])
WORDS = ~BREAKS & ~np.isin(np.arange(256), [9, 32])
#: Text bytes whose phrases are counted together before they are passed on.
SLICE_BYTES = 4 << 20
#: Phrases that are spelled and passed on at once.
SENT_ROWS = 1 << 15
#: Likely phrases that are sent to every task; more are joined by a shuffle.
BROADCAST_ROWS = 1_000_000
_NEVER = 255
_COUNTS = "length int, lang string, phrase string, n long"


@dataclass(frozen=True)
class Collocations:
    """Phrases of 2 to ``words`` words that occur ``count`` times or more."""

    words: int = 4
    count: int = 30
    #: Parts of the texts that are scanned in a circle (at most 60).
    shards: int = 3
    #: A phrase is dropped if a longer one has this share of its occurrences.
    percent: int = 80
    #: Collocations per language.
    best: int = 2000
    #: Bytes of the table of phrases that reached the threshold.
    cells: int = 1 << 24


def _cell(hashes: np.ndarray, cells: int) -> np.ndarray:
    return (hashes % np.uint64(cells)).astype(np.int64)


def _language_hash(lang: str) -> np.uint64:
    return mix(np.array([len(lang), *lang.encode()], np.uint64).cumsum() * np.uint64(0x9E3779B97F4A7C15)).sum(dtype=np.uint64)


def _spelled(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.Array:
    """The bytes between each start and end as an Arrow string array."""
    length = end - start
    ends = np.cumsum(length)
    at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(start - ends + length, length)
    offsets = np.concatenate([[0], ends]).astype(np.int64)
    return pa.LargeStringArray.from_buffers(len(length), pa.py_buffer(offsets.tobytes()), pa.py_buffer(LOWER[data[at]].tobytes()))


def _word_groups(texts: pa.Array) -> Iterator[tuple[np.ndarray, ...]]:
    """Bytes of up to ``SLICE_BYTES`` of texts, and the start, end, hash and
    piece of their words. The words are split in smaller parts, which need
    several times the memory of their text."""
    held: list[tuple[np.ndarray, ...]] = []
    size = pieces = 0
    for part in slices(texts):
        if held and size + len(part.data) > SLICE_BYTES:
            yield tuple(map(np.concatenate, zip(*held)))
            held, size, pieces = [], 0, 0
        words = split_words(part, WORDS)
        piece = np.cumsum(BREAKS[part.data])[words.start] + words.row + pieces
        held.append((part.data, words.start + size, words.end + size, words.hash, piece))
        size += len(part.data)
        pieces = int(piece[-1]) + 1 if len(piece) else pieces
    if held:
        yield tuple(map(np.concatenate, zip(*held)))


def count_slice(texts: pa.Array, lang: str, since: np.ndarray, step: int, rule: Collocations) -> Iterator[tuple[int, pa.Array, np.ndarray]]:
    """``length, phrases, counts`` of the phrases to be counted in ``step``,
    in texts of one language."""
    salt = _language_hash(lang)
    for data, start, end, hashes, piece in _word_groups(texts):
        shorter = hashes = hashes + salt
        for length in range(1, rule.words + 1):
            if length == 1:
                counted = np.arange(len(hashes) if step < rule.shards else 0)
            else:
                reached = since[_cell(shorter, len(since))].astype(np.int64)
                begins = np.maximum(reached[:-1], reached[1:])
                open_ = (begins <= step) & (step < begins + rule.shards)
                counted = np.flatnonzero(open_ & (piece[: len(begins)] == piece[length - 1 :]))
                shorter = window_hashes(hashes, length)
            _, first, counts = np.unique(shorter[counted], return_index=True, return_counts=True)
            for at in range(0, len(first), SENT_ROWS):
                word = counted[first[at : at + SENT_ROWS]]
                spelled = [_spelled(data, start[word + k], end[word + k]) for k in range(length)]
                yield length, pc.binary_join_element_wise(*spelled, pa.scalar(" ", pa.large_string())), counts[at : at + SENT_ROWS]


def _scan(shard: DataFrame, since: np.ndarray, step: int, rule: Collocations) -> DataFrame:
    """``length, lang, phrase, n`` of one shard."""
    # Most cells are alike, so the table is small when it is compressed.
    shared = shard.sparkSession.sparkContext.broadcast(pa.compress(since.tobytes(), "zstd", asbytes=True))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        since = np.frombuffer(pa.decompress(shared.value, rule.cells, "zstd", asbytes=True), np.uint8)
        for batch in batches:
            for lang in pc.unique(batch.column(0)).to_pylist():
                texts = batch.filter(pc.equal(batch.column(0), lang)).column(1)
                for length, phrases, n in count_slice(texts, lang, since, step, rule):
                    columns = [pa.array(np.full(len(n), length, np.int32)), pa.array([lang] * len(n), pa.string()), phrases.cast(pa.string()), pa.array(n)]
                    yield pa.RecordBatch.from_arrays(columns, ["length", "lang", "phrase", "n"])

    counted = shard.select("lang", "text").mapInArrow(count, _COUNTS)
    return counted.groupBy("length", "lang", "phrase").agg(F.sum("n").alias("n"))


def _likely(counts: DataFrame, rule: Collocations) -> DataFrame:
    """The counts that reach their shard's share of the threshold.

    A phrase that reaches the threshold does so in one shard at least, and no
    later than it reaches the threshold itself.
    """
    return counts.where(F.col("n") * rule.shards >= rule.count)


def _frequent(counts: DataFrame, rule: Collocations) -> DataFrame:
    """``length, lang, phrase, n`` of phrases that reached the threshold.

    Only those that did so by their share are added up. As long as these are
    few, they are sent to the counts and not the counts to them.
    """
    keys = ["length", "lang", "phrase"]
    likely = stored(_likely(counts, rule).select(keys).distinct(), "likely-phrases")
    if likely.count() <= BROADCAST_ROWS:
        likely = F.broadcast(likely)
    total = counts.join(likely, keys, "left_semi").groupBy(keys).agg(F.sum("n").alias("n"))
    return total.where(F.col("n") >= rule.count)


def _mark(since: np.ndarray, frequent: DataFrame, step: int) -> int:
    """Enter new phrases into the table; the number of cells that changed.

    Tasks send the cells, of which there are no more than the table has.
    """
    cells = len(since)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for lang in pc.unique(batch.column(0)).to_pylist():
                phrases = batch.filter(pc.equal(batch.column(0), lang)).column(1)
                for part in slices(phrases):
                    words = split_words(part, WORDS)
                    hashes, sizes = words.hash + _language_hash(lang), np.diff(words.bounds)
                    for size in np.unique(sizes[sizes > 0]).tolist():
                        own = hashes if size == 1 else window_hashes(hashes, size)
                        found.append(_cell(own[words.bounds[:-1][sizes == size]], cells))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found) if found else np.zeros(0, np.int64))], ["cell"])

    reached = frequent.select("lang", "phrase").mapInArrow(place, "cell long").distinct().toArrow()["cell"].to_numpy()
    new = reached[since[reached] == _NEVER]
    since[new] = step
    return len(new)


def count_phrases(docs: DataFrame, rule: Collocations = Collocations()) -> tuple[DataFrame, DataFrame]:
    """``length, lang, phrase, n`` of every phrase that occurs often enough,
    and ``lang, words``: the number of all words in each language."""
    spark = docs.sparkSession
    shard = F.pmod(F.xxhash64("text"), F.lit(rule.shards))
    shards, counted = scratch_path(spark, "phrase-shards"), scratch_path(spark, "phrase-counts")
    texts = docs.where("text is not null").select(F.coalesce("lang", F.lit("und")).alias("lang"), "text", shard.alias("shard"))
    texts.write.partitionBy("shard").parquet(shards)
    since = np.full(rule.cells, _NEVER, np.uint8)
    last = step = 0
    while step < last + rule.shards:
        part = spark.read.schema("lang string, text string, shard int").parquet(shards).where(F.col("shard") == step % rule.shards)
        _scan(part, since, step, rule).write.parquet(f"{counted}/step={step}")
        found = spark.read.schema(_COUNTS).parquet(f"{counted}/step={step}")
        step += 1
        if _mark(since, _likely(found, rule).where(F.col("length") < rule.words), step):
            last = step
    counts = spark.read.schema(_COUNTS).parquet(counted)
    return _frequent(counts, rule), counts.where("length = 1").groupBy("lang").agg(F.sum("n").alias("words"))


def _subphrase(begin: int | Column, length: int | Column) -> Column:
    return F.array_join(F.slice("words", begin, length), " ")


def find_collocations(docs: DataFrame, rule: Collocations = Collocations()) -> DataFrame:
    """The phrases of each language whose words belong together most.

    Returns ``lang, rank, phrase, a, l, r, n, score``. A phrase that occurs
    ``a`` times is cut in two parts, which occur ``l`` and ``r`` times, where
    ``score`` (two million times ``a`` over their sum, rounded down) is
    lowest. ``n`` counts the words of the language. Phrases that are mostly a
    part of a longer one are left out. NULL languages are taken as ``und``;
    NULL and empty texts have no words. Repeated rows count each time.
    """
    frequent, sizes = count_phrases(docs.select("lang", "text"), rule)
    frequent = stored(frequent, "frequent-phrases")
    phrases = frequent.where("length > 1").withColumn("words", F.split("phrase", " "))
    inside = F.expr(
        "flatten(transform(sequence(2, length - 1), k -> transform(sequence(1, length - k + 1), i -> array_join(slice(words, i, k), ' '))))"
    )
    longer = phrases.where("length > 2").select("lang", F.explode(inside).alias("phrase"), "n").groupBy("lang", "phrase").agg(F.max("n").alias("longer"))
    alone = phrases.join(longer, ["lang", "phrase"], "left").where(
        F.coalesce(100 * F.col("longer").cast("decimal(30,0)") < rule.percent * F.col("n").cast("decimal(30,0)"), F.lit(True))
    )
    cut = alone.select("lang", "phrase", F.col("n").alias("a"), "length", "words", F.explode(F.expr("sequence(1, length - 1)")).alias("k"))
    cut = cut.withColumns({"left": _subphrase(1, F.col("k")), "right": _subphrase(F.col("k") + 1, F.col("length") - F.col("k"))})
    parts = [frequent.select("lang", F.col("phrase").alias(side), F.col("n").alias(name)) for side, name in (("left", "l"), ("right", "r"))]
    scored = cut.join(parts[0], ["lang", "left"]).join(parts[1], ["lang", "right"]).withColumn(
        "score", F.expr("cast(a as decimal(19,0)) * 2000000BD div (cast(l as decimal(19,0)) + r)")
    )
    lowest = scored.groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "a", "l", "r")).alias("cut")).select("lang", "phrase", "cut.*")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = lowest.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= rule.best)
    return ranked.join(F.broadcast(sizes), "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", F.col("words").alias("n"), "score"
    )
