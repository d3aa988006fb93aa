"""Benchmark passages in documents, found by a prefix-filtered set join.

A benchmark item is a set of windows of consecutive words. A document that
contains a window contains all of its shingles, so it is enough to look for
one: the one that is rarest in the documents. Where it occurs, its offset in
the window fixes where the window would lie; windows that would not fit into
the text are dropped, and the rest are compared word by word.

The benchmark is a query set of its own size, taken in blocks of a bounded
number of characters; every block meets all documents. The documents are
never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.word_arrays import ALPHANUMERIC, Words, mix, slices, split_words, window_hashes

SHINGLE = 4
_FILTER_BITS = 22


@dataclass(frozen=True)
class Overlap:
    """Size of a window in words, and the share of a document's words inside
    benchmark windows from which it counts as contaminated."""

    window: int = 13
    percent: int = 5
    #: Characters of benchmark text that one block may hold.
    block_chars: int = 8_000_000


class Group(NamedTuple):
    """Distinct windows that share a shingle size."""

    shingle: int
    words: np.ndarray  # word hashes of all windows, one after another
    begin: np.ndarray  # first word of each window, and the end of the last
    keys: np.ndarray  # sorted hashes of the prefix shingles
    window: np.ndarray  # window and ...
    offset: np.ndarray  # ... offset of each key
    filter: np.ndarray  # which low bits of a hash occur among the keys


class Block(NamedTuple):
    groups: list[Group]
    items: list[list[list[str]]]  # items of each window of each group


def _member_filter(keys: np.ndarray) -> np.ndarray:
    table = np.zeros(1 << _FILTER_BITS, bool)
    table[(keys & np.uint64((1 << _FILTER_BITS) - 1)).astype(np.int64)] = True
    return table


def _candidates(hashes: np.ndarray, table: np.ndarray) -> np.ndarray:
    return np.flatnonzero(table[(hashes & np.uint64((1 << _FILTER_BITS) - 1)).astype(np.int64)])


def _windows(items: pa.Table, size: int) -> dict[int, dict[tuple[int, ...], set[str]]]:
    """Items of each distinct window, by shingle size."""
    found: dict[int, dict[tuple[int, ...], set[str]]] = {}
    names = items.column(0).to_pylist()
    for batch in items.to_batches():
        for part in slices(batch.column(1)):
            words = split_words(part, ALPHANUMERIC)
            for k, (begin, end) in enumerate(zip(words.bounds[:-1], words.bounds[1:])):
                length = min(size, int(end - begin))
                for i in range(begin, end - length + 1 if length else begin):
                    window = tuple(words.hash[i : i + length].tolist())
                    found.setdefault(min(SHINGLE, length), {}).setdefault(window, set()).add(names[part.first + k])
        names = names[len(batch) :]
    return found


def _count_shingles(docs: DataFrame, wanted: dict[int, np.ndarray]) -> dict[int, int]:
    """Occurrences in all documents of the wanted shingles, by hash."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {size: np.zeros(len(keys), np.int64) for size, keys in wanted.items()}
        tables = {size: _member_filter(keys) for size, keys in wanted.items()}
        for batch in batches:
            for part in slices(batch.column(0)):
                words = split_words(part, ALPHANUMERIC)
                for size, keys in wanted.items():
                    hashes = window_hashes(words.hash, size)
                    hashes = hashes[_candidates(hashes, tables[size])]
                    at = np.minimum(np.searchsorted(keys, hashes), len(keys) - 1)
                    totals[size] += np.bincount(at[keys[at] == hashes], minlength=len(keys))
        for size, keys in wanted.items():
            some = totals[size] > 0
            yield pa.RecordBatch.from_arrays([pa.array(keys[some].view(np.int64)), pa.array(totals[size][some])], ["hash", "n"])

    counted = docs.select("text").mapInArrow(count, "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n"))
    return {r["hash"] % (1 << 64): r["n"] for r in counted.toLocalIterator()}


def index_block(docs: DataFrame, items: pa.Table, size: int) -> Block:
    """Index of one block's windows by their rarest shingle."""
    found = _windows(items, size)
    arrays = {s: [np.array(w, np.uint64) for w in windows] for s, windows in found.items()}
    hashes = {s: [window_hashes(w, s) for w in windows] for s, windows in arrays.items()}
    counts = _count_shingles(docs, {s: np.unique(np.concatenate(h)) for s, h in hashes.items()}) if found else {}
    groups = []
    for s, windows in arrays.items():
        offset = np.array([min(range(len(h)), key=lambda i: (counts.get(int(h[i]), 0), int(h[i]))) for h in hashes[s]])
        keys = np.array([h[i] for h, i in zip(hashes[s], offset)], np.uint64)
        order = np.argsort(keys, kind="stable")
        begin = np.cumsum([0, *map(len, windows)])
        groups.append(Group(s, np.concatenate(windows), begin, keys[order], order, offset[order], _member_filter(keys)))
    return Block(groups, [[sorted(x) for x in found[g.shingle].values()] for g in groups])


def occurrences(words: Words, group: Group) -> tuple[np.ndarray, np.ndarray]:
    """First word and window of every occurrence of the group's windows."""
    hashes = window_hashes(words.hash, group.shingle)
    at = _candidates(hashes, group.filter)
    low, high = np.searchsorted(group.keys, hashes[at]), np.searchsorted(group.keys, hashes[at], "right")
    times = high - low
    at = np.repeat(at, times)
    entry = np.repeat(low - np.cumsum(times) + times, times) + np.arange(len(at))
    window = group.window[entry]
    start = at - group.offset[entry]
    length = group.begin[window + 1] - group.begin[window]
    row = words.row[at]
    fits = (start >= words.bounds[row]) & (start + length <= words.bounds[row + 1])
    start, window, length = start[fits], window[fits], length[fits]
    same = np.ones(len(start), bool)
    for k in range(int(length.max(initial=0))):
        here = np.flatnonzero(same & (length > k))
        same[here] = words.hash[start[here] + k] == group.words[group.begin[window[here]] + k]
    return start[same], window[same]


def _match_block(docs: DataFrame, block: Block) -> DataFrame:
    """Add this block's hits: ``_hits`` (starts and ends of merged runs of
    words), ``_items`` and ``_n_words``."""
    at = docs.columns.index("text")
    shared = docs.sparkSession.sparkContext.broadcast(block)

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups, items = shared.value
        for batch in batches:
            old_hits, old_items = batch.column("_hits").to_pylist(), batch.column("_items").to_pylist()
            hits, names, sizes = [], [], []
            for part in slices(batch.column(at)):
                words = split_words(part, ALPHANUMERIC)
                change = np.zeros(len(words.hash) + 1, np.int64)
                in_row: dict[int, set[str]] = {}
                for group, of_window in zip(groups, items):
                    start, window = occurrences(words, group)
                    np.add.at(change, start, 1)
                    np.add.at(change, start + group.begin[window + 1] - group.begin[window], -1)
                    for row, w in set(zip(words.row[start].tolist(), window.tolist())):
                        in_row.setdefault(row, set()).update(of_window[w])
                hit = np.cumsum(change) > 0
                for k, (begin, end) in enumerate(zip(words.bounds[:-1], words.bounds[1:])):
                    row = part.first + k
                    sizes.append(int(end - begin))
                    names.append(sorted(in_row.get(k, set()) | set(old_items[row])))
                    if k in in_row or old_hits[row]:
                        own = hit[begin:end].copy()
                        for a, b in zip(old_hits[row][::2], old_hits[row][1::2]):
                            own[a:b] = True
                        hits.append(np.flatnonzero(np.diff(own, prepend=False, append=False)).tolist())
                    else:
                        hits.append([])
            added = [pa.array(hits, pa.list_(pa.int64())), pa.array(names, pa.list_(pa.string())), pa.array(sizes, pa.int64())]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-3], *added], batch.schema.names)

    return docs.mapInArrow(match, docs.schema)


def find_contamination(docs: DataFrame, benchmark: DataFrame, rule: Overlap = Overlap()) -> DataFrame:
    """``docs`` plus ``n_words``, ``n_hit``, ``items`` and ``contaminated``.

    ``benchmark`` has ``item_id`` and ``text``. Words are runs of letters and
    digits, A-Z taken as a-z. A word is hit inside any occurrence of an
    item's window; items shorter than a window are one window. ``items`` are
    the ids, as text, of items that occur. NULL and empty texts have no words
    and are never contaminated; items without words or id match nothing.
    Input columns with the added names are replaced; repeated rows are kept.
    """
    added = ["n_words", "n_hit", "items", "contaminated"]
    items = benchmark.where("item_id is not null and text is not null").select(F.col("item_id").cast("string"), "text")
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + chars // rule.block_chars
    out = docs.drop(*added).withColumns(
        {"_hits": F.array().cast("array<long>"), "_items": F.array().cast("array<string>"), "_n_words": F.lit(0).cast("long")}
    )
    for k in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).toArrow()
        out = _match_block(out, index_block(docs, part, rule.window))
    n_hit = F.aggregate(F.transform("_hits", lambda x, i: F.when(i % 2 == 1, x).otherwise(-x)), F.lit(0).cast("long"), lambda s, x: s + x)
    return (
        out.withColumns({"n_words": F.col("_n_words"), "n_hit": n_hit, "items": F.col("_items")})
        .withColumn("contaminated", (F.col("n_hit") > 0) & (100 * F.col("n_hit") >= rule.percent * F.col("n_words")))
        .drop("_hits", "_items", "_n_words")
    )
