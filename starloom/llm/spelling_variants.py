"""Spelling variants of a vocabulary, found with Bloom filters.

Words that differ by one letter are near. Every word generates the words one
edit away from it. Most of these don't exist, and a Bloom filter for each word
length tells so at once, on the spot. Only edits that pass the filter are
sent to an exact join with the vocabulary, which removes the false ones.

Being near is mutual, so a word generates only replacements by later letters
and deletions; the other directions follow from its neighbours.

A filter is blocked: all bits of a word lie in one 64-bit cell. A vocabulary
too large for one broadcast is dealt over several passes by hash.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.stored import stored
from starloom.llm.word_arrays import _BASE, _INVERSE, mix, powers

#: Words whose counts a task holds before it passes them on.
COUNTED = 500_000
#: Words that generate edits together.
ROWS = 20_000
#: Words per 64-bit cell of a filter, at most.
PER_CELL = 4


@dataclass(frozen=True)
class Spelling:
    """Which words take part, and when a variant belongs to another word."""

    #: Letters a word has, and times it occurs, at least.
    letters: int = 7
    count: int = 2
    #: A word's form is so many times as frequent as the word.
    times: int = 10
    #: Cells of all filters of one pass (8 bytes each), before rounding up.
    cells: int = 1 << 21


def count_words(texts: DataFrame, rule: Spelling = Spelling()) -> DataFrame:
    """``word, n`` of the Latin words in the column ``text``, A-Z taken as
    a-z. NULL and empty texts have no words."""
    letters = re.compile(rb"(?:[a-z]|\xc3[\x80-\xbf]){%d,}" % rule.letters)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[bytes] = Counter()

        def batch() -> pa.RecordBatch:
            words = pa.array(list(found), pa.binary()).cast(pa.string())
            return pa.RecordBatch.from_arrays([words, pa.array(found.values(), pa.int64())], ["word", "n"])

        for texts in batches:
            for text in texts.column(0):
                if text.is_valid:
                    found.update(letters.findall(text.as_py().encode().lower()))
                    if len(found) > COUNTED:
                        yield batch()
                        found.clear()
        yield batch()

    counted = texts.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return counted.where(F.col("n") >= rule.count)


def word_hashes(letters: np.ndarray) -> np.ndarray:
    """Hash of each row of letters, before mixing."""
    return (letters.astype(np.uint64) * powers(_BASE, letters.shape[1])).sum(axis=1, dtype=np.uint64)


@dataclass
class Filters:
    """Blocked Bloom filters, one for each word length, of one pass."""

    part: int
    parts: int
    first: dict[int, int]  # first cell of each length
    size: dict[int, int]  # cells of each length
    cells: np.ndarray

    def place(self, hashes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Whether each word is in this pass, its cell and its four bits."""
        h = mix(hashes)
        bits = np.zeros(len(h), np.uint64)
        for k in range(4):
            bits |= np.uint64(1) << ((h >> np.uint64(6 * k)) & np.uint64(63))
        cell = self.first[length] + ((h >> np.uint64(24)) % np.uint64(self.size[length])).astype(np.int64)
        return (h >> np.uint64(44)) % np.uint64(self.parts) == self.part, cell, bits

    def may_have(self, hashes: np.ndarray, length: int) -> np.ndarray:
        if length not in self.size:
            return np.zeros(len(hashes), bool)
        here, cell, bits = self.place(hashes, length)
        return here & ((self.cells[cell] & bits) == bits)


def _by_length(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Words of equal length as rows of letters, with their counts."""
    for batch in batches:
        for at in range(0, len(batch), ROWS):
            rows = batch.slice(at, ROWS)
            words = np.array(rows.column(0).to_pylist(), object)
            lengths = np.fromiter(map(len, words), np.int64, len(words))
            counts = rows.column(1).to_numpy()
            for length in np.unique(lengths).tolist():
                own = lengths == length
                letters = np.frombuffer("".join(words[own]).encode("latin-1"), np.uint8).reshape(-1, length)
                yield length, letters, counts[own]


def _build_filters(words: DataFrame, sizes: dict[int, int], part: int, parts: int) -> Filters:
    """Filters of the words of one pass; the cells are merged by Spark."""
    cells = {length: max(1, -(-n // (PER_CELL * parts))) for length, n in sizes.items()}
    first = dict(zip(cells, np.cumsum([0, *cells.values()]).tolist()))
    empty = Filters(part, parts, first, cells, np.zeros(sum(cells.values()), np.uint64))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for length, letters, _ in _by_length(batches):
            here, cell, bits = empty.place(word_hashes(letters), length)
            yield pa.RecordBatch.from_arrays([pa.array(cell[here]), pa.array(bits[here].view(np.int64))], ["cell", "bits"])

    filled = words.mapInArrow(place, "cell long, bits long").groupBy("cell").agg(F.bit_or("bits").alias("bits")).toArrow()
    empty.cells[filled["cell"].to_numpy()] = filled["bits"].to_numpy().view(np.uint64)
    return empty


def edits(letters: np.ndarray, alphabet: np.ndarray, filters: Filters) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``rows, edited``: the edits of equally long words that pass a filter.

    Every word one replacement by a later letter or one deletion away is
    tried once.
    """
    length = letters.shape[1]
    whole = word_hashes(letters)
    factors = powers(_BASE, length)
    before = np.zeros(len(letters), np.uint64)
    for k in range(length):
        own = letters[:, k].astype(np.uint64)
        tried = whole[:, None] + (alphabet.astype(np.uint64) - own[:, None]) * factors[k]
        row, letter = np.nonzero(alphabet > letters[:, k, None])
        passed = filters.may_have(tried[row, letter], length)
        edited = letters[row[passed]]
        edited[:, k] = alphabet[letter[passed]]
        yield row[passed], edited
        # Deleting any of several equal letters in a row gives one word.
        row = np.flatnonzero(own != letters[:, k - 1]) if k else np.arange(len(letters))
        after = whole - before - own * factors[k]
        shorter = before + after * np.uint64(_INVERSE)
        passed = row[filters.may_have(shorter[row], length - 1)]
        yield passed, np.delete(letters[passed], k, axis=1)
        before += own * factors[k]


def _spelled(letters: np.ndarray) -> pa.Array:
    text, length = letters.tobytes().decode("latin-1"), letters.shape[1]
    return pa.array([text[k : k + length] for k in range(0, len(text), length)], pa.string())


def near_words(words: DataFrame, rule: Spelling = Spelling()) -> DataFrame:
    """``word, n, other, other_n``: both directions of every near pair of
    ``words`` (distinct ``word``, ``n``)."""
    words = words.select("word", "n")
    sizes = {r["size"]: r["count"] for r in words.groupBy(F.length("word").alias("size")).count().collect()}
    letters = words.select(F.explode(F.split("word", "")).alias("letter")).where("letter <> ''").distinct().collect()
    alphabet = np.array(sorted(ord(r["letter"]) for r in letters), np.uint8)
    parts = max(1, -(-sum(sizes.values()) // (PER_CELL * rule.cells)))
    candidates = None
    for part in range(parts):
        shared = words.sparkSession.sparkContext.broadcast(_build_filters(words, sizes, part, parts))

        def probe(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for _, rows, counts in _by_length(batches):
                for row, edited in edits(rows, alphabet, shared.value):
                    if len(row):
                        columns = [_spelled(rows[row]), pa.array(counts[row]), _spelled(edited)]
                        yield pa.RecordBatch.from_arrays(columns, ["word", "n", "other"])

        found = words.mapInArrow(probe, "word string, n long, other string")
        candidates = found if candidates is None else candidates.union(found)
    pairs = candidates.join(words.select(F.col("word").alias("other"), F.col("n").alias("other_n")), "other")
    there = F.struct("word", "n", "other", "other_n")
    back = F.struct(F.col("other").alias("word"), F.col("other_n").alias("n"), F.col("word").alias("other"), F.col("n").alias("other_n"))
    return pairs.select(F.explode(F.array(there, back)).alias("pair")).select("pair.*")


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root``: where following the forms from each word ends.

    A form is several times as frequent as its word, so there are no circles,
    and every pass doubles the number of steps taken.
    """
    links = stored(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = links.join(further, "root")
        if moved.isEmpty():
            return links
        links = stored(links.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "spelling-roots")


def group_spellings(texts: DataFrame, rule: Spelling = Spelling()) -> DataFrame:
    """Words of the column ``text`` with the more frequent word that each is
    a variant of.

    Returns ``word, form, root, n, n_near, form_n``. ``form`` is the most
    frequent near word (of several, the first in code-point order) if it is
    frequent enough, else NULL; ``root`` is where the forms lead. Repeated
    rows count each time. Without words, the result is empty.
    """
    words = stored(count_words(texts, rule), "vocabulary")
    near = near_words(words, rule).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("less"), "other")).alias("best")
    )
    often = -F.col("best.less") >= rule.times * F.col("n")
    found = words.join(near, "word", "left").select(
        "word",
        F.when(often, F.col("best.other")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(often, -F.col("best.less")).alias("form_n"),
    )
    found = stored(found, "spelling-forms")
    roots = _roots(found.where("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
