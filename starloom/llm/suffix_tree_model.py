"""Text scores from a probabilistic suffix tree and from word counts.

The tree predicts each character from the ones before it. It keeps contexts
of different lengths: those that are frequent enough and whose next-character
distribution diverges from that of the shorter context. A character is
predicted by the longest kept context, smoothed with the shorter ones. Both
limits are absolute, so a context that a corpus keeps stays when the corpus
grows, and new ones join it.

Tree and word counts grow with the corpus. The levels of short contexts travel
to the workers. Longer ones are grown where the codes that share their last
characters lie, and give a table with the prediction of every code. The most
frequent codes and words travel to the workers that score; all others are
looked up by a shuffled join.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.stored import stored
from starloom.llm.word_arrays import LOWER, NOT_SPACE, Texts, Words, slices, split_words

#: Ends a text, and pads the contexts of its first characters.
END = 10
#: Hash that stands for the end of a text among the words.
END_WORD = -1
#: Longest contexts of the levels that travel to the workers.
SHORT = 3
#: Codes whose longer contexts are grown at once; a larger group is grown alone.
GROWN_CODES = 250_000
#: Keys of one kind that a counting task holds, and rows it sends at once.
HELD_KEYS, SENT_ROWS = 800_000, 1 << 16
#: What a counted or looked-up key is.
CODE, WORD, HELD_OUT_CODE, WHOLE_TEXT = range(4)


@dataclass(frozen=True)
class TreeSettings:
    """Limits of the tree.

    ``least_count`` is the number of characters a context must precede,
    ``least_gain`` the information, in bits over all of them, that it must add
    to the shorter context. A code of 8 bytes holds contexts of up to 7.
    ``carried_words`` words and at most ``carried_codes`` codes travel to the
    workers that score.
    """

    max_depth: int = 7
    least_count: int = 8
    least_gain: float = 8.0
    carried_words: int = 1 << 17
    carried_codes: int = 1 << 21


class Level(NamedTuple):
    """Kept contexts of one length. Keys are a context and the next byte."""

    keys: np.ndarray
    log10: np.ndarray
    contexts: np.ndarray
    unseen: np.ndarray


def contexts(texts: Texts, words: Words, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """A code for every character of every text, and its row.

    Words are lower-cased and followed by one space, texts by ``END``. A code
    holds the character in its low byte and the ones before it above.
    """
    size = words.end - words.start
    count = len(texts.offsets) - 1
    place = np.cumsum(size + 1) - size - 1 + (words.row + 1) * depth + words.row
    out = np.full(int((size + 1).sum()) + count * (depth + 1), END, np.uint8)
    source = np.flatnonzero(NOT_SPACE[texts.data])
    out[source + np.repeat(place - words.start, size)] = LOWER[texts.data[source]]
    out[place + size] = 32
    lengths = np.bincount(words.row, size + 1, count).astype(np.int64) + depth + 1
    real = np.ones(len(out), bool)
    begin = np.cumsum(lengths) - lengths
    real[(begin[:, None] + np.arange(depth)).ravel()] = False
    codes = np.zeros(len(out), np.uint64)
    for k in range(depth, -1, -1):
        codes[k:] |= out[: len(out) - k].astype(np.uint64) << np.uint64(8 * k)
    return codes[real], np.repeat(np.arange(count), lengths - depth)


def is_held_out(doc_id: int | None) -> bool:
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 5 == 1


def _merge(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.diff(keys, prepend=keys[:1] ^ np.uint64(1)))
    return keys[first], np.add.reduceat(counts, first) if len(first) else counts


def _count(docs: DataFrame, depth: int) -> DataFrame:
    """``kind, key, n``: counts of character codes and words in the documents
    that are not held out, and of codes in those that are."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[list[tuple[np.ndarray, np.ndarray]]] = [[], [], []]

        def emit(kind: int) -> Iterator[pa.RecordBatch]:
            keys, counts = _merge(*(np.concatenate(x) for x in zip(*held[kind])))
            held[kind] = []
            for at in range(0, len(keys), SENT_ROWS):
                key, n = keys[at : at + SENT_ROWS].view(np.int64), counts[at : at + SENT_ROWS]
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(key), kind, np.int32)), pa.array(key), pa.array(n)], ["kind", "key", "n"])

        def shrink() -> Iterator[pa.RecordBatch]:
            for kind in (CODE, WORD, HELD_OUT_CODE):
                if sum(len(k) for k, _ in held[kind]) > 2 * HELD_KEYS:
                    keys, counts = _merge(*(np.concatenate(x) for x in zip(*held[kind])))
                    held[kind] = [(keys, counts)]
                    if len(keys) > HELD_KEYS:
                        del keys, counts
                        yield from emit(kind)

        ends = np.array([END_WORD], np.int64).view(np.uint64)
        for batch in batches:
            held_out = np.array([is_held_out(i) for i in batch.column(0).to_pylist()], bool)
            for kind, chosen in ((CODE, ~held_out), (HELD_OUT_CODE, held_out)):
                for part in slices(batch.column(1).filter(pa.array(chosen))):
                    words = split_words(part, NOT_SPACE)
                    held[kind].append(np.unique(contexts(part, words, depth)[0], return_counts=True))
                    if kind == CODE:
                        held[WORD].append(np.unique(words.hash, return_counts=True))
                        held[WORD].append((ends, np.array([len(part.offsets) - 1])))
                    yield from shrink()
        for kind in (CODE, WORD, HELD_OUT_CODE):
            if held[kind]:
                yield from emit(kind)

    rows = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(count, "kind int, key long, n long")
    return rows.groupBy("kind", "key").agg(F.sum("n").alias("n"))


def grow_tree(codes: DataFrame, settings: TreeSettings) -> list[Level]:
    """Levels of kept contexts of up to ``SHORT`` characters, shortest first,
    from counted codes."""
    levels: list[Level] = []
    for length in range(min(settings.max_depth, SHORT) + 1):
        mask = (1 << 8 * (length + 1)) - 1
        grams = codes.groupBy(F.col("key").bitwiseAND(F.lit(mask).cast("long")).alias("key")).agg(F.sum("n").alias("n"))
        if length:
            context = F.shiftright("key", 8).alias("context")
            frequent = grams.groupBy(context).agg(F.sum("n").alias("all")).where(F.col("all") >= settings.least_count)
            grams = grams.withColumn("context", context).join(frequent.select("context"), "context").select("key", "n")
        rows = grams.toArrow()
        order = np.argsort(rows.column("key").to_numpy())
        keys = rows.column("key").to_numpy()[order].astype(np.uint64)
        counts = rows.column("n").to_numpy()[order].astype(float)
        if length and not len(keys):
            break
        levels.append(_level(keys, counts, levels, settings))
    return levels


def extend_tree(codes: np.ndarray, counts: np.ndarray, levels: list[Level], settings: TreeSettings) -> list[Level]:
    """``levels`` and those of longer contexts, from all codes that share the
    ``SHORT`` characters before the last one."""
    levels = list(levels)
    for length in range(len(levels), settings.max_depth + 1):
        keys, sums = _merge(codes & np.uint64((1 << 8 * (length + 1)) - 1), counts)
        _, group = np.unique(keys >> np.uint64(8), return_inverse=True)
        frequent = (np.bincount(group, sums) >= settings.least_count)[group]
        if not frequent.any():
            break
        levels.append(_level(keys[frequent], sums[frequent], levels, settings))
    return levels


def predict_codes(counted: DataFrame, levels: list[Level], settings: TreeSettings) -> DataFrame:
    """``key, seen, log10`` of every code in the texts: how often it occurs and
    the probability of its character after its longest kept context."""
    short = counted.sparkSession.sparkContext.broadcast(levels)

    def grown(keys: np.ndarray, kinds: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        codes, place = np.unique(keys, return_inverse=True)
        learned = np.bincount(place, counts * (kinds == CODE), len(codes))
        own = extend_tree(codes[learned > 0], learned[learned > 0], short.value, settings)
        seen = np.bincount(place, counts, len(codes)).astype(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(codes.view(np.int64)), pa.array(seen), pa.array(predict(codes, own))], ["key", "seen", "log10"])

    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[list[np.ndarray]] = []
        size, enough = 0, GROWN_CODES
        for batch in batches:
            held.append([batch.column(0).to_numpy().view(np.uint64), batch.column(1).to_numpy(), batch.column(2).to_numpy()])
            size += len(batch)
            if size >= enough:
                columns = [np.concatenate(x) for x in zip(*held)]
                group = columns[0] >> np.uint64(8) & np.uint64((1 << 8 * SHORT) - 1)
                cut = int(np.argmax(group == group[-1]))  # the last group may go on
                if cut:
                    yield grown(*(x[:cut] for x in columns))
                held, size = [[x[cut:] for x in columns]], size - cut
                enough = max(GROWN_CODES, 2 * size)
        if size:
            yield grown(*(np.concatenate(x) for x in zip(*held)))

    group = F.shiftrightunsigned("key", 8).bitwiseAND(F.lit((1 << 8 * SHORT) - 1).cast("long"))
    codes = counted.where(F.col("kind") != WORD).select("key", "kind", "n", group.alias("group"))
    return codes.repartition("group").sortWithinPartitions("group").drop("group").mapInArrow(grow, "key long, seen long, log10 double")


def _split_frequent(predicted: DataFrame, most: int) -> tuple[DataFrame, DataFrame]:
    """The most frequent codes, at most ``most``, and all others."""
    size = F.floor(8 * F.log2("seen"))
    least, count = 1 << 30, 0
    for row in sorted(predicted.groupBy(size.alias("size")).count().collect(), reverse=True):
        count += row["count"]
        if count > most:
            break
        least = row["size"]
    return predicted.where(size >= least), predicted.where(size < least)


def _level(keys: np.ndarray, counts: np.ndarray, shorter: list[Level], settings: TreeSettings) -> Level:
    if not shorter:  # every byte, also the unseen ones
        all_counts = np.full(256, 0.5)
        all_counts[keys.astype(np.int64)] += counts
        none = np.zeros(0, np.uint64)
        return Level(np.arange(256, dtype=np.uint64), np.log10(all_counts / all_counts.sum()), none, none.astype(float))
    context, group = np.unique(keys >> np.uint64(8), return_inverse=True)
    sums, kinds = np.bincount(group, counts), np.bincount(group)
    before = 10 ** predict(keys, shorter)
    gain = np.bincount(group, counts * np.log2(counts / sums[group] / before))
    kept = gain >= settings.least_gain
    chosen = kept[group]
    smoothed = (counts + kinds[group] * before) / (sums + kinds)[group]
    return Level(keys[chosen], np.log10(smoothed[chosen]), context[kept], np.log10(kinds / (sums + kinds))[kept])


def _find(values: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(values, wanted), len(values) - 1)
    return at, values[at] == wanted


def predict(codes: np.ndarray, levels: list[Level]) -> np.ndarray:
    """log10 probability of the character in each code."""
    result = np.zeros(len(codes))
    open_ = np.arange(len(codes))
    for length in range(len(levels) - 1, -1, -1):
        level = levels[length]
        if not len(level.keys):
            continue
        keys = codes[open_] & np.uint64((1 << 8 * (length + 1)) - 1)
        at, seen = _find(level.keys, keys)
        result[open_[seen]] += level.log10[at[seen]]
        open_, keys = open_[~seen], keys[~seen]
        if length and len(open_):
            at, known = _find(level.contexts, keys >> np.uint64(8))
            result[open_[known]] += level.unseen[at[known]]
    return result


def score_texts(docs: DataFrame, settings: TreeSettings = TreeSettings()) -> DataFrame:
    """Score every text with models of the texts that are not held out.

    Returns ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score,
    score``. Tokens are the words, A-Z taken as a-z, and one end. A fifth of
    the ids, by their checksum, is held out. ``base_score`` sums log10 of the
    smoothed word frequencies; ``score`` is the tree's log10 probability of
    the same words. NULL text counts as empty. Rows equal in ``doc_id`` and
    text are learned each time but reported once.
    """
    counted = stored(_count(docs, settings.max_depth), "counts")
    levels = grow_tree(counted.where(F.col("kind") == CODE).select("key", "n"), settings)
    frequent_codes, other_codes = _split_frequent(stored(predict_codes(counted, levels, settings), "predictions"), settings.carried_codes)
    word_counts = counted.where(F.col("kind") == WORD).select("key", "n")
    tokens, distinct = word_counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    carried = word_counts.orderBy(F.desc("n"), "key").limit(settings.carried_words).toArrow()
    order = np.argsort(carried.column("key").to_numpy().view(np.uint64))
    known = carried.column("key").to_numpy().view(np.uint64)[order], carried.column("n").to_numpy()[order]
    floor = tokens + 0.5 * (distinct + 1)
    carried = frequent_codes.select("key", "log10").toArrow()
    codes = carried.column("key").to_numpy().view(np.uint64)
    order = np.argsort(codes)
    model = docs.sparkSession.sparkContext.broadcast(((codes[order], carried.column("log10").to_numpy()[order]), known))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (predicted, log10), (frequent, times) = model.value
        ends = int(times[frequent == np.uint64((1 << 64) - 1)].sum()) if len(times) else 0
        for batch in batches:
            ids, texts = batch.column(0), batch.column(1)
            for part in slices(texts):
                words = split_words(part, NOT_SPACE)
                count = len(part.offsets) - 1
                codes, row = contexts(part, words, settings.max_depth)
                unique, inverse = np.unique(codes, return_inverse=True)
                at, found = _find(predicted, unique) if len(predicted) else (inverse[:0], np.zeros(len(unique), bool))
                value = np.zeros(len(unique))
                value[found] = log10[at[found]] if len(predicted) else 0
                scores = np.bincount(row, value[inverse], count)
                open_ = ~found[inverse]
                at, here = _find(frequent, words.hash) if len(frequent) else (words.row, np.zeros(len(words.row), bool))
                base = np.bincount(words.row[here], np.log10((times[at[here]] + 0.5) / floor), count) + np.log10((ends + 0.5) / floor)
                n_known = np.bincount(words.row[here], minlength=count) + (ends > 0)
                own = pa.array([zlib.crc32(part.data[a:b]) for a, b in zip(part.offsets[:-1], part.offsets[1:])], pa.int64())
                doc = ids.slice(part.first, count)
                n = np.diff(words.bounds) + 1
                whole = pa.array(np.full(count, WHOLE_TEXT, np.int32))
                # Whole texts are looked up, too; a key of their own spreads them.
                spread = pa.array(own.to_numpy() + np.arange(count))
                yield pa.RecordBatch.from_arrays([doc, own, whole, spread, pa.array(n), pa.array(n_known), pa.array(base), pa.array(scores)], names)
                for kind, rows, keys in ((WORD, words.row[~here], words.hash[~here]), (CODE, row[open_], codes[open_])):
                    rest = pa.array(rows)
                    kinds, none, nothing = pa.array(np.full(len(rows), kind, np.int32)), pa.nulls(len(rows), pa.int64()), pa.nulls(len(rows), pa.float64())
                    yield pa.RecordBatch.from_arrays([doc.take(rest), own.take(rest), kinds, pa.array(keys.view(np.int64)), none, none, nothing, nothing], names)

    names = ["doc_id", "text_sum", "kind", "key", "n", "known", "base", "score"]
    parts = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        score, "doc_id long, text_sum long, kind int, key long, n long, known long, base double, score double"
    )
    values = word_counts.select(F.lit(WORD).alias("kind"), "key", F.col("n").cast("double").alias("value")).union(
        other_codes.select(F.lit(CODE), "key", "log10")
    )
    found = parts.join(values, ["kind", "key"], "left")
    is_word, is_code = F.col("kind") == WORD, F.col("kind") == CODE
    rare = F.when(is_word, F.log10((F.coalesce("value", F.lit(0.0)) + 0.5) / F.lit(float(floor))))
    copies = F.count("n")
    summed = found.groupBy("doc_id", "text_sum").agg(
        (F.sum("n") / copies).cast("long").alias("n_tokens"),
        ((F.sum("known") + F.count(F.when(is_word, F.col("value")))) / copies).cast("long").alias("n_known"),
        ((F.sum("base") + F.coalesce(F.sum(rare), F.lit(0.0))) / copies).alias("base_score"),
        ((F.sum("score") + F.coalesce(F.sum(F.when(is_code, F.col("value"))), F.lit(0.0))) / copies).alias("score"),
    )
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1, F.lit(False))
    return summed.select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"), "base_score", "score"
    )
