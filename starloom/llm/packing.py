"""Packing documents into full training sequences as a cutting-stock problem.

Whole sequences are cut off long documents; what remains has lengths below
one sequence. The histogram of those lengths is the demand of a cutting-stock
linear program. Its columns are patterns, multisets of lengths that fill a
sequence. Patterns are generated as needed: a knapsack over the dual prices
finds the best new one until none helps. The program depends on the histogram
only, so it is as large for ten documents as for ten billion.

Every task then applies the patterns to its own documents, ranked by length.
Documents that no pattern takes, and the few tokens by which a pattern
overflows, are laid end to end and cut, so no sequence is padded.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.stored import stored
from starloom.llm.token_ids import encode_texts, id_width

#: Length classes a sequence is divided into.
UNITS = 128
#: Bytes of ids that a task packs at once.
GROUP_BYTES = 48 << 20


def _best_pattern(prices: np.ndarray) -> tuple[float, np.ndarray]:
    """Unbounded knapsack: the most valuable pattern of exactly UNITS units,
    where a unit may also stay empty at no value."""
    value, choice = np.zeros(UNITS + 1), np.zeros(UNITS + 1, int)
    for room in range(1, UNITS + 1):
        widest = min(room, UNITS - 1)
        options = prices[1 : widest + 1] + value[room - widest : room][::-1]
        best = int(np.argmax(options))
        value[room], choice[room] = (options[best], best + 1) if options[best] > value[room - 1] else (value[room - 1], 0)
    pattern, room = np.zeros(len(prices), int), UNITS
    while room:
        pattern[choice[room]] += choice[room] > 0
        room -= max(1, choice[room])
    return float(value[UNITS]), pattern


def solve_patterns(demand: np.ndarray) -> list[tuple[float, np.ndarray]]:
    """``(times, pattern)`` that cover ``demand`` with the fewest sequences.

    ``demand[w]`` counts pieces of ``w`` units (1 to UNITS - 1; others are
    ignored). Column generation: the simplex method on the patterns so far,
    priced by the knapsack. Empty demand has no patterns.
    """
    widths = np.flatnonzero(demand)
    widths = widths[(widths > 0) & (widths < UNITS)]
    if not len(widths):
        return []
    need = demand[widths].astype(float)
    columns = np.diag(UNITS // widths).astype(float)
    inverse = np.diag(1.0 / np.diag(columns))
    while True:
        times = inverse @ need
        prices = np.zeros(UNITS)
        prices[widths] = inverse.sum(axis=0)
        value, pattern = _best_pattern(prices)
        if value <= 1 + 1e-7:
            return sorted(((float(t), _full(c, widths)) for t, c in zip(times, columns.T) if t > 1e-9), key=lambda x: -x[0])
        step = inverse @ pattern[widths]
        ratio = np.where(step > 1e-9, np.maximum(times, 0) / np.where(step > 1e-9, step, 1), np.inf)
        leaves = int(np.argmin(ratio))
        columns[:, leaves] = pattern[widths]
        row = inverse[leaves] / step[leaves]
        inverse -= np.outer(step, row)
        inverse[leaves] = row


def _full(column: np.ndarray, widths: np.ndarray) -> np.ndarray:
    pattern = np.zeros(UNITS, int)
    pattern[widths] = column.round().astype(int)
    return pattern


def pack_lengths(lengths: np.ndarray, patterns: list[tuple[float, np.ndarray]], size: int) -> list[tuple[int, int, int, int, int]]:
    """Pieces ``(document, start, length, sequence, offset)`` of one group.

    Every sequence holds exactly ``size`` tokens, but for at most one tail
    per group, which is cut into sequences whose lengths are powers of two.
    """
    pieces: list[tuple[int, int, int, int, int]] = []
    sequence = 0
    for doc in np.flatnonzero(lengths >= size):
        for start in range(0, int(lengths[doc]) - size + 1, size):
            pieces.append((int(doc), start, size, sequence, 0))
            sequence += 1
    rest = lengths % size
    units = rest * UNITS // size
    ranked = np.lexsort((-rest, units))
    bounds = np.searchsorted(units[ranked], np.arange(UNITS + 1))
    next_, left = bounds[:-1].copy(), np.diff(bounds)
    share = left[1:].sum() / max(1.0, sum(t * p.sum() for t, p in patterns))
    loose: list[tuple[int, int, int]] = []
    full = [(t, p) for t, p in patterns if (p * np.arange(UNITS)).sum() == UNITS]
    for most in [max(1, int(t * share)) for t, _ in full] + [None] * len(full):
        time, pattern = full.pop(0)
        full.append((time, pattern))
        used = np.flatnonzero(pattern)
        times = int((left[used] // pattern[used]).min())
        for _ in range(times if most is None else min(times, most)):
            offset = 0
            for w in used[::-1]:
                for doc in ranked[next_[w] : next_[w] + pattern[w]]:
                    start, length = int(lengths[doc] - rest[doc]), int(rest[doc])
                    inside = min(length, size - offset)
                    if inside:
                        pieces.append((int(doc), start, inside, sequence, offset))
                    if inside < length:
                        loose.append((int(doc), start + inside, length - inside))
                    offset += inside
            next_[used] += pattern[used]
            left[used] -= pattern[used]
            sequence += 1
    for w in range(UNITS):
        loose += [(int(d), int(lengths[d] - rest[d]), int(rest[d])) for d in ranked[next_[w] : next_[w] + left[w]] if rest[d]]
    total = sum(length for _, _, length in loose)
    rooms = [size] * (total // size) + [1 << b for b in range(size.bit_length(), -1, -1) if total % size >> b & 1]
    offset = room = 0
    for doc, start, length in loose:
        while length:
            inside = min(length, rooms[room] - offset)
            pieces.append((doc, start, inside, sequence + room, offset))
            start, length, offset = start + inside, length - inside, offset + inside
            if offset == rooms[room]:
                room, offset = room + 1, 0
    return pieces


def pack_documents(docs: DataFrame, tokenizer: str, end: int, spaces: bool = False, size: int = 2048) -> DataFrame:
    """Pieces of every text in sequences of at most ``size`` tokens.

    Returns ``doc_id, start, length, ids_crc32, doc_tokens, sequence_id,
    offset``. Each text is followed by the ``end`` id, and each id lies in
    one piece. NULL text counts as empty. Rows that share a ``doc_id`` are
    packed one by one. Sequence ids are distinct but not consecutive.
    """
    width = id_width(tokenizer, spaces)
    encoded = encode_texts(docs, tokenizer, spaces, end)
    encoded = stored(encoded.withColumn("n_tokens", (F.length("ids") / width.itemsize).cast("long")), "token-ids")
    unit = F.floor((F.col("n_tokens") % size) * UNITS / size)
    demand = np.zeros(UNITS)
    for row in encoded.groupBy(unit.alias("unit")).count().collect():
        demand[row["unit"]] = row["count"]
    patterns = solve_patterns(demand)

    def pack(rows: list[tuple[int, bytes]], first: int) -> tuple[pa.RecordBatch, int]:
        lengths = np.array([len(ids) // width.itemsize for _, ids in rows], np.int64)
        pieces = np.array(pack_lengths(lengths, patterns, size), np.int64).reshape(-1, 5)
        tokens = [np.frombuffer(ids, width) for _, ids in rows]
        crc = [zlib.crc32(tokens[d][s : s + n].astype("<u4")) for d, s, n, _, _ in pieces]
        ids = pa.array([rows[d][0] for d in pieces[:, 0]], pa.int64())
        columns = [pieces[:, 1], pieces[:, 2], np.array(crc, np.int64), lengths[pieces[:, 0]], pieces[:, 3] + first, pieces[:, 4]]
        names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
        return pa.RecordBatch.from_arrays([ids, *map(pa.array, columns)], names), int(pieces[:, 3].max()) + 1

    def groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 36
        rows: list[tuple[int, bytes]] = []
        held = 0
        for batch in batches:
            for row in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                rows.append(row)
                held += len(row[1])
                if held >= GROUP_BYTES:
                    packed, used = pack(rows, first)
                    yield packed
                    rows, held, first = [], 0, first + used
        if rows:
            yield pack(rows, first)[0]

    return encoded.select("doc_id", "ids").mapInArrow(
        groups, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
    )
