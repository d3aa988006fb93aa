"""Repeated byte strings across documents, by collection suffix sorting.

Every string of ``size`` bytes contains an anchor: the shorter string in it
with the smallest hash. Equal strings have equal anchors, so documents are
cut into segments of consecutive strings with one anchor, and segments are
dealt out by anchor. Segments are at most a few dozen bytes longer than the
strings themselves, however long the documents are. Anchors that only one document
has are found first, from hashes alone, and their segments are never sent.

Each group then builds the Burrows-Wheeler transform of its segments column
by column: every round puts one more symbol in front of the suffix of every
segment. The new suffixes of some rounds are held in order beside the transform,
the common-prefix lengths and the suffix origins, and are then merged into them.
These are read from and written to files in order. Neighbours that share ``size``
symbols are one repeated string.
"""

from __future__ import annotations

import os
import tempfile
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.word_arrays import _BASE, _INVERSE, mix, powers, slices

#: Bytes of an anchor, at most. Long ones rarely agree by accident, short ones
#: make fewer segments.
ANCHOR = 24
#: Text bytes handled at once, and text bytes whose segments form a group.
PIECE_BYTES = 1 << 20
GROUP_BYTES = 6 << 20
#: Text bytes whose anchors are sent at once, and that form a group of anchors.
ANCHOR_BYTES = 32 << 20
#: Least number of groups of anchors. Each returns a row for every document with
#: shared anchors. With few groups, these rows would grow faster than the texts.
ANCHOR_GROUPS = 64
#: Most tasks over which the groups are spread.
TASKS = 50_000
#: Segments sorted as one collection, unless a single anchor has more.
COLLECTION = 4096
#: Columns put in front before the stored transform is read and written again.
COLUMNS = 16
#: Symbols of 9 bits that fit into a word.
PACKED = 7


def segments(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``anchor hash, start, length, text`` of the segments of the texts in
    ``data``, which begin and end at ``offsets``."""
    if len(data) < size:
        return np.zeros(0, np.uint64), *[np.zeros(0, np.int64)] * 3
    anchor = min(ANCHOR, size)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(_BASE, len(data)), out=sums[1:])
    hashes = mix((sums[anchor:] - sums[:-anchor]) * powers(_INVERSE, len(data) + 1)[: len(data) + 1 - anchor])
    # The position in the low bits makes the leftmost of equal hashes win.
    low = np.uint64((1 << 24) - 1)
    least, span = (hashes & ~low) | np.arange(len(hashes), dtype=np.uint64), 1
    width = size - anchor + 1
    while 2 * span <= width:
        least, span = np.minimum(least[:-span], least[span:]), 2 * span
    if width > span:
        least = np.minimum(least[: span - width], least[width - span :])
    # Only strings that lie within one text count.
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[: len(least)]
    whole = np.flatnonzero(np.arange(size, len(data) + 1) <= offsets[1:][text])
    at = (least[whole] & low).astype(np.int64)
    first = np.flatnonzero(np.diff(at, prepend=-1))
    start = whole[first]
    return hashes[at[first]], start, np.diff(first, append=len(at)) + size - 1, text[start]


class CollectionTransform:
    """Burrows-Wheeler transform of many short texts, built by columns.

    ``texts`` are rows of symbols 1 to 256, right-aligned and padded with 0.
    """

    def __init__(self, texts: np.ndarray, folder: str, size: int) -> None:
        self.texts, self.folder, self.size = texts, folder, size
        count, width = texts.shape
        packed = np.zeros((count, width + 1 + PACKED), np.uint64)
        for k in range(PACKED):
            packed[:, :width] = packed[:, :width] << np.uint64(9) | np.pad(texts, ((0, 0), (0, k)))[:, k : k + width].astype(np.uint64)
        self.packed = np.ascontiguousarray(packed[:, : width + 1]).ravel()
        # The empty suffix of every text comes first; nothing precedes it.
        self._write(texts[:, -1], np.zeros(count, np.uint8), np.arange(count) * (width + 1) + width)
        latest = np.arange(count)
        for last in range(width, 0, -COLUMNS):
            latest = self._insert(range(last - 1, max(last - COLUMNS, 0) - 1, -1), latest)

    def _path(self, name: str) -> str:
        return os.path.join(self.folder, name)

    def _write(self, symbols: np.ndarray, common: np.ndarray, origin: np.ndarray) -> None:
        symbols.astype(np.uint16).tofile(self._path("transform"))
        common.astype(np.uint8).tofile(self._path("common"))
        origin.astype(np.int64).tofile(self._path("origin"))

    def read(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Preceding symbol, symbols shared with the suffix before (at most
        ``size``) and origin of every suffix, in order."""
        kinds = (("transform", np.uint16), ("common", np.uint8), ("origin", np.int64))
        return tuple(np.fromfile(self._path(name), kind) for name, kind in kinds)

    def _shared(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Common prefix lengths of suffix pairs, up to ``size``."""
        width = self.texts.shape[1]
        shared = np.minimum(width - np.maximum(left % (width + 1), right % (width + 1)), self.size)
        live = np.arange(len(left))
        lowest = np.uint64(1) << np.arange(0, 9 * PACKED, 9, dtype=np.uint64)
        for k in range(0, self.size, PACKED):
            live = live[shared[live] > k]
            unlike = self.packed[left[live] + k] ^ self.packed[right[live] + k]
            ends = unlike > 0
            equal = k + PACKED - np.searchsorted(lowest, unlike[ends], "right")
            shared[live[ends]] = np.minimum(shared[live[ends]], equal)
            live = live[~ends]
        return shared.astype(np.uint8)

    def _insert(self, columns: range, latest: np.ndarray) -> np.ndarray:
        """Put the symbols of ``columns``, one after the other, before the
        latest suffixes, then merge the new suffixes into the stored ones."""
        symbols, common, origin = self.read()
        count, width = self.texts.shape
        stored = len(symbols)
        order = np.argsort(symbols, kind="stable")
        keys = symbols[order].astype(np.int64) * (stored + 1) + order
        moved = count - np.count_nonzero(symbols == 0)
        # The new suffixes in order: place among all, preceding symbol, origin.
        fresh = [np.zeros(0, kind) for kind in (np.int64, symbols.dtype, np.int64)]
        at, rank, gap = np.zeros(0, np.int64), np.zeros(len(latest), np.int64), latest
        symbol, text = symbols[latest], origin[latest] // (width + 1)
        for column in columns:
            live = symbol > 0
            # As many suffixes begin with a smaller symbol, or with the same
            # one and a smaller rest, among the stored and the new ones.
            place = np.searchsorted(keys, symbol[live].astype(np.int64) * (stored + 1) + gap[live]) + rank[live] + moved
            order = np.argsort(place)
            place, text = place[order], text[live][order]
            step = np.arange(len(place))
            at = np.searchsorted(fresh[0], place - step) + step
            old = np.ones(len(fresh[0]) + len(place), bool)
            old[at] = False
            fresh[0] = fresh[0] + np.flatnonzero(old) - np.arange(len(fresh[0]))
            symbol = self.texts[text, column - 1] if column else np.zeros(len(text), self.texts.dtype)
            fresh = [_merge(old, at, x, y) for x, y in zip(fresh, (place, symbol, text * (width + 1) + column))]
            order = np.argsort(fresh[1], kind="stable")
            ranks = np.empty(len(order), np.int64)
            ranks[order] = np.arange(len(order))
            rank, gap = ranks[at], place - at
            moved -= np.count_nonzero(symbol == 0)
        place = fresh[0]
        total = stored + len(place)
        old = np.ones(total, bool)
        old[place] = False
        merged = [_merge(old, place, x, y) for x, y in zip((symbols, common, origin), (fresh[1], 0, fresh[2]))]
        touched = np.zeros(total + 1, bool)
        touched[place] = touched[place + 1] = True
        touched = np.flatnonzero(touched[1:total]) + 1
        merged[1][touched] = self._shared(merged[2][touched - 1], merged[2][touched])
        self._write(*merged)
        return place[at]


def _merge(old: np.ndarray, place: np.ndarray, before: np.ndarray, new: np.ndarray | int) -> np.ndarray:
    """``before`` where ``old`` is true, and ``new`` at each ``place``."""
    merged = np.empty(len(old), before.dtype)
    merged[old] = before
    merged[place] = new
    return merged


def repeated_windows(texts: list[bytes], owners: np.ndarray, size: int, folder: str) -> np.ndarray:
    """The smallest owner of each ``size``-byte string of each text, anywhere
    in the collection. ``owners`` has one owner per text. Row k, column c is
    the string at byte c of text k."""
    sizes = np.array([len(t) for t in texts])
    width = int(sizes.max())
    inside = np.arange(width) >= (width - sizes)[:, None]
    rows = np.zeros((len(texts), width), np.uint16)
    rows[inside] = np.frombuffer(b"".join(texts), np.uint8) + np.uint16(1)
    _, common, origin = CollectionTransform(rows, folder, size).read()
    string = np.cumsum(common < size)
    text, column = origin // (width + 1), origin % (width + 1)
    first = np.full(string[-1] + 1, np.iinfo(np.int64).max)
    np.minimum.at(first, string, owners[text])
    table = np.full((len(texts), width + 1), np.iinfo(np.int64).max)
    begin = column - (width - sizes[text])
    whole = column <= width - size
    table[text[whole], begin[whole]] = first[string[whole]]
    return table[:, : width - size + 1]


def earliest_owners(anchors: np.ndarray, texts: list[bytes], owners: np.ndarray, size: int) -> np.ndarray:
    """``repeated_windows`` for distinct segments in order of their anchors.

    Only segments with the same anchor can share strings, so collections are
    cut between anchors, and a segment alone with its anchor needs no sorting.
    """
    table = np.full((len(texts), max(map(len, texts)) - size + 1), np.iinfo(np.int64).max)
    edges = np.flatnonzero(np.diff(anchors, prepend=~anchors[:1], append=~anchors[-1:]))
    alone = np.diff(edges) == 1
    single = edges[:-1][alone]
    lengths = np.array([len(texts[k]) for k in single], np.int64)
    table[single] = np.where(np.arange(table.shape[1]) <= (lengths - size)[:, None], owners[single][:, None], table[single])
    with tempfile.TemporaryDirectory() as folder:
        held: list[int] = []
        for begin, end, last in zip(edges[:-1][~alone], edges[1:][~alone], np.arange(np.count_nonzero(~alone))[::-1]):
            held.extend(range(begin, end))
            if len(held) >= COLLECTION or last == 0:
                found = repeated_windows([texts[k] for k in held], owners[held], size, folder)
                table[held, : found.shape[1]] = found
                held = []
    return table


def _pieces(batch: pa.RecordBatch, size: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """``first row, offset in it, bytes, offsets`` of consecutive texts. A long
    text comes alone and in pieces that overlap, so that each string of
    ``size`` bytes lies in one of them."""
    for part in slices(batch.column(1), PIECE_BYTES):
        if len(part.data) <= PIECE_BYTES:
            yield part.first, 0, part.data, part.offsets
            continue
        for at in range(0, len(part.data) - size + 1, PIECE_BYTES):
            piece = part.data[at : at + PIECE_BYTES + size - 1]
            yield part.first, at, piece, np.array([0, len(piece)])


def _shared_anchors(texts: DataFrame, size: int, groups: int) -> DataFrame:
    """``doc_id, shared``: for each document, parts of the list of its anchors
    that another document has, too. An anchor is named by its upper 32 bits."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, amount = [], 0
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for row, _, piece, offsets in _pieces(batch, size):
                anchor, _, _, text = segments(piece, offsets, size)
                held.append((anchor, ids[row + text]))
                amount += len(piece)
                if amount >= ANCHOR_BYTES:
                    yield pack(held)
                    held, amount = [], 0
        if held:
            yield pack(held)

    def pack(held: list) -> pa.RecordBatch:
        anchor, owner = (np.concatenate(c) for c in zip(*held))
        group = (anchor % np.uint64(groups)).astype(np.int64)
        order = np.lexsort((anchor, group))
        cuts = np.flatnonzero(np.diff(group[order], prepend=-1, append=-1))
        packed = []
        for rows in np.split(order, cuts[1:-1]):
            owners, index = np.unique(owner[rows], return_inverse=True)
            raw = np.array([len(rows)], "<i8").tobytes() + (anchor[rows] >> np.uint64(32)).astype("<u4").tobytes()
            raw += index.astype("<u4").tobytes() + owners.astype("<i8").tobytes()
            packed.append(np.int64(len(raw)).tobytes() + pa.compress(raw, codec="zstd", asbytes=True))
        return pa.RecordBatch.from_arrays([pa.array(group[order[cuts[:-1]]]), pa.array(packed, pa.binary())], ["bucket", "packed"])

    def meet(table: pa.Table) -> pa.Table:
        anchors, owners = [], []
        for packed in table.column("packed").to_pylist():
            raw = pa.decompress(packed[8:], int(np.frombuffer(packed[:8], "<i8")[0]), codec="zstd", asbytes=True)
            count = int(np.frombuffer(raw, "<i8", 1)[0])
            anchors.append(np.frombuffer(raw, "<u4", count, 8))
            owners.append(np.frombuffer(raw, "<i8", -1, 8 + 8 * count)[np.frombuffer(raw, "<u4", count, 8 + 4 * count)])
        anchor, owner = np.concatenate(anchors), np.concatenate(owners)
        order = np.lexsort((owner, anchor))
        anchor, owner = anchor[order], owner[order]
        first = np.flatnonzero(np.diff(anchor.astype(np.int64), prepend=-1))
        last = np.append(first[1:], len(anchor)) - 1
        several = np.repeat(owner[first] != owner[last], last - first + 1)
        anchor, owner = anchor[several], owner[several]
        order = np.argsort(owner, kind="stable")
        anchor, owner = anchor[order], owner[order]
        owners, begin = np.unique(owner, return_index=True)
        found = [anchor[b:e].tobytes() for b, e in zip(begin.tolist(), [*begin[1:].tolist(), len(owner)])]
        return pa.table([pa.array(owners), pa.array(found, pa.binary())], names=["doc_id", "shared"])

    dealt = texts.where("doc_id is not null").mapInArrow(deal, "bucket long, packed binary")
    return dealt.groupBy("bucket").applyInArrow(meet, "doc_id long, shared binary")


def _deal_segments(docs: DataFrame, size: int, groups: int) -> DataFrame:
    """Segments with the anchors ``shared`` by other documents, packed by
    group: ``bucket, packed``. ``docs`` has ``doc_id, text, shared``, which is
    NULL for documents without such anchors."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, amount = [], 0
        for batch in batches:
            ids, shared = batch.column(0).fill_null(0).to_numpy(), batch.column(2).to_pylist()
            for row, at, piece, offsets in _pieces(batch, size):
                anchor, start, length, text = segments(piece, offsets, size)
                parts = [np.frombuffer(b"".join(x or ()), "<u4") for x in shared[row : row + len(offsets) - 1]]
                wanted = np.repeat(np.arange(len(parts)), [len(x) for x in parts]) << 32 | np.concatenate(parts)
                kept = np.isin(text << 32 | (anchor >> np.uint64(32)).astype(np.int64), wanted)
                anchor, start, length, text = anchor[kept], start[kept], length[kept], text[kept]
                owner = ids[row + text]
                raw = piece.tobytes()
                held.append((anchor, owner, start - offsets[text] + at, length, [raw[s : s + n] for s, n in zip(start.tolist(), length.tolist())]))
                amount += int(length.sum())
                if amount >= 16 * PIECE_BYTES:
                    yield pack(held)
                    held, amount = [], 0
        if amount:
            yield pack(held)

    def pack(held: list) -> pa.RecordBatch:
        anchor, owner, start, length = (np.concatenate([h[k] for h in held]) for k in range(4))
        texts = [t for h in held for t in h[4]]
        bucket = (anchor % np.uint64(groups)).astype(np.int64)
        order = np.lexsort((owner, anchor, bucket))
        cuts = np.flatnonzero(np.diff(bucket[order], prepend=-1, append=-1))
        packed = []
        for a, b in zip(cuts[:-1], cuts[1:]):
            rows = order[a:b]
            distinct: dict[bytes, int] = {}
            text = np.array([distinct.setdefault(texts[r], len(distinct)) for r in rows], "<i8")
            # 32 bits of an anchor do: two that agree only share a collection.
            about = np.rec.fromarrays([owner[rows], anchor[rows] >> np.uint64(32), start[rows], text], dtype=_SEGMENT)
            columns = b"".join(about[name].tobytes() for name in about.dtype.names)
            sizes = np.array([len(t) for t in distinct], "<u1").tobytes()
            raw = np.array([len(rows), len(distinct)], "<i8").tobytes() + columns + sizes + b"".join(distinct)
            packed.append(np.int64(len(raw)).tobytes() + pa.compress(raw, codec="zstd", asbytes=True))
        return pa.RecordBatch.from_arrays([pa.array(bucket[order[cuts[:-1]]]), pa.array(packed, pa.binary())], ["bucket", "packed"])

    return docs.mapInArrow(deal, "bucket long, packed binary")


#: What is sent with the text of a segment.
_SEGMENT = np.dtype([("owner", "<i8"), ("anchor", "<u4"), ("start", "<i4"), ("text", "<i4")])


def _unpack(packed: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[bytes]]:
    raw = pa.decompress(packed[8:], int(np.frombuffer(packed[:8], "<i8")[0]), codec="zstd", asbytes=True)
    rows, texts = np.frombuffer(raw, "<i8", 2).tolist()
    at, columns = 16, []
    for name in _SEGMENT.names:
        columns.append(np.frombuffer(raw, _SEGMENT[name], rows, at))
        at += columns[-1].nbytes
    owner, anchor, start, text = columns
    sizes = np.frombuffer(raw, "<u1", texts, at).astype(np.int64)
    ends = at + texts + np.cumsum(sizes)
    distinct = [raw[end - n : end] for end, n in zip(ends.tolist(), sizes.tolist())]
    return anchor, owner, start, [distinct[t] for t in text]


def repeated_runs(docs: DataFrame, size: int = 50) -> DataFrame:
    """``doc_id, start, end``: byte runs covered by strings of ``size`` bytes
    that also start in a document with a smaller id. Runs may overlap."""
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = int(1 + total // GROUP_BYTES)

    def find(table: pa.Table) -> pa.Table:
        loaded = [_unpack(x) for x in table.column("packed").to_pylist()]
        anchor, owner, start = (np.concatenate([x[k] for x in loaded]) for k in range(3))
        texts = [t for x in loaded for t in x[3]]
        _, group = np.unique(anchor, return_inverse=True)
        low = np.full(group.max() + 1, np.iinfo(np.int64).max)
        high = np.full(group.max() + 1, np.iinfo(np.int64).min)
        np.minimum.at(low, group, owner)
        np.maximum.at(high, group, owner)
        rows = np.flatnonzero((low < high)[group])
        found = [np.zeros((3, 0), np.int64)]
        if len(rows):
            rows = rows[np.argsort(anchor[rows], kind="stable")]
            distinct: dict[bytes, int] = {}
            text = np.array([distinct.setdefault(texts[r], len(distinct)) for r in rows])
            owners = np.full(len(distinct), np.iinfo(np.int64).max)
            np.minimum.at(owners, text, owner[rows])
            _, sample = np.unique(text, return_index=True)
            first = earliest_owners(anchor[rows[sample]], list(distinct), owners, size)
            for at in range(0, len(rows), 1 << 16):
                part, own = rows[at : at + (1 << 16)], text[at : at + (1 << 16)]
                earlier = np.pad(first[own] < owner[part][:, None], ((0, 0), (1, 1))).astype(np.int8)
                row, column = np.nonzero(np.diff(earlier, axis=1))
                row, begin, end = row[::2], column[::2], column[1::2]
                found.append(np.stack([owner[part][row], start[part][row] + begin, start[part][row] + end + size - 1]))
        return pa.table([pa.array(c) for c in np.concatenate(found, axis=1)], names=["doc_id", "start", "end"])

    texts = docs.select(F.col("doc_id").cast("long"), "text")
    anchors = _shared_anchors(texts, size, int(max(ANCHOR_GROUPS, 1 + total // ANCHOR_BYTES)))
    shared = anchors.groupBy(F.col("doc_id").alias("_id")).agg(F.collect_list("shared").alias("shared"))
    # A left join, as in remove_repeats, so that both read one shuffle of the texts.
    wanted = texts.join(shared, F.col("doc_id") == F.col("_id"), "left").select("doc_id", "text", "shared")
    # Sorting takes long for its few bytes, so groups are not merged into tasks
    # by size. Several partitions for each keep them from meeting in one.
    dealt = _deal_segments(wanted, size, groups).repartition(min(4 * groups, TASKS), "bucket")
    return dealt.groupBy("bucket").applyInArrow(find, "doc_id long, start long, end long")


def remove_repeats(docs: DataFrame, size: int = 50) -> DataFrame:
    """What is left of every text without its repeats of earlier documents.

    Returns ``doc_id, n_bytes, n_removed, n_spans, kept`` (bytes). A byte is
    removed when a string of ``size`` bytes around it also starts in a
    document with a smaller ``doc_id``, judged on the texts as given. NULL
    text counts as empty. Rows without a ``doc_id`` are left whole. Rows that
    share one are one document to others, and lose what any of them repeats.
    ``size`` can be 16 to 128.
    """
    runs = repeated_runs(docs, size).groupBy(F.col("doc_id").alias("_id")).agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("_runs"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, text, found in zip(*(c.to_pylist() for c in batch.columns)):
                data = (text or "").encode()
                kept, at, removed, spans = [], 0, 0, 0
                for run in found or ():
                    start, end = run["start"], min(run["end"], len(data))
                    if start > at or not spans:
                        spans += start < end
                        kept.append(data[at:start])
                    removed += max(0, end - max(start, at))
                    at = max(at, end)
                kept.append(data[at:])
                rows.append((doc, len(data), removed, spans, b"".join(kept)))
            kinds = [pa.int64()] * 4 + [pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    texts = docs.select(F.col("doc_id").cast("long"), "text")
    joined = texts.join(runs, F.col("doc_id") == F.col("_id"), "left").select("doc_id", "text", "_runs")
    return joined.mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
