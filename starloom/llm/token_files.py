"""Token-id files: concatenated ids with Elias-Fano document boundaries.

A file holds blocks. A block has the ids of consecutive documents as one
array and the ends of the documents as an Elias-Fano sequence: the low bits
of each end are packed, the high bits are set bits in a bitmap, about two
bits a document more than the low ones. A select structure over the bitmap
gives the end of any document without a table of 64-bit offsets.

Blocks are rows of a Parquet table, so files are written, committed and
found through Spark on any storage it reads.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.token_ids import encode_texts, id_width

#: A block is closed once it has so many bytes of ids.
BLOCK_BYTES = 8 << 20
_SAMPLE = 512

BLOCK_SCHEMA = (
    "part int, block int, doc_ids binary, ids binary, id_bytes int, n_docs long, n_ids long, low_bits int, low binary, high binary"
)


class EliasFano:
    """A non-decreasing sequence of integers in near-minimal space."""

    def __init__(self, size: int, low_bits: int, low: bytes, high: bytes) -> None:
        self.size, self.low_bits = size, low_bits
        self.low = np.frombuffer(low, np.uint8)
        self.high = np.frombuffer(high, np.uint8)
        ones = np.bitwise_count(self.high).astype(np.int64)
        #: Set bits before each byte of the bitmap, at every _SAMPLE bytes.
        self.before = np.concatenate([[0], np.cumsum(np.add.reduceat(ones, np.arange(0, len(ones), _SAMPLE)))])[:-1]

    @staticmethod
    def pack(values: np.ndarray) -> tuple[int, bytes, bytes]:
        """``low_bits, low, high`` of a non-empty sequence."""
        values = values.astype(np.int64)
        low_bits = max(0, int(values[-1] // len(values)).bit_length() - 1)
        bits = (values[:, None] >> np.arange(low_bits)) & 1
        bitmap = np.zeros((int(values[-1]) >> low_bits) + len(values), np.uint8)
        bitmap[(values >> low_bits) + np.arange(len(values))] = 1
        return low_bits, np.packbits(bits.astype(np.uint8).ravel()).tobytes(), np.packbits(bitmap).tobytes()

    def _join(self, ranks: np.ndarray, positions: np.ndarray) -> np.ndarray:
        at = ranks[:, None] * self.low_bits + np.arange(self.low_bits)
        bits = (self.low[at >> 3] >> (7 - (at & 7)).astype(np.uint8)) & 1
        return ((positions - ranks) << self.low_bits) + (bits.astype(np.int64) << np.arange(self.low_bits)).sum(axis=1)

    def select(self, rank: int) -> int:
        """The value at ``rank``, reading one sample's stretch of the bitmap."""
        sample = int(np.searchsorted(self.before, rank, "right")) - 1
        stretch = np.unpackbits(self.high[sample * _SAMPLE : (sample + 1) * _SAMPLE])
        position = sample * _SAMPLE * 8 + np.flatnonzero(stretch)[rank - self.before[sample]]
        return int(self._join(np.array([rank]), np.array([position]))[0])

    def values(self) -> np.ndarray:
        return self._join(np.arange(self.size), np.flatnonzero(np.unpackbits(self.high)))


def write_token_files(docs: DataFrame, out: str, tokenizer: str, end: int, spaces: bool = True) -> None:
    """Encode every text and write the blocks to ``out``, in ascending order
    of ``doc_id`` (NULL first; rows that share an id stay next to each other).
    """
    width = id_width(tokenizer, spaces).itemsize

    def block(number: int, rows: list[tuple[int | None, bytes]]) -> pa.RecordBatch:
        ends = np.cumsum([len(ids) // width for _, ids in rows])
        low_bits, low, high = EliasFano.pack(ends)
        names = np.array([np.iinfo(np.int64).min if i is None else i for i, _ in rows], "<i8").tobytes()
        row = [TaskContext.get().partitionId(), number, names, b"".join(ids for _, ids in rows), width, len(rows), int(ends[-1]), low_bits, low, high]
        kinds = [pa.int32(), pa.int32(), pa.binary(), pa.binary(), pa.int32(), pa.int64(), pa.int64(), pa.int32(), pa.binary(), pa.binary()]
        names_ = [f.split()[0] for f in BLOCK_SCHEMA.split(", ")]
        return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row, kinds)], names_)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple[int | None, bytes]] = []
        size = number = 0
        for batch in batches:
            for row in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                rows.append(row)
                size += len(row[1])
                if size >= BLOCK_BYTES:
                    yield block(number, rows)
                    rows, size, number = [], 0, number + 1
        if rows:
            yield block(number, rows)

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    encode_texts(ordered, tokenizer, spaces, end).mapInArrow(blocks, BLOCK_SCHEMA).write.parquet(out)


def read_token_files(files: DataFrame) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of every document in ``files``,
    a table of blocks. ``start`` counts the ids of all documents before it.

    Only the number of ids of each written partition comes to the driver.
    """
    sizes = files.groupBy("part", "block").agg(F.sum("n_ids").alias("n")).groupBy("part")
    parts = sizes.agg(F.sum("n").alias("n"), F.map_from_entries(F.collect_list(F.struct("block", "n"))).alias("blocks")).collect()
    starts, total = {}, 0
    for part in sorted(parts, key=lambda p: p["part"]):
        for number in sorted(part["blocks"]):
            starts[part["part"], number] = total
            total += part["blocks"][number]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                b = {name: batch.column(k)[row].as_py() for k, name in enumerate(batch.schema.names)}
                ends = EliasFano(b["n_docs"], b["low_bits"], b["low"], b["high"]).values()
                begins = np.concatenate([[0], ends[:-1]])
                ids = np.frombuffer(b["ids"], f"<u{b['id_bytes']}")
                names = np.frombuffer(b["doc_ids"], "<i8")
                crc = [zlib.crc32(ids[s:e].astype("<u4")) for s, e in zip(begins, ends)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(names, mask=names == np.iinfo(np.int64).min), pa.array(begins + starts[b["part"], b["block"]]), pa.array(ends - begins), pa.array(crc, pa.int64())],
                    ["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    return files.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
