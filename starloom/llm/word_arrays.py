"""Words of many texts at once, as numpy arrays over UTF-8 bytes.

Texts stay in the Arrow buffer they arrive in; words are start and end
offsets into it with 64-bit hashes, so no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes handled at once; a longer text is handled alone.
SLICE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}

_BYTES = np.arange(256, dtype=np.uint8)
LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)

#: Bytes that belong to words: all but ASCII white space ...
NOT_SPACE = ~np.isin(_BYTES, [32, *range(9, 14)])
#: ... or only ASCII letters and digits and everything beyond ASCII.
ALPHANUMERIC = (_BYTES >= 128) | ((_BYTES >= 48) & (_BYTES <= 57)) | (np.char.isalpha(_BYTES.view("S1")) & (_BYTES < 128))


class Texts(NamedTuple):
    """Consecutive rows of a batch: ``data`` and the offsets of each text."""

    first: int
    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    #: Index of the first word of each row, and the number of words last.
    bounds: np.ndarray


def slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[Texts]:
    """Cut an Arrow string array (NULL counts as empty) into groups of rows."""
    texts = pc.fill_null(texts, "")
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1)
        yield Texts(row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row])
        row = end


def powers(base: int, size: int) -> np.ndarray:
    """1, base, base^2, ... modulo 2^64."""
    if len(_powers.get(base, ())) < size:
        factors = np.full(max(size, SLICE_BYTES + 1), base, np.uint64)
        factors[0] = 1
        _powers[base] = np.multiply.accumulate(factors)
    return _powers[base][:size]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def split_words(texts: Texts, word_bytes: np.ndarray) -> Words:
    """Maximal runs of ``word_bytes`` in each text, A-Z taken as a-z."""
    data, offsets = texts.data, texts.offsets
    inside = np.append(word_bytes[data], False)
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    before = np.append(False, inside[:-1])
    start = np.flatnonzero(inside & (~before | cut))
    end = np.flatnonzero(before & (~inside | cut))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((LOWER[data].astype(np.uint64) + np.uint64(1)) * powers(_BASE, len(data)), out=sums[1:])
    hashes = mix((sums[end] - sums[start]) * powers(_INVERSE, len(data) + 1)[start])
    bounds = np.searchsorted(start, offsets)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(bounds))
    return Words(row, start, end, hashes, bounds)


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of ``size`` consecutive word hashes."""
    count = max(0, len(hashes) - size + 1)
    total = np.zeros(count, np.uint64)
    for k in range(size):
        total = total * np.uint64(_BASE) + hashes[k : k + count]
    return mix(total + np.uint64(size))
