"""Token ids of whole texts, with each distinct piece encoded once.

Both supported vocabularies cut texts into runs of letters, digits and signs
before they merge characters, so the ids of a text are those of its runs, one
after another. Texts of common characters are cut here, and each new run goes
straight to the merges of the library's model, which takes a quarter of the
time of a whole encoding. Other texts are cut at white space only, and the
library encodes those of their words that have other characters.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from operator import attrgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_LONE_SPACE = re.compile(r"(?<=\S)(?= \S)")
_CONTROL = re.compile(r"[\x1c-\x1f]")
_SPACE = re.compile(r"(?:(?![\x1c-\x1f])\s)+")

#: Letters that are composed already and whose lower case has one letter.
_LETTER = "A-Za-zÀ-ÖØ-öø-ÿ"
UNCOMMON = re.compile(f"[^\t\n\r -~{_LETTER}]")
_ENDING = "'(?:[stmd]|re|ve|ll)"
#: Runs of common characters, with the space before them or without any.
_SPACED_RUN = re.compile(rf" ?[{_LETTER}]+|{_ENDING}| ?[0-9]+| ?[^\s0-9{_LETTER}]+|\s+(?!\S)|\s+")
BARE_RUN = re.compile(rf"[{_LETTER}]+|{_ENDING}|[0-9]|[^\s0-9{_LETTER}]+")

_ID = attrgetter("id")

#: Runs and words whose ids a worker remembers.
REMEMBERED = 300_000


class _RunIds(dict):
    """Ids of runs and words as bytes; a run that is missing is merged by the
    library's ``model`` when it is looked up."""

    def __init__(self, model, kind: str) -> None:
        self.tokenize, self.kind = model.tokenize, kind

    def __missing__(self, run: str) -> bytes:
        plain = run.isascii() and run.isprintable()
        spelled = run.replace(" ", "\u0120") if plain else run.encode().decode("latin-1").translate(byte_names())
        ids = self[run] = array(self.kind, map(_ID, self.tokenize(spelled))).tobytes()
        return ids


class WordCachingEncoder:
    """Encodes texts with a tokenizer file of the ``tokenizers`` library.

    ``spaces`` tells whether the vocabulary keeps white space (a word's ids
    then include the space before it) or drops it and takes letters in lower
    case. The names of special tokens get the ids of these tokens, as the
    library does.
    """

    def __init__(self, path: str, spaces: bool) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.spaces = spaces
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        special = [re.escape(token.content) for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join(special) or r"(?!)")
        self.known = _RunIds(self.tokenizer.model, self.dtype.char)

    def _is_common(self, text: str) -> bool:
        return not (UNCOMMON.search(text) or self.special.search(text))

    def _runs(self, text: str) -> list[str]:
        return _SPACED_RUN.findall(text) if self.spaces else BARE_RUN.findall(text.lower())

    def _words(self, text: str) -> list[str]:
        if self.spaces:
            return _LONE_SPACE.split(text)
        return text.split() if not _CONTROL.search(text) else [w for w in _SPACE.split(text) if w]

    def _learn_words(self, words: set[str]) -> None:
        rest = []
        for word in words - self.known.keys():
            if self._is_common(word):
                self.known[word] = b"".join(map(self.known.__getitem__, self._runs(word)))
            else:
                rest.append(word)
        found = self.tokenizer.encode_batch(rest, add_special_tokens=False)
        self.known.update(zip(rest, (np.array(x.ids, self.dtype).tobytes() for x in found)))

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """Ids of each text as little-endian integers of ``dtype``."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        words = {k: self._words(text) for k, text in enumerate(texts) if not self._is_common(text)}
        self._learn_words(set().union(*words.values()))
        for k, text in enumerate(texts):
            yield b"".join(map(self.known.__getitem__, words[k] if k in words else self._runs(text)))


@lru_cache(1)
def byte_names() -> dict[int, int]:
    """The character that stands for each byte in byte-level vocabularies:
    itself if it is printable, else the next one from U+0100 on."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in shown]
    return {b: b for b in shown} | {b: 256 + k for k, b in enumerate(hidden)}


_encoders: dict[tuple[str, bool], WordCachingEncoder] = {}


def encoder(path: str, spaces: bool) -> WordCachingEncoder:
    """The worker's encoder for a file; later tasks find its words known."""
    if (path, spaces) not in _encoders:
        _encoders[path, spaces] = WordCachingEncoder(path, spaces)
    return _encoders[path, spaces]


def encode_texts(docs: DataFrame, path: str, spaces: bool, end: int) -> DataFrame:
    """``doc_id, ids`` of every row: the text's ids and the ``end`` id as
    little-endian integers, 16-bit if the vocabulary fits, else 32-bit.
    NULL text counts as empty and has the ``end`` id only."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(path, spaces)
        last = np.array([end], own.dtype).tobytes()
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                ids = [x + last for x in own.encode([t or "" for t in part.column(1).to_pylist()])]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(ids, pa.large_binary()).cast(pa.binary())], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "doc_id long, ids binary")


def id_width(path: str, spaces: bool) -> np.dtype:
    return encoder(path, spaces).dtype
