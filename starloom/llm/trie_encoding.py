"""Byte-pair encoding of distinct words along a trie, and decoding.

Byte-pair encodings have a useful property: tokens are the encoding of their
text exactly if each two neighbours are the encoding of theirs. So the last
token of every prefix of a word follows from the last tokens of its shorter
prefixes. Words are visited in sorted order, which is a depth-first walk of
their trie. Each node gets its last token once, for all words below it, and
a word's ids are read back from its end. Texts of common characters are cut
into runs of letters, digits and signs first, so that a word is met as one
whatever its case and the signs beside it.

This serves vocabularies that take letters in lower case, drop white space and
mark the end of a word, so that the ids of a text are those of its words.
"""

from __future__ import annotations

import json
import re
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.token_ids import BARE_RUN, UNCOMMON, byte_names
from starloom.llm.word_arrays import slices

#: Text bytes whose words are gathered for one walk of the trie.
SLICE_BYTES = 2 << 20
#: Words whose ids a worker remembers.
REMEMBERED = 200_000

_CONTROL = re.compile(r"[\x1c-\x1f]")
_SPACE = re.compile(r"(?:(?![\x1c-\x1f])\s)+")
#: Letters that are composed already and whose lower case has one letter.
_LETTERS = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+")
_VISIBLE = re.compile("[!-~]+")
_NEVER = 1 << 60


class TrieEncoder:
    """Encodes words with the merges of a ``tokenizers`` file."""

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model, self.special = spec["model"], {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.by_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        suffix = model["end_of_word_suffix"]
        steps = spec["pre_tokenizer"].get("pretokenizers", [spec["pre_tokenizer"]])
        self.cut = regex.compile(next(s["pattern"]["Regex"] for s in steps if s["type"] == "Split"))
        #: Tokens inside words, and those that end one (without the mark).
        self.inner: dict[str, int] = {}
        self.final: dict[str, int] = {}
        for name, i in model["vocab"].items():
            ends = name.endswith(suffix) and name != suffix
            (self.final if ends else self.inner)[name.removesuffix(suffix) if ends else name] = i
        # Beginnings of tokens that are no tokens themselves count as -1.
        for name in [*self.inner, *self.final]:
            for end in range(1, len(name)):
                self.inner.setdefault(name[:end], -1)
        self.rank: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int, int]] = {}
        for rank, pair in enumerate(model["merges"]):
            left, right = (model["vocab"][x] for x in (pair if isinstance(pair, list) else pair.split(" ")))
            self.rank[left, right] = rank
            self.parts[model["vocab"]["".join(pair) if isinstance(pair, list) else pair.replace(" ", "")]] = left, right, rank
        self.neighbours = lru_cache(1 << 18)(self._neighbours)
        self.known: dict[str, bytes] = {}

    def _edge(self, token: int, side: int) -> list[tuple[int, int]]:
        """The tokens at one end of a token while it is merged, each with the
        rank of the merge that uses it up."""
        edge, until = [(token, _NEVER)], self.parts.get(token)
        while until:
            edge.append((until[side], until[2]))
            until = self.parts.get(until[side])
        return edge

    def _neighbours(self, left: int, right: int) -> bool:
        """Whether no merge joins the two tokens while they are formed."""
        for a, a_until in self._edge(left, 1):
            for b, b_until in self._edge(right, 0):
                rank = self.rank.get((a, b), _NEVER)
                # Of equal merges, the leftmost comes first.
                if rank < a_until and rank <= b_until and rank < _NEVER:
                    return False
        return True

    def _last(self, text: str, end: int, tokens: dict[str, int], starts: list[int], states: list[tuple]) -> tuple[int, int]:
        """Last token of ``text[:end]`` and where it starts; ``starts`` are
        the places at which it can."""
        for start in starts:
            token = tokens.get(text[start:end], -1)
            if token >= 0 and (start == 0 or self.neighbours(states[start - 1][0], token)):
                return token, start
        raise ValueError(f"no encoding of {text[:end]!r}")

    def walk(self, units: list[str]) -> Iterator[bytes]:
        """Ids of each unit; ``units`` are sorted and not empty.

        The state of a node is its last token, the start of that token, and
        all places from which a longer token could still reach further down.
        """
        path, states, inner = "", [], self.inner
        for unit in units:
            most = min(len(path), len(unit) - 1)
            shared = 0
            while shared < most and path[shared] == unit[shared]:
                shared += 1
            del states[shared:]
            path = unit[:-1]
            starts = [*states[-1][2], shared] if shared else [0]
            for end in range(shared + 1, len(unit)):
                starts = [s for s in starts if unit[s:end] in inner]
                states.append((*self._last(unit, end, inner, starts, states), starts))
                starts = [*starts, end]
            token, start = self._last(unit, len(unit), self.final, starts, states)
            ids = [token]
            while start:
                token, start, _ = states[start - 1]
                ids.append(token)
            yield _packed(ids[::-1])

    def _units(self, word: str) -> list[str]:
        """The parts of a word that are merged on their own, as the
        vocabulary spells them."""
        spelled = self.library.pre_tokenizer.pre_tokenize_str(self.library.normalizer.normalize_str(word))
        return [unit for unit, _ in spelled]

    def learn(self, words: set[str]) -> None:
        """Remember the ids of new words, and forget some that are absent."""
        if len(self.known) > REMEMBERED:
            self.known = {w: self.known[w] for w in words & self.known.keys()}
        whole: dict[str, str] = {}
        parts: dict[str, list[str]] = {}
        for word in words - self.known.keys():
            if word.isascii() and word.isalpha():
                whole[word] = word.lower()
            elif _LETTERS.fullmatch(word):
                whole[word] = word.lower().encode().decode("latin-1").translate(byte_names())
            elif self.by_special and self.by_special.search(word):
                cut = self.by_special.split(word)
                parts[word] = [x for p in cut if p for x in ([p] if p in self.special else self._units(p))]
            elif _VISIBLE.fullmatch(word):
                parts[word] = self.cut.findall(word.lower())
            else:
                parts[word] = self._units(word)
        units = sorted({*whole.values(), *(u for p in parts.values() for u in p)} - self.special.keys())
        ids = dict(zip(units, self.walk(units))) | {name: _packed([i]) for name, i in self.special.items()}
        self.known.update(zip(whole, map(ids.__getitem__, whole.values())))
        for word, p in parts.items():
            self.known[word] = b"".join(map(ids.__getitem__, p))

    def _pieces(self, text: str) -> list[str]:
        """The runs of a text of common characters, the words of any other."""
        if not (UNCOMMON.search(text) or self.by_special and self.by_special.search(text)):
            return BARE_RUN.findall(text.lower())
        return [w for w in _SPACE.split(text) if w] if _CONTROL.search(text) else text.split()

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        split = [self._pieces(t) for t in texts]
        self.learn(set().union(*split))
        return [b"".join(map(self.known.__getitem__, words)) for words in split]


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


@lru_cache(4)
def trie_encoder(path: str) -> TrieEncoder:
    """The worker's encoder for a file; later tasks find its words known."""
    return TrieEncoder(path)


@lru_cache(4)
def token_names(path: str) -> pa.Array:
    """The name of each id of a ``tokenizers`` file."""
    from tokenizers import Tokenizer

    vocabulary = Tokenizer.from_file(path).get_vocab()
    names = dict(zip(vocabulary.values(), vocabulary))
    return pa.array([names.get(i, "") for i in range(max(names) + 1)], pa.large_string())


def encode_words(docs: DataFrame, path: str) -> DataFrame:
    """``doc_id, ids`` of every row of ``docs``.

    ``ids`` are those of the whole text as little-endian unsigned 32-bit
    integers, without any that mark its start or end. The names of special
    tokens in a text get the ids of these tokens. NULL and empty texts have no
    ids. Repeated rows and a NULL ``doc_id`` are kept as they are.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = trie_encoder(path)
        for batch in batches:
            for part in slices(batch.column(1), SLICE_BYTES):
                rows = batch.slice(part.first, len(part.offsets) - 1)
                ids = own.encode([t or "" for t in rows.column(1).to_pylist()])
                yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(ids, pa.binary())], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "doc_id long, ids binary")


def decode_ids(encoded: DataFrame, path: str) -> DataFrame:
    """``doc_id, ids, text`` of every row: the names of the tokens, special
    ones included, with a space between each two. No ids give an empty text."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = token_names(path)
        for batch in batches:
            column = pc.fill_null(batch.column(1), b"")
            ends = np.cumsum([0, *(len(x.as_py()) // 4 for x in column)])
            ids = np.frombuffer(b"".join(x.as_py() for x in column), "<u4")
            tokens = pa.LargeListArray.from_arrays(pa.array(ends, pa.int64()), names.take(pa.array(ids)))
            texts = pc.binary_join(tokens, pa.scalar(" ", pa.large_string()))
            yield pa.RecordBatch.from_arrays([*batch.columns, texts.cast(pa.string())], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids binary, text string")
