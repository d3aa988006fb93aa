"""Token files and packing: exact round trips against the tokenizer itself."""

import os
import random
import zlib
from functools import lru_cache

import numpy as np
import pytest
from tokenizers import Tokenizer

from starloom.llm import packing, token_files
from starloom.llm.token_ids import WordCachingEncoder

BYTES, WORDS = (os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "word_bpe_49k.json"))


def odd_texts(count=400):
    rng = random.Random(2)
    bits = [" ", "  ", "\n", "\t", "\x1c", "\x85", " ", "it's", "Word", "word", "42", "é", "é", "😀", "...", "<|endoftext|>", "<|startoftext|>", "Σ", "ΑΣ"]
    return ["", " ", "a", " a b ", *("".join(rng.choices(bits, k=rng.randint(1, 25))) for _ in range(count))]


@lru_cache
def plain_tokenizer(path):
    return Tokenizer.from_file(path)


def plain_ids(path, text):
    return plain_tokenizer(path).encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("path,spaces", [(BYTES, True), (WORDS, False)])
def test_word_by_word_ids_equal_whole_text_ids(path, spaces):
    own = WordCachingEncoder(path, spaces)
    texts = odd_texts()
    want = [x.ids for x in plain_tokenizer(path).encode_batch(texts, add_special_tokens=False)]
    assert [np.frombuffer(x, own.dtype).tolist() for x in own.encode(texts)] == want


@pytest.mark.parametrize("path,spaces", [(BYTES, True), (WORDS, False)])
def test_common_texts_need_no_whole_encoding(path, spaces):
    rng = random.Random(3)
    bits = [" ", " ", "  ", "\n", "\t", "\r\n", "it's", "WE'LL", "'", "'re", "Word", "word,", "42", "É", "schön", "...", "-", "_", "<|"]
    texts = ["", *("".join(rng.choices(bits, k=rng.randint(1, 25))) for _ in range(2000))]
    own = WordCachingEncoder(path, spaces)
    want = [x.ids for x in plain_tokenizer(path).encode_batch(texts, add_special_tokens=False)]
    calls = []

    class Library:
        def encode_batch(self, texts, **options):
            calls.extend(texts)
            return []

    own.tokenizer = Library()
    assert [np.frombuffer(x, own.dtype).tolist() for x in own.encode(texts)] == want
    assert not calls


def test_names_of_special_tokens_get_their_ids():
    own = WordCachingEncoder(BYTES, True)
    (ids,) = own.encode(["a <|endoftext|> b"])
    assert np.frombuffer(ids, own.dtype).tolist() == [64, 220, 50256, 275]


def test_elias_fano_selects_every_value():
    rng = np.random.default_rng(4)
    for size in (1, 2, 700, 20_000):
        values = np.cumsum(rng.integers(0, 900, size))
        packed = token_files.EliasFano(size, *token_files.EliasFano.pack(values))
        assert (packed.values() == values).all()
        assert all(packed.select(i) == values[i] for i in range(0, size, 97))


def test_token_files_round_trip(spark, scratch, monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK_BYTES", 200)
    rows = [(i * 7 % 101, t) for i, t in enumerate([None, "long " * 3000, *odd_texts(90)])]
    token_files.write_token_files(spark.createDataFrame(rows, "doc_id long, text string"), f"{scratch}/ids", BYTES, 2)
    got = sorted(map(tuple, token_files.read_token_files(spark.read.parquet(f"{scratch}/ids")).collect()))
    want, start = [], 0
    for doc, text in sorted(rows, key=lambda r: r[0]):
        ids = np.array([*plain_ids(BYTES, text), 2], "<u4")
        want.append((doc, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert got == want


def test_patterns_reach_the_lower_bound():
    demand = np.random.default_rng(1).integers(0, 500, packing.UNITS)
    demand[1:] += demand[:0:-1]  # every length has partners that complete it
    patterns = packing.solve_patterns(demand)
    covered = sum(t * p for t, p in patterns)
    assert (covered[1:] >= demand[1:] - 1e-6).all()
    assert abs(sum(t for t, _ in patterns) - (demand * np.arange(packing.UNITS)).sum() / packing.UNITS) < 1e-3
    assert packing.solve_patterns(np.zeros(packing.UNITS)) == []


def test_pieces_hold_every_id_once(spark):
    rng = random.Random(7)
    texts = [None, "", "x", *(" ".join(rng.choices(["one", "two", "three's"], k=rng.choice([3, 90, 700, 5000]))) for _ in range(60))]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, length long")
    pieces = packing.pack_documents(docs, WORDS, 1).collect()
    ids = {i: np.array([*plain_ids(WORDS, t), 1], "<u4") for i, t in enumerate(texts)}
    at = dict.fromkeys(ids, 0)
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        assert p.start == at[p.doc_id] and p.length > 0 and p.doc_tokens == len(ids[p.doc_id])
        assert p.ids_crc32 == zlib.crc32(ids[p.doc_id][p.start : p.start + p.length])
        at[p.doc_id] += p.length
    assert at == {i: len(x) for i, x in ids.items()}
    ends = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == ends.get(p.sequence_id, 0)
        ends[p.sequence_id] = p.offset + p.length
    assert all(n <= 2048 and n & (n - 1) == 0 for n in ends.values())
    assert packing.pack_documents(docs.limit(0), WORDS, 1).count() == 0
