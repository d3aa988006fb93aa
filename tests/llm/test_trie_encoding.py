"""Trie encoding: the same ids and texts as the tokenizer itself."""

import hashlib
import os
import random
import sys

import numpy as np
from tokenizers import Tokenizer

from starloom.llm import queries
from starloom.llm.trie_encoding import TrieEncoder, decode_ids, encode_words

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def odd_texts(count=500):
    rng = random.Random(5)
    bits = [
        " ", "  ", "\n", "\t", "\x1c", "\x7f", "\x85", " ", "᠎", "​", " ", "it's", "WE'LL", "'", "Word", "aaaaaa", "42", "²", "ª",
        "é", "é", "É", "ß", "ÿ", "×", "İ", "ΑΣ", "中文", "😀", "...", "</w>", "<|endoftext|>", "<|startoftext|>", "<|", "\u0000",
    ]
    return ["", " ", "a", *("".join(rng.choices(bits, k=rng.randint(1, 25))) for _ in range(count))]


def random_words(count=3000):
    rng = random.Random(6)
    return ["".join(rng.choices("aabcdeeinorst", k=rng.randint(1, 14))) for _ in range(count)]


def test_ids_equal_those_of_the_library():
    own, library = TrieEncoder(PATH), Tokenizer.from_file(PATH)
    texts = [*odd_texts(), " ".join(random_words()), "a" * 3000]
    want = [x.ids for x in library.encode_batch(texts, add_special_tokens=False)]
    assert [np.frombuffer(x, "<u4").tolist() for x in own.encode(texts)] == want


def test_every_token_is_its_own_encoding():
    own = TrieEncoder(PATH)
    words = sorted(own.final)
    assert [np.frombuffer(x, "<u4").tolist() for x in own.walk(words)] == [[own.final[w]] for w in words]


def test_prefixes_are_encoded_once(monkeypatch):
    own = TrieEncoder(PATH)
    calls = []
    last = own._last
    monkeypatch.setattr(own, "_last", lambda text, end, *rest: calls.append(text[:end]) or last(text, end, *rest))
    list(own.walk(["walk", "walked", "walking"]))
    inside = ["w", "wa", "wal", "walk", "walke", "walki", "walkin"]
    assert sorted(calls) == sorted([*inside, "walk", "walked", "walking"])


def test_words_are_learned_once_whatever_their_case_and_signs():
    own = TrieEncoder(PATH)
    own.encode(["Walk, walk!", '"WALK", \u00c9t\u00e9, walk!', "\u00e9t\u00e9"])
    assert own.known.keys() == {"walk", ",", "!", '"', '",', "\u00e9t\u00e9"}


def test_encoding_and_decoding_of_documents(spark):
    library = Tokenizer.from_file(PATH)
    rows = [(None, "no id", "x"), (1, None, None), (2, "same", "x"), (2, "same", "x"), *((k, t, "x") for k, t in enumerate(odd_texts(60), 3))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    got = decode_ids(encode_words(docs, PATH), PATH).collect()
    assert len(got) == len(rows)
    for row, (doc, text, _) in zip(got, rows):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert (row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) == (doc, ids)
        assert row.text == library.decode(ids, skip_special_tokens=False)
    assert decode_ids(encode_words(docs.limit(0), PATH), PATH).count() == 0


def test_query_digests(spark, odd_root):
    library = Tokenizer.from_file(PATH)
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{odd_root}/documents.parquet").collect()}
    rows = queries.word_encodings(spark, odd_root).collect()
    assert {r.doc_id for r in rows} == set(texts)
    for r in rows[:40]:
        ids = library.encode(texts[r.doc_id], add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        assert r.n_tokens == len(ids)
        assert r.ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(decoded.encode()).hexdigest()
