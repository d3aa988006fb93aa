"""Repeated strings against a set of all strings of smaller documents."""

import random

import numpy as np

from starloom.llm import repeated_text


def plain_removal(rows, size=50):
    seen, want = {}, []
    for doc, text in sorted(rows):
        data = (text or "").encode()
        gone = np.zeros(len(data) + 1, bool)
        for i in range(len(data) - size + 1):
            if seen.setdefault(data[i : i + size], doc) < doc:
                gone[i : i + size] = True
        kept = bytes(b for b, g in zip(data, gone) if not g)
        want.append((doc, len(data), int(gone.sum()), int(np.count_nonzero(np.diff(gone.astype(int)) == 1) + gone[0]), kept))
    return want


def test_removal_matches_a_plain_search(spark, monkeypatch):
    monkeypatch.setattr(repeated_text, "GROUP_BYTES", 20_000)
    rng = random.Random(8)
    word = lambda: rng.choice(["the", "of", "ä", "ß!", "and", "x"]) + rng.choice(["", "ing", "ed", "\n", "é"])
    shared = [" ".join(word() for _ in range(n)) for n in (9, 12, 14, 40, 300)]
    texts = [None, "", "a" * 49, "a" * 50, "a" * 120, "ab" * 80, "b" + "ab" * 70]
    for _ in range(120):
        texts.append(" ".join(rng.choice([rng.choice(shared), " ".join(word() for _ in range(rng.randrange(60)))]) for _ in range(rng.randrange(1, 5))))
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    got = repeated_text.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((*r[:4], bytes(r.kept)) for r in got) == plain_removal(rows)


def test_odd_rows(spark):
    rows = [(1, "q" * 60, 1), (1, "q" * 60, 1), (None, "q" * 60, 1), (2, "q" * 60, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start long")
    got = repeated_text.remove_repeats(docs).collect()
    assert sorted((r.doc_id or 0, r.n_removed) for r in got) == [(0, 0), (1, 0), (1, 0), (2, 60)]
    assert repeated_text.remove_repeats(docs.limit(0)).count() == 0


def test_columns_build_the_sorted_suffixes(tmp_path):
    rng = np.random.default_rng(3)
    texts = rng.integers(1, 3, (20, 12)).astype(np.uint16)
    _, common, origin = repeated_text.CollectionTransform(texts, str(tmp_path), 12).read()
    suffixes = [texts[o // 13, o % 13 :].tolist() for o in origin]
    assert suffixes == sorted(suffixes) and len(suffixes) == 20 * 13
    shared = [next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b))) for a, b in zip(suffixes, suffixes[1:])]
    assert common[1:].tolist() == shared


def test_stored_suffixes_are_read_once_for_several_columns(tmp_path, monkeypatch):
    reads = []
    read = repeated_text.CollectionTransform.read
    monkeypatch.setattr(repeated_text.CollectionTransform, "read", lambda self: reads.append(1) or read(self))
    rng = np.random.default_rng(4)
    texts = rng.integers(1, 3, (30, 50)).astype(np.uint16)
    texts[np.arange(50) < rng.integers(0, 45, 30)[:, None]] = 0
    _, common, origin = repeated_text.CollectionTransform(texts, str(tmp_path), 50).read()
    assert len(reads) <= 5
    suffixes = [texts[o // 51, o % 51 :].tolist() for o in origin]
    assert suffixes == sorted(suffixes) and len(suffixes) == np.count_nonzero(texts) + 30
    shared = [next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b))) for a, b in zip(suffixes, suffixes[1:])]
    assert common[1:].tolist() == shared
