"""Near-duplicate groups against a comparison of all pairs."""

import random
import re

import numpy as np

from starloom.llm import near_duplicates as nd
from starloom.llm.components import connected_components

RULE = nd.Similarity(shingle=4)


def shingles(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    return {tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set()


def plain_groups(rows):
    sets = {i: shingles(t) for i, t in rows}
    root = {i: i for i in sets}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    ids = sorted(sets)
    for n, a in enumerate(ids):
        for b in ids[n + 1 :]:
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return sorted((i, len(sets[i]), find(i), find(i) == i) for i in ids)


def edited(words, rng, times):
    words = list(words)
    for _ in range(times):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def test_groups_match_all_pairs(spark):
    rng = random.Random(3)
    texts = [None, "", " \n", "one two", "ONE\ttwo", "one two three four", "one two three four five", "é ü é ü"]
    for size in (12, 60, 200, 400):
        for group in range(3):
            base = [f"w{rng.randrange(5000)}" for _ in range(size)]
            texts += [edited(base, rng, rng.randrange(1 + size // 25)) for _ in range(14)] + [" ".join(base)] * 2
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    got = nd.group_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), RULE).collect()
    assert sorted(map(tuple, got)) == plain_groups(rows)


def test_copies_of_one_text_with_many_edits(spark):
    rng = random.Random(5)
    base = [f"w{k}" for k in range(140)]
    # Many copies have too many edits for a link with the text they come from;
    # some of those have edits in common and so belong together.
    texts = [edited(base, rng, rng.randrange(1, 9)) for _ in range(150)]
    texts += [edited(text.split(), rng, 1) for text in texts[:40]]
    rows = list(enumerate(texts))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    expected = plain_groups(rows)
    assert 3 < len({row[2] for row in expected}) < 150
    for rare in (1, 8):
        got = nd.group_near_duplicates(docs, nd.Similarity(shingle=4, rare=rare)).collect()
        assert sorted(map(tuple, got)) == expected


def test_repeated_and_missing_ids(spark):
    rows = [(1, "a b c d e f", 0), (1, "a b c d e f", 0), (None, "x y z z y x", 0), (None, None, 0), (2, "A b c d e f", 0)]
    got = nd.group_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, component_id long"), RULE).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in got) == [(0, 0, True), (0, 0, True), (1, 1, True), (1, 1, True), (2, 1, False)]
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert nd.group_near_duplicates(empty, RULE).count() == 0


def test_signatures_estimate_similarity():
    rng = np.random.default_rng(1)
    pool = rng.integers(0, 2**63, 1100).astype(np.uint64) * np.uint64(2)
    for size in (10, 1000):
        a, b = pool[:size], pool[size // 10 : size + size // 10]
        agree = np.mean(nd.signature(np.sort(a), 128) == nd.signature(np.sort(b), 128))
        assert abs(agree - 0.9 / 1.1) < 0.15


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 99), (7, 7)], "a long, b long")
    got = {r.node: r.component for r in connected_components(edges).collect()}
    assert got == {**{i: 0 for i in range(41)}, 99: 99, 100: 99}
