"""Benchmark overlap against a search for every window in every document."""

import random
import re

from starloom.llm import contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def plain_overlap(text, benchmark):
    words, hit, items = words_of(text), set(), set()
    for item, item_text in benchmark:
        own = words_of(item_text)
        size = min(13, len(own))
        windows = {tuple(own[i : i + size]) for i in range(len(own) - size + 1)} if own else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i : i + size]) in windows:
                hit |= set(range(i, i + size))
                items.add(str(item))
    return len(words), len(hit), sorted(items), bool(hit) and 20 * len(hit) >= len(words)


def test_overlap_matches_a_plain_search(spark):
    rng = random.Random(9)
    vocabulary = [f"w{i}" for i in range(60)] + ["é", "Ünder"]
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.choice([1, 2, 3, 5, 12, 13, 14, 40])))) for i in range(30)]
    items += [(30, "the of " * 8), (31, ""), (32, None), (33, items[4][1]), (None, "w1 w2 w3")]
    texts = [None, "", "...", "the of " * 40]
    for _ in range(150):
        words = rng.choices(vocabulary, k=rng.choice([0, 5, 50, 400]))
        for _ in range(rng.randrange(3)):
            source = (rng.choice(items[:31])[1]).upper().split()
            at = rng.randrange(len(words) + 1)
            words[at:at] = source[rng.randrange(2) :]
        texts.append(rng.choice([" ", ", ", "\n"]).join(words))
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, items string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    want = {i: plain_overlap(t, [x for x in items if x[0] is not None]) for i, t in enumerate(texts)}
    for rule in (contamination.Overlap(), contamination.Overlap(block_chars=1500)):
        got = contamination.find_contamination(docs, benchmark, rule).collect()
        assert {r.doc_id: (r.n_words, r.n_hit, r["items"], r.contaminated) for r in got} == want


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c"), (1, "a b c")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    got = contamination.find_contamination(docs, none).collect()
    assert [(r.n_words, r.n_hit, r.contaminated) for r in got] == [(3, 0, False)] * 2
    assert contamination.find_contamination(docs.limit(0), none).count() == 0
