"""Collocations against counts of all phrases, made without any pruning."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from starloom.llm import phrases
from starloom.llm.phrases import Collocations, count_phrases, find_collocations


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def all_counts(rows, longest):
    counts = {}
    for lang, text in rows:
        own = counts.setdefault(lang or "und" if lang is None else lang, Counter())
        for piece in re.split("[.,;:!?\n-\r]", lower(text or "")):
            words = re.findall("[^ \t]+", piece)
            own.update(tuple(words[i : i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    return counts


def brute_force(rows, rule):
    found = []
    for lang, f in all_counts(rows, rule.words).items():
        n = sum(c for p, c in f.items() if len(p) == 1)
        often = {p: c for p, c in f.items() if len(p) > 1 and c >= rule.count}
        hidden = set()
        for p, c in often.items():
            for k in range(2, len(p)):
                for i in range(len(p) - k + 1):
                    if 100 * c >= rule.percent * f[p[i : i + k]]:
                        hidden.add(p[i : i + k])
        scored = []
        for p, a in often.items():
            if p not in hidden:
                score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[: rule.best], 1):
            found.append((lang, rank, phrase.decode(), -a, left, right, n, -score))
    return sorted(found)


def made_up_rows():
    rng = random.Random(8)
    common = ["in New  York City", "north\tsea wind", "of the of the of", "the the the the the"]
    words = ["New", "York", "city", "of", "the", "north", "sea", "États-Unis", "wind", "a\x0bb", "x y", "😀", *(f"w{k}" for k in range(40))]
    rows = [(None, None), ("en", ""), ("en", None), ("", "the north"), ("fr", "a" * 4000)]
    for k in range(700):
        bits = rng.choices(words + common * 2, k=rng.randint(1, 14))
        rows.append((rng.choice(["en", "en", "fr", None]), "".join(b + rng.choice([" ", " ", " ", ", ", ".", "\n", "\t"]) for b in bits)))
    return rows + rows[-60:]


@pytest.mark.parametrize("shards,broadcast", [(1, 0), (3, 1000)])
def test_collocations_equal_those_of_all_phrases(spark, monkeypatch, shards, broadcast):
    monkeypatch.setattr(phrases, "BROADCAST_ROWS", broadcast)
    rule = Collocations(count=12, shards=shards, best=25, cells=1 << 12)
    rows = made_up_rows()
    docs = spark.createDataFrame([(*r, 0) for r in rows], "lang string, text string, n int").repartition(3)
    got = find_collocations(docs, rule)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, got.collect())) == brute_force(rows, rule)


def test_every_frequent_phrase_is_counted_once_in_each_shard(spark):
    rule = Collocations(count=9, shards=4)
    rows = made_up_rows()
    frequent, _ = count_phrases(spark.createDataFrame(rows, "lang string, text string"), rule)
    got = {(r.lang, tuple(r.phrase.split(" "))): r.n for r in frequent.collect()}
    want = {(lang, p): c for lang, f in all_counts(rows, 4).items() for p, c in f.items() if c >= rule.count}
    assert got == want


def test_many_texts_are_counted_together_and_sent_in_small_batches():
    rng = random.Random(4)
    words = [f"w{k}" for k in range(300)] + ["a,", "b."]
    texts = [" ".join(rng.choices(words, k=rng.randint(0, 900))) for _ in range(2000)]
    got, batches = Counter(), []
    for _, found, n in phrases.count_slice(pa.array(texts), "en", np.zeros(1 << 12, np.uint8), 0, Collocations(words=2)):
        batches.append(len(found))
        got.update({tuple(p.split(" ")): c for p, c in zip(found.to_pylist(), n.tolist())})
    assert got == all_counts([("en", t) for t in texts], 2)["en"]
    assert max(batches) <= 1 << 15


def test_no_phrases(spark):
    for rows in ([], [("en", None), ("en", "only once")]):
        assert find_collocations(spark.createDataFrame(rows, "lang string, text string")).count() == 0
