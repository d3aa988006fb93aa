"""Spelling variants against all pairs of a small vocabulary."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from starloom.llm import spelling_variants as variants
from starloom.llm.spelling_variants import Spelling, group_spellings


def is_near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:k] + long[k + 1 :] == short for k in range(len(long)))


def brute_force(texts, rule):
    runs = (re.sub("[A-Z]", lambda m: m[0].lower(), r) for t in texts for r in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    counts = {w: n for w, n in Counter(runs).items() if len(w) >= rule.letters and n >= rule.count}
    form, near = {}, {}
    for word, n in counts.items():
        others = sorted((-m, w) for w, m in counts.items() if is_near(word, w))
        near[word] = len(others)
        if others and -others[0][0] >= rule.times * n:
            form[word] = others[0][1]
    rows = set()
    for word, n in counts.items():
        root = word
        while root in form:
            root = form[root]
        rows.add((word, form.get(word), root, n, near[word], counts.get(form.get(word))))
    return rows


def made_up_texts():
    rng = random.Random(3)
    base = ["".join(rng.choices("abé", k=7)) for _ in range(25)] + ["aaaaaaa", "École-straße", "ÉCOLIÈRE", "information"]
    texts = [None, "", "x" * 5000 + " " + "x" * 4999, "x" * 5000, "informtion " * 20, "informton " * 2, "information " * 200]
    for _ in range(300):
        words = []
        for word in rng.choices(base, [1 / (k + 1) ** 2 for k in range(len(base))], k=12):
            at = rng.randrange(len(word))
            words.append(rng.choice([word, word, word.upper(), word[:at] + word[at + 1 :], word[:at] + rng.choice("abÿ") + word[at:]]))
        texts.append(rng.choice([" ", ", ", "1"]).join(words))
    return texts


@pytest.mark.parametrize("cells", [1 << 21, 16])
def test_groups_equal_those_of_all_pairs(spark, cells):
    texts = made_up_texts()
    rule = Spelling(cells=cells)
    got = group_spellings(spark.createDataFrame([(t, 1) for t in texts], "text string, n int").repartition(3), rule)
    assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    rows = [tuple(r) for r in got.collect()]
    want = brute_force(texts, rule)
    assert len(rows) == len(want) and set(rows) == want
    assert any(form and root != form for _, form, root, *_ in rows)


def test_no_words(spark):
    for rows in ([], [(None,), ("",), ("a few short bits",)]):
        assert group_spellings(spark.createDataFrame(rows, "text string")).count() == 0


def test_counts_passed_on_early_are_added_up(spark, monkeypatch):
    monkeypatch.setattr(variants, "COUNTED", 1)
    texts = spark.createDataFrame([("another message",), ("Another sentence",)], "text string").coalesce(1)
    assert {tuple(r) for r in variants.count_words(texts).collect()} == {("another", 2)}


def test_edits_hash_like_the_words_they_make():
    class Any:
        def may_have(self, hashes, length):
            seen.append(hashes)
            return np.ones(len(hashes), bool)

    seen = []
    letters = np.frombuffer(b"hallo" + b"sommr", np.uint8).reshape(-1, 5)
    made = [edited for _, edited in variants.edits(letters, np.frombuffer(b"aeno", np.uint8), Any())]
    for hashes, edited in zip(seen, made):
        assert (variants.word_hashes(edited) == hashes).all()
