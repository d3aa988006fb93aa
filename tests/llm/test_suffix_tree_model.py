"""Word scores against plain counts, and the tree on held-out texts."""

import math
import random
import re
import zlib
from collections import Counter

from starloom.llm import suffix_tree_model as model

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def tokens(text):
    return [*WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")), None]


def plain_scores(rows):
    count = Counter(t for i, text in rows if zlib.crc32(str(i).encode()) % 5 != 1 for t in tokens(text))
    total = sum(count.values())
    floor = total + 0.5 * (len(count) + 1)
    return {i: (len(tokens(t)), sum(count[w] > 0 for w in tokens(t)), total, sum(math.log10((count[w] + 0.5) / floor) for w in tokens(t))) for i, t in rows}


def test_word_scores_match_plain_counts(spark):
    rng = random.Random(6)
    texts = [None, "", "É é", "one " * 9000, *(" ".join(f"W{rng.randrange(1 + rng.randrange(400))}" for _ in range(rng.randrange(90))) for _ in range(120))]
    rows = list(enumerate(texts))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = model.score_texts(docs, model.TreeSettings(carried_words=20)).collect()
    want = plain_scores(rows)
    assert len(got) == len(want)
    for r in got:
        assert (r.n_tokens, r.n_known, r.train_tokens) == want[r.doc_id][:3]
        assert math.isclose(r.base_score, want[r.doc_id][3], rel_tol=1e-9)
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 1)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, "a b", 0.0), (1, "a b", 0.0), (None, None, 0.0)], "doc_id long, text string, score double")
    assert sorted(r.n_tokens for r in model.score_texts(docs).collect()) == [1, 3]
    assert model.score_texts(docs.limit(0)).count() == 0


def test_longer_contexts_predict_held_out_text_better(spark, sf_mid):
    docs = spark.read.parquet(f"{sf_mid}/documents.parquet").where("doc_id < 300")

    def held_out_score(depth):
        scored = model.score_texts(docs, model.TreeSettings(max_depth=depth))
        return scored.where("held_out").agg({"score": "sum"}).first()[0]

    assert held_out_score(5) > 0.8 * held_out_score(0)


def test_next_characters_sum_to_one(spark):
    import numpy as np

    docs = spark.createDataFrame([(i, "abab abba baab " * 20) for i in range(30)], "doc_id long, text string")
    settings = model.TreeSettings()
    levels = model.grow_tree(model._count(docs, settings.max_depth).where("kind = 0").select("key", "n"), settings)
    assert len(levels) > 2
    for before in (b"ab ab", b"zzzz", b"\n\n\n"):
        code = np.uint64(int.from_bytes(before, "big") << 8)
        assert abs((10 ** model.predict(code | np.arange(256, dtype=np.uint64), levels)).sum() - 1) < 1e-6


def test_a_growing_corpus_keeps_its_contexts(spark):
    import numpy as np

    def kept(docs):
        settings = model.TreeSettings()
        counted = model._count(docs, settings.max_depth).where("kind = 0").select("key", "n")
        levels = model.grow_tree(counted, settings)
        rows = counted.toArrow()
        last = rows["key"].to_numpy().view(np.uint64)
        own = last >> np.uint64(8) & np.uint64(0xFFFFFF) == int.from_bytes(b"qua", "big")
        return {int(c) for x in model.extend_tree(last[own], rows["n"].to_numpy()[own], levels, settings)[4:] for c in x.contexts}

    rng = random.Random(3)
    own = [(i, "aqua equal quartz squad quarrel aquatic " * 3) for i in range(20)]
    others = [(i, " ".join("".join(rng.choices("bcdefghi", k=6)) for _ in range(4000))) for i in range(100, 200)]
    small = kept(spark.createDataFrame(own, "doc_id long, text string"))
    assert small and small <= kept(spark.createDataFrame(own + others, "doc_id long, text string"))


def test_looked_up_codes_score_like_carried_ones(spark):
    rng = random.Random(8)
    rows = [(i, " ".join(rng.choices(["one", "two", "three's", "\u00e9t\u00e9", f"w{i}"], k=60))) for i in range(80)] + [(None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    scores = [{r.doc_id: r.score for r in model.score_texts(docs, model.TreeSettings(carried_codes=n)).collect()} for n in (1 << 22, 100, 0)]
    for other in scores[1:]:
        assert other.keys() == scores[0].keys() and all(math.isclose(other[k], v, rel_tol=1e-9) for k, v in scores[0].items())
