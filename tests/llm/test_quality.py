"""Quality measures against a plain count, and verdicts on made-up texts."""

import re
from collections import Counter

from starloom.llm import quality
from starloom.llm.queries import document_quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_measures(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    times = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(5)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    symbols = sum(c in "#*$%&|<>" for c in text)
    failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated), failed


def test_measures_match_a_plain_count(spark, odd_root):
    texts = spark.read.parquet(f"{odd_root}/documents.parquet").select("doc_id", "text").collect()
    want = sorted(((t.doc_id or -1), *plain_measures(t.text)) for t in texts)
    got = document_quality(spark, odd_root).collect()
    assert sorted(((r[0] or -1), *r[1:7]) for r in got) == want
    assert not any(r.kept and r.base_failed for r in got)


def test_odd_texts(spark):
    texts = [None, "", "a", "a b c d e a b c d e", "x\n\n x\nx\n x", "a b c d e f " * 3000, "é😀 " * 12]
    df = spark.createDataFrame([(i, t, None, 1) for i, t in enumerate(texts)], "doc_id long, text string, lang string, kept int")
    got = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) for r in quality.judge_quality(df).collect()}
    assert got == {i: plain_measures(t) for i, t in enumerate(texts)}
    assert quality.judge_quality(df.limit(0)).count() == 0


def test_divergent_text_is_rejected(spark):
    clean = [(i, " ".join(f"the w{i}x{k} of" for k in range(30)), "en") for i in range(40)]
    noise = [(99, " ".join(f"w{k}$$$ ###{k}***" for k in range(80)), "en")]
    got = quality.judge_quality(spark.createDataFrame(clean + noise, "doc_id long, text string, lang string"))
    assert [r.doc_id for r in got.where("not kept").collect()] == [99]


def test_clean_text_of_any_language_stays(spark):
    def page(i, common):
        return " ".join(f"{common[k % len(common)]} \u0441\u043b\u043e\u0432\u043e{i}x{k}" for k in range(40))

    russian = [(i, page(i, ["\u0438", "\u0432", "\u043d\u0430", "\u043d\u0435"]), "ru") for i in range(60)]
    quoting = [(100, page(100, ["\u0438", "\u0432", "the"]), "ru")]
    # Without spaces between words, no word is common.
    unspaced = [(200 + i, " ".join(f"\u6587{i}x{k}" for k in range(60)) + (" the" if i % 10 == 0 else ""), "zh") for i in range(60)]
    listing = [(300, " ".join(f"\u0441\u043b\u043e\u0432\u043e{k}" for k in range(80)), "ru")]
    docs = spark.createDataFrame(russian + quoting + unspaced + listing, "doc_id long, text string, lang string")
    assert [r.doc_id for r in quality.judge_quality(docs).where("not kept").collect()] == [300]
