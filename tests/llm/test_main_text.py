"""Page text: parsing, held-out accuracy of the labeller, whole pages."""

import re

import numpy as np

from starloom.llm import main_text

# Pages and their words are made up for the tests.
PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body><nav><ul><li><a href="/a">Home</a></li></ul></nav>
<script>var t="</p>";</script><!-- <p>gone</p> --><div class="ad">Buy now</div>
<article><h1>Big &amp; bold</h1><p><b>First
 line.<br><p>Second &lt;b&gt; line&nbsp;here.</p><aside class="sidebar"><p>Also read this</p></aside><p>Third.</article>
<section id="comments"><p>Nice post</p></section><div class="cookie-notice">We use cookies</div><form><p>Your mail</p></form><footer>&copy; us</footer>"""


def model():
    return main_text.train_labeller([" ".join(f"w{k * 7 % n}" for k in range(n)) for n in range(2, 60)])


def test_labeller_on_held_out_pages():
    rng = np.random.default_rng(99)
    pages = [main_text.training_page(["some other words here", "a b", "x " * 50], rng) for _ in range(200)]
    found = model().label([x for x, _ in pages])
    assert np.mean(np.concatenate(found) == np.concatenate([y for _, y in pages])) > 0.995


def test_gradients_match_differences():
    rng = np.random.default_rng(5)
    labeller = main_text.Labeller.fresh(3)
    labeller.weights = {k: w.astype(float) for k, w in labeller.weights.items()}
    x, live = main_text._padded([rng.normal(size=(n, main_text.WIDTH)) for n in (3, 5)])
    labels = (rng.random(live.shape) < 0.5) * live

    def loss():
        p = labeller.logits(x.astype(float), live)
        return float(((np.logaddexp(0, p) - labels * p) * live).sum() / live.sum())

    grads = labeller.gradients(x, live, labels)
    for name, weight in labeller.weights.items():
        at = tuple(rng.integers(n) for n in weight.shape)
        weight[at] += 1e-2
        above = loss()
        weight[at] -= 2e-2
        below = loss()
        weight[at] += 1e-2
        assert abs((above - below) / 2e-2 - grads[name][at]) < 2e-4, name


def test_pages(spark):
    rows = [(1, "u", PAGE, 0), (1, "u", PAGE, 0), (2, None, None, 0), (3, "v", "", 0), (4, "w", "<article><p>" + "word " * 90_000, 0)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text int")
    got = sorted((r.page_id, r.text) for r in main_text.extract_main_text(pages).collect())
    article = "Big & bold\nFirst line.\nSecond <b> line here.\nThird."
    assert got == [(1, article), (1, article), (2, ""), (3, ""), (4, ("word " * 90_000).strip())]
    assert main_text.extract_main_text(pages.limit(0)).count() == 0


def test_suggestions_and_formulas(spark):
    page = """<body><div class="search"><input list="s"><datalist id="s"><option value="a">Apples<option>Pears</datalist></div>
<article><h1>Squares</h1><p>We know that <math><mi>x</mi><mo>=</mo><msup><mi>y</mi><mn>2</mn></msup></math> holds here.</p><p>It ends.</p></article></body>"""
    pages = spark.createDataFrame([(1, "u", page)], "page_id long, url string, html string")
    assert [r.text for r in main_text.extract_main_text(pages).collect()] == ["Squares\nWe know that x=y2 holds here.\nIt ends."]


def test_articles_of_the_tables_pages(spark, sf_small):
    pages = spark.read.parquet(f"{sf_small}/pages.parquet")
    inside = {r.page_id: re.search(r"<article>(.*?)</article>", r.html, re.S)[1] for r in pages.collect()}
    want = {k: "\n".join(t for _, t in main_text.blocks(v)) for k, v in inside.items()}
    assert {r.page_id: r.text for r in main_text.extract_main_text(pages).collect()} == want
