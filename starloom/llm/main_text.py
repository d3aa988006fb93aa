"""Main text of web pages by a recurrent block labeller.

A page is a sequence of blocks: runs of text between block-level tags. Each
block becomes a vector of its hashed tag path (tags, classes and ids) and its
hashed words. A bidirectional LSTM reads the vectors of the whole page and
says for every block whether it belongs to the article.

The labeller is trained before use. Its examples are blocks of a bounded
sample of pages, set anew into containers whose names tell what they hold, so
it also learns kinds of page furniture that the sample lacks.
"""

from __future__ import annotations

import html
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr img "
    "math semantics mrow mi mn mo ms mtext mspace mfrac msqrt mroot msub msup msubsup munder mover munderover mmultiscripts mprescripts "
    "mstyle merror mpadded mphantom mfenced menclose maction mtable mtr mlabeledtr mtd".split()
)
#: Inline elements that part the words around them.
SPACED = frozenset("br mtr mtd".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is never text of the page.
SILENT = frozenset("script style noscript template svg iframe object head title textarea select button canvas video audio annotation annotation-xml".split())
#: A new one of these ends an open one of the same name.
SIBLINGS = frozenset("p li dt dd tr td th".split())
#: Suggestions of form fields; their text is form content.
SUGGESTIONS = frozenset("datalist option optgroup".split())

#: Containers of page furniture and of articles, as tags and class words.
FURNITURE = (
    "nav|header|footer|aside|form|div ad|div ads|div advert|div advertisement|div banner|div promo|div sponsored|div sidebar|div menu|"
    "ul menu|div navbar|div navigation|div breadcrumb|div breadcrumbs|div header|div footer|div cookie|div cookies|div consent|div notice|"
    "p notice|div popup|div modal|div newsletter|div subscribe|div signup|div login|div search|div share|div social|div related|"
    "div recommended|div comments|section comments|div comment|ol comments|div reply|div copyright|div legal|div widget|div toolbar|"
    "div pagination|div tags|section related|aside sidebar|div alert|div disclaimer|section ad|ul nav|div topbar"
).split("|")
ARTICLE = "article|main|main article|div content|div article|div post|section|article section|div entry|div story|body|div|div text|article div|blockquote|div body".split("|")

_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>", re.S)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
_HIDDEN = re.compile(r"\shidden\b|display\s*:\s*none", re.I)

PATH_SIZE, WORD_SIZE, HIDDEN_SIZE = 64, 8, 16
WIDTH = PATH_SIZE + WORD_SIZE


@lru_cache(maxsize=4096)
def _names(tag: str, attributes: str) -> tuple[str, ...]:
    """An element's tag and the words of its class, id and role."""
    if tag in SUGGESTIONS:
        return ("form",)
    if _HIDDEN.search(attributes):
        return (tag, "#hidden")
    words = " ".join(a or b or c for a, b, c in _NAMES.findall(attributes)).lower()
    return (tag, *("." + w for w in re.split(r"[^a-z]+", words) if w))


def blocks(page: str) -> Iterator[tuple[tuple[str, ...], str]]:
    """``path, text`` of every block of a page, in order. Character
    references are decoded and white space runs are one space."""
    stack: list[tuple[str, tuple[str, ...]]] = []
    parts: list[str] = []
    path: tuple[str, ...] = ()
    at, length = 0, len(page)

    def close() -> Iterator[tuple[tuple[str, ...], str]]:
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        if text:
            yield path, text

    while at < length:
        tag = _TOKEN.search(page, at)
        parts.append(page[at : tag.start() if tag else length])
        if not tag:
            break
        at = tag.end()
        name = (tag[2] or "").lower()
        if not name:
            continue
        if name in SILENT and not tag[1]:
            if name != "head" and not tag[3].endswith("/"):
                end = re.compile(rf"</{re.escape(name)}\s*>", re.I).search(page, at)
                at = end.end() if end else length
            continue
        if name in INLINE:
            if name in SPACED:
                parts.append(" ")
            continue
        yield from close()
        if tag[1]:
            depth = max((k for k, (open_, _) in enumerate(stack) if open_ == name), default=None)
            if depth is not None:
                del stack[depth:]
        elif name not in VOID and not tag[3].endswith("/"):
            # An option holds text only, so any new block ends it.
            if stack and (stack[-1][0] == "option" or name in SIBLINGS and stack[-1][0] == name):
                stack.pop()
            stack.append((name, _names(name, tag[3])))
        path = tuple(word for _, names in stack for word in names)
    yield from close()


@lru_cache(maxsize=16384)
def _path_vector(path: tuple[str, ...]) -> np.ndarray:
    vector = np.zeros(PATH_SIZE, np.float32)
    for word in set(path) - {"html", "body"}:
        code = zlib.crc32(word.encode())
        for shift in (0, 7, 14):  # three signed places tell words apart
            vector[(code >> shift) % PATH_SIZE] += 1 if code >> (21 + shift // 7) & 1 else -1
    return vector


def vector(path: tuple[str, ...], text: str) -> np.ndarray:
    words = np.fromiter((zlib.crc32(w.encode()) for w in text.split(" ")), np.int64)
    counts = np.bincount(words % (WORD_SIZE - 1), minlength=WORD_SIZE - 1) / len(words)
    return np.concatenate([_path_vector(path), counts, [np.log1p(len(words)) / 5]]).astype(np.float32)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class Labeller:
    """A bidirectional LSTM with one output per block."""

    weights: dict[str, np.ndarray] = field(default_factory=dict)

    @classmethod
    def fresh(cls, seed: int = 1) -> Labeller:
        rng, h = np.random.default_rng(seed), HIDDEN_SIZE
        weights = {}
        for side in "fb":
            weights["x" + side] = rng.normal(0, 0.15, (WIDTH, 4 * h))
            weights["h" + side] = rng.normal(0, 0.15, (h, 4 * h))
            weights["c" + side] = np.repeat([0.0, 1.0, 0.0, 0.0], h)
        weights["out"] = rng.normal(0, 0.15, (2 * h + WIDTH, 1))
        weights["bias"] = np.zeros(1)
        return cls({k: w.astype(np.float32) for k, w in weights.items()})

    def _run(self, x: np.ndarray, live: np.ndarray, side: str) -> tuple[np.ndarray, list[tuple]]:
        """States of one direction over ``x`` (pages, blocks, WIDTH)."""
        w, h = self.weights, HIDDEN_SIZE
        inputs = x @ w["x" + side] + w["c" + side]
        state = cell = np.zeros((len(x), h), np.float32)
        states, memory = np.zeros((*x.shape[:2], h), np.float32), []
        steps = range(x.shape[1]) if side == "f" else range(x.shape[1] - 1, -1, -1)
        for t in steps:
            gates = inputs[:, t] + state @ w["h" + side]
            i, f, o = (_sigmoid(gates[:, k * h : (k + 1) * h]) for k in range(3))
            g = np.tanh(gates[:, 3 * h :])
            new = (f * cell + i * g) * live[:, t, None]
            memory.append((t, i, f, o, g, cell, new, state))
            cell = new
            state = states[:, t] = o * np.tanh(cell) * live[:, t, None]
        return states, memory

    def logits(self, x: np.ndarray, live: np.ndarray) -> np.ndarray:
        both = np.concatenate([self._run(x, live, side)[0] for side in "fb"] + [x], axis=2)
        return (both @ self.weights["out"])[..., 0] + self.weights["bias"]

    def gradients(self, x: np.ndarray, live: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean cross-entropy, back through time."""
        w, h = self.weights, HIDDEN_SIZE
        runs = {side: self._run(x, live, side) for side in "fb"}
        both = np.concatenate([runs["f"][0], runs["b"][0], x], axis=2)
        error = (_sigmoid((both @ w["out"])[..., 0] + w["bias"]) - labels) * live / live.sum()
        grads = {"out": np.einsum("pbk,pb->k", both, error)[:, None], "bias": error.sum(keepdims=True).reshape(1)}
        for k, side in enumerate("fb"):
            above = error[..., None] * w["out"][k * h : (k + 1) * h, 0]
            d_inputs = np.zeros((*x.shape[:2], 4 * h), np.float32)
            d_hidden = np.zeros_like(w["h" + side])
            d_state = d_cell = np.zeros((len(x), h), np.float32)
            for t, i, f, o, g, before, cell, state in reversed(runs[side][1]):
                d_state = (d_state + above[:, t]) * live[:, t, None]
                squashed = np.tanh(cell)
                d_cell = (d_cell + d_state * o * (1 - squashed**2)) * live[:, t, None]
                gates = [d_cell * g * i * (1 - i), d_cell * before * f * (1 - f), d_state * squashed * o * (1 - o), d_cell * i * (1 - g**2)]
                d_inputs[:, t] = np.concatenate(gates, axis=1)
                d_hidden += state.T @ d_inputs[:, t]
                d_state, d_cell = d_inputs[:, t] @ w["h" + side].T, d_cell * f
            grads["x" + side] = np.einsum("pbi,pbj->ij", x, d_inputs, optimize=True)
            grads["h" + side], grads["c" + side] = d_hidden, d_inputs.sum(axis=(0, 1))
        return grads

    def label(self, pages: list[np.ndarray]) -> list[np.ndarray]:
        """Which blocks of each page are article text."""
        found: list[np.ndarray] = [np.zeros(0, bool)] * len(pages)
        order = sorted((k for k in range(len(pages)) if len(pages[k])), key=lambda k: len(pages[k]))
        while order:
            count = max(1, min(len(order), 64, 60_000 // len(pages[order[-1]])))
            chosen, order = order[-count:], order[:-count]
            x, live = _padded([pages[k] for k in chosen])
            for k, row in zip(chosen, self.logits(x, live)):
                found[k] = row[: len(pages[k])] > 0
        return found


def _padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    longest = max(map(len, pages))
    x, live = np.zeros((len(pages), longest, WIDTH), np.float32), np.zeros((len(pages), longest), np.float32)
    for k, page in enumerate(pages):
        x[k, : len(page)], live[k, : len(page)] = page, 1
    return x, live


def _path(container: str, inner: str) -> tuple[str, ...]:
    tags = container.split()
    known = {"article", "main", "section", "div", "body", "nav", "header", "footer", "aside", "form", "ul", "ol", "p", "blockquote"}
    return ("html", "body", *(t if k == 0 or t in known and container in ARTICLE and t != "body" else "." + t for k, t in enumerate(tags)), *inner.split())


def training_page(texts: list[str], rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """A page of the given block texts in named containers, with labels."""
    rows, labels = [], []

    def add(container: str, count: int, inners: str, label: int, text: str | None = None) -> None:
        for _ in range(count):
            words = texts[rng.integers(len(texts))] if text is None else text
            if not label and rng.random() < 0.6:
                words = " ".join(words.split(" ")[: rng.integers(1, 9)])
            rows.append(vector(_path(container, rng.choice(inners.split("|"))), words))
            labels.append(label)

    pick = lambda names: str(rng.choice(names))
    for _ in range(rng.integers(0, 5)):
        add(pick(FURNITURE), int(rng.integers(1, 7)), "|p|ul li|div", 0)
    article = pick(ARTICLE)
    parts = int(rng.integers(1, 4))
    for part in range(parts):
        if part == 0:
            add(article, 1, "h1|h2|", 1)
        add(article, int(rng.integers(1, 14)), "p|p|p|p p|p p p|ul li|h2|blockquote p||div", 1)
        if part < parts - 1:  # furniture inside the article
            inside = pick(FURNITURE)
            rows.append(vector(_path(article, "") + _path(inside, "p")[2:], texts[rng.integers(len(texts))]))
            labels.append(0)
    for _ in range(rng.integers(0, 5)):
        add(pick(FURNITURE), int(rng.integers(1, 5)), "|p|ul li|div", 0)
    return np.array(rows), np.array(labels, np.float32)


def train_labeller(texts: list[str], steps: int = 260, seed: int = 1) -> Labeller:
    """Fit the labeller on pages made of ``texts`` (Adam, 32 pages a step)."""
    rng, model = np.random.default_rng(seed), Labeller.fresh(seed)
    texts = texts or ["no text"]
    mean = {k: np.zeros_like(w) for k, w in model.weights.items()}
    square = {k: np.zeros_like(w) for k, w in model.weights.items()}
    pages = [training_page(texts, rng) for _ in range(1200)]
    for step in range(1, steps + 1):
        chosen = [pages[k] for k in rng.integers(0, len(pages), 32)]
        x, live = _padded([p for p, _ in chosen])
        labels = np.zeros_like(live)
        for row, (_, own) in zip(labels, chosen):
            row[: len(own)] = own
        for k, grad in model.gradients(x, live, labels).items():
            mean[k] = 0.9 * mean[k] + 0.1 * grad
            square[k] = 0.99 * square[k] + 0.01 * grad**2
            change = (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-7)
            model.weights[k] = (model.weights[k] - 0.015 * change).astype(np.float32)
    return model


def extract_main_text(pages: DataFrame, sample: int = 200) -> DataFrame:
    """``page_id, url, text`` of every page.

    Blocks that the labeller takes for article text are joined by line
    breaks. ``sample`` pages, those with the smallest hashes, lend their words
    to the training examples; all pages are labelled. NULL and empty pages
    have empty text; repeated rows are kept.
    """
    hashed = pages.select("html", F.xxhash64("html").alias("_order")).where("html is not null")
    orders = [row[0] for row in hashed.select("_order").distinct().orderBy("_order").limit(sample).collect()]
    near = hashed.where(F.col("_order") <= (orders[-1] if orders else 0))
    chosen = near.groupBy("_order").agg(F.first("html").alias("html")).collect()
    texts = [" ".join(text.split(" ")[:80]) for row in chosen for _, text in list(blocks(row["html"]))[:40]]
    model = pages.sparkSession.sparkContext.broadcast(train_labeller(sorted(texts)))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 128):
                part = batch.slice(at, 128)
                found = [list(blocks(page or "")) for page in part.column(2).to_pylist()]
                labels = model.value.label([np.array([vector(*b) for b in page]) for page in found])
                text = ["\n".join(t for (_, t), keep in zip(page, kept) if keep) for page, kept in zip(found, labels)]
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(text, pa.string())], ["page_id", "url", "text"])

    rows = pages.select("page_id", "url", "html")
    return rows.mapInArrow(extract, rows.drop("html").withColumn("text", F.lit("")).schema)
