"""Secret spans against a scan with Python's regular expressions."""

import hashlib
import random
import re

from starloom.llm import secrets
from starloom.llm.queries import document_secrets

# All credentials here are invented for the tests.
SETTING = r"""["']?\x20*[:=]\x20*["']?"""
ASSIGN = re.compile(r"(?ai:(password|passwd|secret|token|api_?key))" + SETTING + r"([A-Za-z0-9+/_.=-]+)")


def plain_spans(text):
    text = text or ""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(found)


def odd_texts():
    rng = random.Random(5)
    bits = ["password", "TOKEN", "api_key", "Secret", "=", ":", " ", '"', "abc12", "abcdef12", "AKIA", "A" * 16,
            "0123456789abcdef" * 2, "é", "😀", "\n", "token=secret =abcdefg"]
    texts = ["".join(rng.choices(bits, k=rng.randint(1, 30))) for _ in range(300)]
    return [None, "", "token=" + "x" * 50_000, "é password: 'hunter22' " * 1300, *texts]


def test_base_spans_match_a_plain_scan(spark):
    rows = [(i, t, i) for i, t in enumerate(odd_texts())]
    got = secrets.scan_secrets(spark.createDataFrame(rows, "doc_id long, text string, linked long")).collect()
    assert {r.doc_id: [tuple(s) for s in r.base] for r in got} == {i: plain_spans(t) for i, t, _ in rows}


def test_weak_parts_need_a_complement_in_scope(spark):
    opaque = "Qw3+" * 10
    rows = [
        (1, f"login: maria {opaque}"),
        (2, f"login: maria {'. ' * 400} {opaque}"),
        (3, "login: maria, host: db.example.org"),
        (4, "host: db.example.org password: hunter22"),
        (None, None),
        (1, f"login: maria {opaque}"),
    ]
    got = secrets.scan_secrets(spark.createDataFrame(rows, "doc_id long, text string"))
    found = sorted((r.doc_id or 0, [secrets.PATTERNS[s.rank].kind for s in r.spans]) for r in got.collect())
    assert found == [(0, []), (1, ["account", "opaque"]), (1, ["account", "opaque"]), (2, []), (3, []), (4, ["endpoint", "assign"])]


def test_parts_next_to_long_ones_are_linked(spark):
    long = "x" * 700
    texts = [
        f"token={long}\nhost: db.example.org",
        f"host: {long}\npassword: hunter22",
        f"token={long}{'. ' * 151}host: db.example.org",
        f"login: {long}\n{'Qw3+' * 10}",
    ]
    texts += [" " * k + t for t in texts for k in (100, 200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [secrets.PATTERNS[s.rank].kind for s in r.spans] for r in secrets.scan_secrets(docs).collect()}
    want = [["assign", "endpoint"], ["endpoint", "assign"], ["assign"], ["account", "opaque"]]
    assert found == dict(enumerate(want + [w for w in want for _ in range(2)]))


def test_redaction_masks_findings_only(spark):
    rows = [(1, "é token=abcdef123 end", 21), (2, "clean", 5), (3, None, None)]
    out = secrets.redact_secrets(spark.createDataFrame(rows, "doc_id long, text string, n_chars long")).collect()
    assert sorted(map(tuple, out)) == [(1, "é [secret] end", 14), (2, "clean", 5), (3, None, None)]


def test_every_document_has_a_row(spark, odd_root):
    rows = document_secrets(spark, odd_root).collect()
    texts = spark.read.parquet(f"{odd_root}/documents.parquet").select("doc_id", "text").collect()
    assert len(rows) == len(texts)
    names = ("assign", "access", "hex")
    want = {hashlib.sha256(",".join(f"{names[k]}:{s}:{e}" for s, k, e in plain_spans(t.text)).encode()).hexdigest() for t in texts}
    assert {r.base_sha256 for r in rows} == want


def test_empty_table(spark):
    assert secrets.scan_secrets(spark.createDataFrame([], "doc_id long, text string")).count() == 0
