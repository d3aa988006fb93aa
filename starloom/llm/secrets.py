"""Secret scan with linking of credentials that come in several parts.

Assignments of passwords and tokens, access key ids and long hexadecimal
runs are reported wherever they stand. Weaker signs (an account name, an
opaque 40-character string, a host setting) are reported only when a part
that complements them stands in the same scope: an interval join over parts
of one document finds those.

Everything is a Spark column expression or join, so the work stays in the
JVM. Positions are code points, ends exclusive.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.arrays import let, running_sum
from starloom.session import cut_lineage

_SETTING = r"""["']?\x20*[:=]\x20*["']?"""


@dataclass(frozen=True)
class Pattern:
    """A kind of credential part. Matches whose ``group`` is shorter than
    ``least`` are dropped. ``role`` says which part of a credential it is."""

    kind: str
    regex: str
    group: int
    least: int
    role: str
    weak: bool = False


PATTERNS = (
    Pattern("assign", "(?i)(password|passwd|secret|token|api_?key)" + _SETTING + "([A-Za-z0-9+/_.=-]+)", 2, 6, "secret"),
    Pattern("access", "AKIA[A-Z0-9]+", 0, 20, "identifier"),
    Pattern("hex", "[0-9a-f]{24,}", 0, 24, "secret"),
    Pattern("account", "(?i)(user_?name|login|client_?id|account_?id)" + _SETTING + "([A-Za-z0-9@_.-]+)", 2, 3, "identifier", True),
    Pattern("opaque", "(?<![A-Za-z0-9+/=])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])", 0, 40, "secret", True),
    Pattern("endpoint", "(?i)(endpoint|host|server)" + _SETTING + "([A-Za-z0-9:/_.-]+)", 2, 4, "endpoint", True),
)

SPAN = "array<struct<start:bigint,rank:int,end:bigint>>"


def find_spans(rank: int, pattern: Pattern) -> Column:
    """Leftmost non-overlapping matches in ``_text``, as ``SPAN``.

    Matches alternate with the pieces that a split at the same pattern
    leaves, so running sums of their lengths give the positions.
    """
    regex = "r'" + pattern.regex.replace("'", r"\x27") + "'"
    lengths = "zip_with(m.pieces, m.found, (a, b) -> bigint(length(a) + coalesce(length(b), 0)))"
    span = f"struct(e - length(x.found) as start, {rank} as rank, e as end, length(x.tested) as size)"
    spans = f"zip_with(arrays_zip(m.found, m.tested), slice({running_sum(lengths)}, 1, size(m.found)), (x, e) -> {span})"
    long_enough = f"transform(filter({spans}, s -> s.size >= {pattern.least}), s -> struct(s.start, s.rank, s.end))"
    matches = (
        f"struct(regexp_extract_all(_text, {regex}, 0) as found, "
        f"regexp_extract_all(_text, {regex}, {pattern.group}) as tested, split(_text, {regex}) as pieces)"
    )
    return F.expr(f"if(_text rlike {regex}, cast({let('m', matches, long_enough)} as {SPAN}), cast(array() as {SPAN}))")


def _role(rank: Column, weak_only: bool = False) -> Column:
    chosen = F.lit(None).cast("string")
    for i, p in enumerate(PATTERNS):
        if p.weak or not weak_only:
            chosen = F.when(rank == i, p.role).otherwise(chosen)
    return chosen


def _complementary_parts(parts: DataFrame, scope: int) -> DataFrame:
    """Weak spans with a part of another role at most ``scope`` code points
    away: ``_doc, _hash, linked``.

    Documents are divided into cells as wide as the scope, and a part lies in
    every cell from its start to its end. For each cell and role only the
    first start and last end are kept, which is all that a neighbouring cell
    needs, so a weak span meets a few rows for each of its own cells however
    many parts its document has.
    """

    def cell(position: str) -> Column:
        return F.floor(F.col(position) / scope)

    rows = (
        parts.where(F.exists("spans", lambda s: s["rank"].isin([i for i, p in enumerate(PATTERNS) if p.weak])))
        .select("_doc", "_hash", F.explode("spans").alias("span"))
        .withColumn("role", _role(F.col("span.rank")))
    )
    extents = (
        rows.withColumn("cell", F.explode(F.sequence(cell("span.start"), cell("span.end"))))
        .groupBy("_doc", "_hash", "cell", "role")
        .agg(F.min("span.start").alias("first"), F.max("span.end").alias("last"))
    )
    weak = (
        rows.where(_role(F.col("span.rank"), weak_only=True).isNotNull())
        .withColumn("near", F.explode(F.sequence(cell("span.start") - 1, cell("span.end") + 1)))
        .select("_doc", "_hash", "span", F.col("role").alias("own"), F.col("near").alias("cell"))
    )
    complements = ((F.col("own") == "secret") | (F.col("role") == "secret")) & (F.col("own") != F.col("role"))
    close = (F.col("span.start") - F.col("last") <= scope) & (F.col("first") - F.col("span.end") <= scope)
    return (
        weak.join(extents, ["_doc", "_hash", "cell"])
        .where(complements & close)
        .groupBy("_doc", "_hash")
        .agg(F.collect_set("span").alias("linked"))
    )


def scan_secrets(docs: DataFrame, scope: int = 300) -> DataFrame:
    """Credential spans of each row's whole ``text``.

    Returns ``doc_id``, ``text_hash`` (64-bit, tells rows of one id apart),
    ``base`` and ``spans``: arrays of (start, rank, end), sorted, where rank
    is the position in ``PATTERNS``. ``base`` has the strong kinds only.
    NULL text counts as empty and has no spans; repeated rows each get a row.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("_text"))
    found = F.sort_array(F.concat(*[find_spans(i, p) for i, p in enumerate(PATTERNS)]))
    key = F.coalesce(F.col("doc_id").cast("string"), F.lit(""))
    parts = cut_lineage(texts.select("doc_id", key.alias("_doc"), F.xxhash64("_text").alias("_hash"), found.alias("spans")))
    strong = [i for i, p in enumerate(PATTERNS) if not p.weak]
    base = F.filter("spans", lambda s: s["rank"].isin(strong))
    return (
        parts.join(_complementary_parts(parts, scope), ["_doc", "_hash"], "left")
        .select("doc_id", F.col("_hash").alias("text_hash"), base.alias("base"), "linked")
        .withColumn("spans", F.sort_array(F.concat("base", F.coalesce("linked", F.array().cast(SPAN)))))
        .drop("linked")
    )


def describe_spans(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    kinds = F.array(*[F.lit(p.kind) for p in PATTERNS])
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["rank"]), s["start"], s["end"])), ","
    )


def mask_spans(text: Column, spans: Column, mask: str) -> Column:
    """``text`` with every stretch covered by sorted ``spans`` replaced."""
    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<string>").alias("kept"))

    def take(done: Column, span: Column) -> Column:
        piece = text.substr((done["at"] + 1).cast("int"), (span["start"] - done["at"]).cast("int"))
        return F.when(
            span["start"] >= done["at"],
            F.struct(span["end"].alias("at"), F.concat(done["kept"], F.array(piece)).alias("kept")),
        ).otherwise(F.struct(F.greatest(done["at"], span["end"]).alias("at"), done["kept"].alias("kept")))

    def joined(done: Column) -> Column:
        rest = text.substr((done["at"] + 1).cast("int"), F.length(text))
        return F.array_join(F.concat(done["kept"], F.array(rest)), mask)

    return F.aggregate(spans, start, take, joined)


def redact_secrets(docs: DataFrame, scope: int = 300, mask: str = "[secret]") -> DataFrame:
    """``docs`` with the found spans masked and ``n_chars``, if there, updated.

    Rows without findings keep their text unchanged, NULL included.
    """
    found = (
        scan_secrets(docs, scope)
        .where(F.size("spans") > 0)
        .groupBy(F.col("doc_id").alias("_doc"), F.col("text_hash").alias("_hash"))
        .agg(F.first("spans").alias("_spans"))
    )
    on = F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.xxhash64(F.coalesce("text", F.lit(""))) == F.col("_hash"))
    masked = F.when(F.col("_spans").isNotNull(), mask_spans(F.col("text"), F.col("_spans"), mask)).otherwise(F.col("text"))
    out = docs.join(found, on, "left").withColumn("text", masked)
    if "n_chars" in docs.columns:
        changed = F.length("text").cast(docs.schema["n_chars"].dataType)
        out = out.withColumn("n_chars", F.when(F.col("_spans").isNotNull(), changed).otherwise(F.col("n_chars")))
    return out.select(docs.columns)
