"""Quality rules: repetition counts and divergence from language references.

Every document gets two histograms: the classes of its characters and the
occurrences of its language's common words, which are those that most
documents of the language hold. The same histograms, averaged over all
documents of a language, are that language's references. A document whose
Jensen-Shannon distance to its language's reference is large (tables of
symbols, shouted text, boilerplate joined by bars) is rejected; a document
too short for a stable histogram is not judged by it.

Everything is a Spark column expression, so the work stays in the JVM.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.arrays import let, total
from starloom.llm.stored import stored
from starloom.session import cut_lineage

SPACE = r"[\x20\x09-\x0D]"

#: Character classes, each the complement of what it counts.
CHARACTER_CLASSES = {
    "lower": r"[^a-z]+",
    "upper": r"[^A-Z]+",
    "digit": r"[^0-9]+",
    "stop": r"[^.,;:?'\"()-]+",
    "symbol": r"[a-zA-Z0-9.,;:?'\"()\x20\x09-\x0D\x80-\x{10FFFF}-]+",
    "beyond_ascii": r"[\x00-\x7F]+",
}

#: Reference tables up to this many languages are broadcast.
BROADCAST_LANGUAGES = 10_000


@dataclass(frozen=True)
class QualityRules:
    """Limits of the rules; the defaults suit web text."""

    min_words: int = 10
    max_repeat_percent: int = 20
    window: int = 5
    #: Shortest document, in words, that the histograms judge.
    judged_words: int = 50
    #: Wide enough that clean text with a wrong language label stays.
    max_character_distance: float = 0.33
    max_word_distance: float = 0.95
    #: Common words of a language: at most so many, each in at least this
    #: percentage of its judged documents.
    common_words: int = 10
    common_percent: int = 50
    #: Words judge a language only with so many judged documents, of which
    #: at least this percentage holds a common word.
    reference_documents: int = 30
    reference_percent: int = 80
    #: Share of common words, of any language, that shows running text.
    prose_percent: int = 5


#: Words between white space; NULL text has none.
WORDS = r"filter(split(coalesce(text, ''), '[\\x20\\x09-\\x0D]+'), w -> w <> '')"


def count_characters(others: str) -> Column:
    """Code points of ``text`` left when ``others`` is removed."""
    return F.length(F.regexp_replace(F.coalesce("text", F.lit("")), others, "")).cast("long")


def repeated_window_words(words: str, size: int) -> Column:
    """Words inside windows of ``size`` words that occur twice or more.

    Windows are compared by 64-bit hashes. Only texts with a repeated hash
    are sorted to find where the repeated windows start.
    """
    window = ", ".join(f"w[i + {k}]" for k in range(size))
    hashes = let(
        "w", words,
        f"if(size(w) < {size}, array(), transform(sequence(0, greatest(size(w) - {size}, 0)), i -> xxhash64({window})))",
    )
    in_order = "array_sort(transform(h, (x, i) -> struct(x as hash, i as at)))"
    repeated = "x.hash = get(s, i - 1).hash or x.hash = get(s, i + 1).hash"
    starts = let("s", in_order, f"array_sort(transform(filter(s, (x, i) -> coalesce({repeated}, false)), x -> x.at))")
    # A window adds its words up to the start of the next one.
    covered = let("p", starts, total(f"transform(p, (x, i) -> bigint(least({size}, coalesce(get(p, i + 1) - x, {size}))))"))
    return F.expr(let("h", hashes, f"if(size(array_distinct(h)) < size(h), {covered}, 0L)"))


def duplicate_lines() -> Column:
    """Lines with a word that equal an earlier line."""
    lines = r"filter(split(coalesce(text, ''), '\\n'), x -> x rlike '[^\\x20\\x09-\\x0D]')"
    return F.expr(let("x", lines, "bigint(size(x) - size(array_distinct(x)))"))


def _shares(counts: str) -> Column:
    return F.expr(let("c", counts, let("n", total("c", "double"), "transform(c, x -> if(n > 0, x / n, 0D))")))


def _by_language(rows: DataFrame) -> DataFrame:
    """One row per language, broadcast as long as there are not too many."""
    return F.broadcast(rows) if rows.count() <= BROADCAST_LANGUAGES else rows


def common_words(judged: DataFrame, rules: QualityRules) -> DataFrame:
    """``_lang, _common``: the words that most documents of a language hold,
    most frequent first. ``judged`` has ``_lang`` and the words ``_split``."""
    held = judged.select("_lang", F.explode(F.array_distinct("_split")).alias("word")).groupBy("_lang", "word").agg(F.count("*").alias("n"))
    sizes = judged.groupBy("_lang").agg(F.count("*").alias("documents")).where(F.col("documents") >= rules.reference_documents)
    sizes = _by_language(cut_lineage(sizes.withColumnRenamed("_lang", "_own")))
    frequent = held.join(sizes, F.col("_lang").eqNullSafe(F.col("_own"))).where(
        100 * F.col("n") >= rules.common_percent * F.col("documents")
    )
    ranked = F.sort_array(F.collect_list(F.struct((-F.col("n")).alias("n"), "word")))
    return frequent.groupBy("_lang").agg(F.slice(ranked, 1, rules.common_words)["word"].alias("_common"))


def _listed(words: list[str]) -> Column:
    """The words of ``_split`` that are in ``words``."""
    return F.filter("_split", lambda w: w.isin(words)) if words else F.array().cast("array<string>")


def _word_histogram() -> Column:
    """Shares of the language's common words among those of a text."""
    return _shares("transform(coalesce(_common, array()), c -> double(size(filter(_k, x -> x = c))))")


def _with_measures(docs: DataFrame, listed: list[str]) -> DataFrame:
    """Add the histogram ``_c`` of characters and the common words ``_k`` of
    any language."""
    classes = {f"_n_{name}": count_characters(others).cast("double") for name, others in CHARACTER_CLASSES.items()}
    return docs.withColumns(classes).withColumns({"_c": _shares(f"array({', '.join(classes)})"), "_k": _listed(listed)}).drop(*classes)


def jensen_shannon(p: str, q: str) -> str:
    """Jensen-Shannon distance (base 2, 0 to 1) of two histograms, as SQL."""
    term = "if(a > 0, a * log2(2 * a / (a + b)), 0D) + if(b > 0, b * log2(2 * b / (a + b)), 0D)"
    return f"sqrt(greatest({total(f'zip_with({p}, {q}, (a, b) -> 0.5D * ({term}))', 'double')}, 0D))"


def _mean_histogram(column: str, size: int) -> Column:
    return F.array(*[F.avg(F.get(F.col(column), F.lit(i))) for i in range(size)])


#: What ``measure_quality`` adds for users, and for ``judge_measured`` alone.
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
_HISTOGRAMS = ["_c", "_w", "_n_common", "_n_listed"]
VERDICTS = ["base_failed", "character_distance", "word_distance", "kept"]


def measure_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """``docs`` plus the counts in ``MEASURES`` and its histograms.

    The texts are no longer needed then. Callers store the result, so that
    each text is measured once for the references and the verdicts.
    """
    split = docs.drop(*MEASURES, *VERDICTS).withColumn("_split", F.expr(WORDS))
    judged = split.select(F.col("lang").alias("_lang"), "_split").where(F.size("_split") >= rules.judged_words)
    common = cut_lineage(common_words(judged, rules))
    listed = sorted(row[0] for row in common.select(F.explode("_common")).distinct().collect())
    measured = _with_measures(split, listed).withColumns(
        {
            "n_words": F.size("_split").cast("long"),
            "word_chars": count_characters(SPACE + "+"),
            "n_symbols": count_characters(r"[^#*$%&|<>]+"),
            "n_dup_lines": duplicate_lines(),
            "n_repeat_words": repeated_window_words("_split", rules.window),
        }
    ).drop("_split")
    own = measured.join(_by_language(common), F.col("lang").eqNullSafe(F.col("_lang")), "left")
    return own.withColumns(
        {"_w": _word_histogram(), "_n_common": F.size(F.coalesce("_common", F.array())), "_n_listed": F.size("_k").cast("long")}
    ).drop("_k", "_lang", "_common")


def language_references(measured: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Mean histograms of all documents of each language that are long enough
    to be judged: ``_lang, _characters, _words``. ``_words`` is NULL where too
    few documents, or too few with a common word, stand behind it."""
    judged = measured.where(F.col("n_words") >= rules.judged_words)
    means = F.array(*[F.avg(F.coalesce(F.get("_w", F.lit(i)), F.lit(0.0))) for i in range(rules.common_words)])
    holds = F.avg(F.expr(f"if({total('_w', 'double')} > 0, 100, 0)"))
    references = judged.groupBy(F.col("lang").alias("_lang")).agg(
        _mean_histogram("_c", len(CHARACTER_CLASSES)).alias("_characters"),
        means.alias("_means"), holds.alias("_holds"), F.max("_n_common").alias("_size"),
    )
    sound = (F.col("_size") > 0) & (F.col("_holds") >= rules.reference_percent)
    return references.select("_lang", "_characters", F.when(sound, F.slice("_means", F.lit(1), F.col("_size"))).alias("_words"))


def judge_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """``docs`` (with ``text`` and ``lang``) plus its measures and verdict.

    Adds ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, character_distance, word_distance, kept``; input columns of
    those names are replaced. Rows are judged one by one, so repeated rows
    give repeated verdicts. NULL and empty texts have no words and fail. A
    NULL language is a language of its own. Distances are NULL for documents
    with fewer than ``judged_words`` words, which only the base rules judge;
    the word distance also for languages without a sound reference. Text with
    many common words of another language has a wrong label, and stays.
    """
    return judge_measured(stored(measure_quality(docs, rules), "quality-measures"), rules)


def judge_measured(measured: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """The verdicts on stored rows of ``measure_quality``."""
    references = _by_language(cut_lineage(language_references(measured, rules)))
    # No common word at all is as far as can be from a language that has them.
    word_distance = f"if(_words is null, null, if({total('_w', 'double')} = 0, 1D, {jensen_shannon('_w', '_words')}))"
    prose = 100 * F.col("_n_listed") >= rules.prose_percent * F.col("n_words")
    judged = F.col("n_words") >= rules.judged_words
    return (
        measured.join(references, F.col("lang").eqNullSafe(F.col("_lang")), "left")
        .withColumns(
            {
                "base_failed": (F.col("n_words") < rules.min_words)
                | (100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col("n_words")),
                "character_distance": F.when(judged, F.expr(jensen_shannon("_c", "_characters"))),
                "word_distance": F.when(judged, F.expr(word_distance)),
            }
        )
        .withColumn(
            "kept",
            ~F.col("base_failed")
            & F.coalesce(F.col("character_distance") <= rules.max_character_distance, F.lit(True))
            & (prose | F.coalesce(F.col("word_distance") <= rules.max_word_distance, F.lit(True))),
        )
        .drop(*_HISTOGRAMS, "_lang", "_characters", "_words")
    )
