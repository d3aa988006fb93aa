"""Text-corpus counts: word frequencies and proper-noun frequencies.

Whole texts are split with built-in array functions inside the JVM; the
counts are a map-side-combined aggregation, so frequent words are summed
before they are shuffled.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from starloom.catalog import read_table
from starloom.functions.text import ASCII_SPACE_CLASS

# A capitalised word of two or more characters: an upper-case letter, then
# letters, marks, digits, apostrophes or hyphens (so the pronoun "I" is not
# taken for a name).
CAPITALISED = r"^\p{Lu}[\p{L}\p{M}\p{N}'’-]+$"
SENTENCE_END = r"[.!?]['\"’”)]*$"
EDGE_PUNCTUATION = r"^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+$"
PROPER_NOUN_TAGS = ("NNP", "NNPS")


def tokens(text: str = "text") -> F.Column:
    """Tokens separated by runs of ASCII white space. A leading or trailing
    run gives an empty token there, and an empty text one empty token."""
    return F.split(F.col(text), f"{ASCII_SPACE_CLASS}+", -1)


def word_frequencies_of(docs: DataFrame, text: str = "text") -> DataFrame:
    words = docs.where(F.col(text).isNotNull()).select(F.explode(tokens(text)).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def word_frequencies(spark: SparkSession, root: str) -> DataFrame:
    """Case-sensitive counts of white-space separated tokens."""
    return word_frequencies_of(read_table(spark, root, "documents").select("text"))


#: German articles, and prepositions joined with one.
GERMAN_ARTICLE = r"^(?i:der|die|das|des|dem|den|ein|eine|eines|einem|einen|einer|im|am|zum|zur|vom|beim|ins|ans)$"


def capitalisation_tags(docs: DataFrame, text: str = "text") -> DataFrame:
    """The default tagger: a capitalised word that neither opens a sentence
    nor follows a German article is tagged ``NNP``; everything else ``O``.
    German capitalises every noun, and common nouns mostly follow an article.
    It is a rule, not a trained model, evaluated with array functions in the
    JVM; the text is split once."""
    toks = F.filter(tokens(text), lambda t: t != "")

    def tag(words: Column, t: Column, i: Column) -> Column:
        word, before = F.regexp_replace(t, EDGE_PUNCTUATION, ""), F.get(words, i - 1)
        name = (i > 0) & word.rlike(CAPITALISED) & ~before.rlike(SENTENCE_END) & ~before.rlike(GERMAN_ARTICLE)
        return F.struct(word.alias("word"), F.when(name, F.lit("NNP")).otherwise(F.lit("O")).alias("tag"))

    # As a lambda variable the words are computed once, not for every word.
    tagged = F.transform(F.array(toks), lambda words: F.transform(words, lambda t, i: tag(words, t, i)))[0]
    return docs.select(F.explode(tagged).alias("t")).select("t.word", "t.tag")


TAGGED_SCHEMA = StructType([StructField("word", StringType()), StructField("tag", StringType())])


def model_tags(docs: DataFrame, tagger: Callable, text: str = "text") -> DataFrame:
    """Tags from a caller's part-of-speech tagger, run over Arrow batches.

    ``tagger`` maps a pandas Series of texts to a Series of lists of
    (word, tag) pairs; it is loaded once per batch, not once per row.
    """
    schema = StructType([StructField("tagged", ArrayType(TAGGED_SCHEMA))])

    def run(batches):
        import pandas as pd

        for pdf in batches:
            out = tagger(pdf[text])
            yield pd.DataFrame({"tagged": [[{"word": w, "tag": t} for w, t in pairs] for pairs in out]})

    tagged = docs.select(text).mapInPandas(run, schema)
    return tagged.select(F.explode("tagged").alias("t")).select("t.word", "t.tag")


def proper_noun_frequencies_of(
    docs: DataFrame, tagger: Callable | None = None, text: str = "text"
) -> DataFrame:
    docs = docs.where(F.col(text).isNotNull())
    tagged = capitalisation_tags(docs, text) if tagger is None else model_tags(docs, tagger, text)
    nouns = tagged.where(F.col("tag").isin(list(PROPER_NOUN_TAGS)) & (F.col("word") != ""))
    return nouns.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def proper_noun_frequencies(spark: SparkSession, root: str, tagger: Callable | None = None) -> DataFrame:
    """Counts of words tagged as proper nouns over the whole corpus."""
    return proper_noun_frequencies_of(read_table(spark, root, "documents").select("text"), tagger)


WORD_FREQUENCIES_SQL = """
SELECT word, COUNT(*) AS count
FROM (SELECT unnest(string_split_regex(text, '[ \\t\\n\\x0B\\f\\r]+')) AS word
      FROM documents WHERE text IS NOT NULL)
GROUP BY word
"""
