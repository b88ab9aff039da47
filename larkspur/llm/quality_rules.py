"""Rules that tell running prose from junk, compiled into one projection.

Every measure is a Spark expression over the whole text, and the rules are a table of limits, so
a run is one scan without a shuffle, whatever the number of rules."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.llm.storage import documents
from larkspur.llm.text import words

# Very common words of English, German, French and Spanish.
STOP_WORDS = [
    "the", "of", "and", "to", "in", "a", "is", "that", "it", "for", "was", "with", "as", "be", "on",
    "der", "die", "das", "und", "den", "von", "mit", "ist", "nicht", "ein", "eine", "sich", "auf",
    "le", "la", "les", "de", "des", "du", "et", "un", "une", "que", "est", "dans", "pour", "par",
    "el", "los", "las", "y", "en", "por", "con", "se", "su", "del", "una", "no", "lo",
]

LANGUAGES = ["en", "de", "fr", "es"]  # of the stop words
PUNCTUATION = ".,;:!?()[]\"'*_-"  # around words

# Measure, least and most allowed value (None: no limit). A text is kept if it meets every row.
RULES = [
    ("n_words", 20, None),
    ("repeated_words_ratio", None, 0.3),
    ("symbols_per_word", None, 0.2),
    ("duplicate_line_ratio", None, 0.5),
]
# Only for texts in LANGUAGES: others have other common words, or no spaces between them.
LANGUAGE_RULES = [
    ("mean_word_length", 2.0, 12.0),
    ("stop_word_ratio", 0.02, None),
]


def _joined_runs(half: int) -> Column:
    return F.transform("_runs", lambda h, i: F.xxhash64(h, F.get("_runs", i + half)))


def measured(docs: DataFrame) -> DataFrame:
    """Add the measures of ``text`` to ``docs``; columns of the same names are replaced.

    ``n_repeat_words`` counts the words inside 8-word windows that occur twice or more."""
    def step(df: DataFrame, **columns: Column) -> DataFrame:
        # Each step is used more than once by the next, so that Spark computes it only once.
        return df.withColumns({f"_{name}": value for name, value in columns.items()})

    text, n = F.coalesce(F.col("text"), F.lit("")), F.size("_words")
    df = step(docs, words=words(F.col("text")),
              lines=F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \t-\r]")))
    # Hashes of all runs of 1, 2 and then 4 words, each made from two of the half length.
    df = step(df, runs=F.transform("_words", lambda w: F.xxhash64(w)))
    for half in (1, 2):
        df = step(df, runs=_joined_runs(half))
    # A repeated window has a repeated half. Few texts have one, and only they are sorted.
    df = step(df, windows=F.when(
        (n >= 8) & (F.size(F.array_distinct("_runs")) < F.size("_runs")),
        F.sort_array(F.transform(F.slice(_joined_runs(4), F.lit(1), F.greatest(n - 7, F.lit(1))),
                                 lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))))
    df = step(df, repeated=F.sort_array(F.transform(
        F.filter("_windows", lambda w, i: (w["hash"] == F.get("_windows", i - 1)["hash"])
                 .eqNullSafe(True) | (w["hash"] == F.get("_windows", i + 1)["hash"]).eqNullSafe(True)),
        lambda w: w["at"])))
    covered = F.aggregate(F.transform("_repeated", lambda at, i: F.least(
        F.lit(8), F.coalesce(F.get("_repeated", i + 1) - at, F.lit(8)))),
        F.lit(0), lambda total, more: total + more)
    measures = {
        "n_words": n,
        "word_chars": F.length(F.array_join("_words", "")),
        "n_symbols": (F.length(text) - F.length(F.regexp_replace(text, r"[#*$%&|<>]", ""))),
        "n_lines": F.size("_lines"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))),
        "n_repeat_words": F.coalesce(covered, F.lit(0)),
        "n_stop_words": F.size(F.filter("_words", lambda w: F.btrim(F.lower(w), F.lit(PUNCTUATION)).isin(STOP_WORDS))),
    }
    # The measures come out of a generator, so that filters on them are applied after it and do not
    # repeat its work.
    df = df.select(*(name for name in docs.columns if name not in measures), F.inline(F.array(F.struct(
        *(value.cast("bigint").alias(name) for name, value in measures.items())))))
    per_word = F.greatest("n_words", F.lit(1))
    return df.withColumns({
        "repeated_words_ratio": F.col("n_repeat_words") / per_word,
        "mean_word_length": F.col("word_chars") / per_word,
        "symbols_per_word": F.col("n_symbols") / per_word,
        "stop_word_ratio": F.col("n_stop_words") / per_word,
        "duplicate_line_ratio": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
    })


def meets(rules: list[tuple[str, float | None, float | None]]) -> Column:
    """One condition for the whole table of rules."""
    limits = [F.col(name) >= low for name, low, _ in rules if low is not None]
    limits += [F.col(name) <= high for name, _, high in rules if high is not None]
    return reduce(Column.__and__, limits, F.lit(True))


def is_prose(lang: Column, text: Column) -> Column:
    """The verdict of all rules. A text without a language is taken for one of LANGUAGES if it begins with Latin letters."""
    known = F.coalesce(F.lower(lang).isin(LANGUAGES), F.regexp_extract(text, r"\p{L}", 0).rlike(r"\p{IsLatin}"), F.lit(True))
    return meets(RULES) & (~known | meets(LANGUAGE_RULES))


def _language(docs: DataFrame) -> Column:
    return F.col("lang") if "lang" in docs.columns else F.lit(None).cast("string")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of every document. A null or blank text has no words and fails."""
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return measured(documents(spark, data_dir).select("doc_id", "lang", "text")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & is_prose(F.col("lang"), F.col("text"))).alias("kept"))


def keep_prose(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that meet every rule, with their own columns."""
    held = docs.select("text", _language(docs).alias("lang"), F.struct(*docs.columns).alias("_row"))
    return measured(held).where(is_prose(F.col("lang"), F.col("text"))).select("_row.*")
