"""Words that set a text apart from the other texts of a collection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larkspur.functions.text import word_tokens
from larkspur.operators.aggregates import rank_within
from larkspur.session import work_dir
from larkspur.sources.sinks import write_table


def keywords(texts: DataFrame, key: str, text: str, k: int = 10) -> DataFrame:
    """The ``k`` lower-cased words with the highest TF-IDF score in each text: (key, rank, word, n, score).

    ``key`` is unique. A word that occurs n times in a text, and in d of all N texts, scores n * ln(N / d). Words of
    every text score 0 and are left out. Scores that agree to 9 decimals are ties, which the word decides.

    Counts are stored before they meet the spread of their word, so that the rows of a very common word can be
    split over several tasks."""
    spark, number = texts.sparkSession, texts.count()
    words = texts.select(key, F.explode(word_tokens(F.col(text))).alias("word")).where("word <> ''")
    counts = write_table(words.groupBy(key, "word").agg(F.count("*").alias("n")), work_dir(spark, "keywords"))
    spread = write_table(counts.groupBy("word").agg(F.count("*").alias("texts")).where(F.col("texts") < number),
                         work_dir(spark, "keywords"))
    scored = counts.join(spread, "word").withColumn("score", F.col("n") * F.ln(F.lit(float(number)) / F.col("texts")))
    ranked = rank_within(scored, [key], [F.round("score", 9).desc(), F.asc("word")], k)
    return ranked.select(key, F.col("rank").cast("int"), "word", "n", "score")
