"""Mixing sources to target weights by repeating and sampling their documents.

The words of each source are summed first, which gives one repetition rate per source. A
document is then emitted floor(rate) times, plus once more with the probability of the rest.
That draw is a hash of the doc_id, so each document decides by itself: there is no sampling
state, no order, and a retried task or a second run gives the same mix."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.llm.storage import documents, stored
from larkspur.llm.text import word_count
from larkspur.operators.aggregates import global_position

WEIGHTS = (3, 1, 2)  # of the sources in the order of their names, repeating
SHARE, MOST = 1.5, 2.0


def source_targets(sizes: DataFrame, share: float = SHARE, most: float = MOST) -> DataFrame:
    """Add ``target`` to sizes (source, source_size, weight): the sources share ``share`` times
    all words by weight, but none gets more than ``most`` times its own. What a source cannot
    take is shared among the others in the same way."""
    cap = F.col("source_size") * most
    total = share * (sizes.agg(F.sum("source_size")).first()[0] or 0)
    level, full = 0.0, -1
    while True:  # each turn fills at least one more source, and only sums reach the driver
        is_full = F.col("weight") * F.lit(level) >= cap
        now, taken, weight = sizes.agg(
            F.count(F.when(is_full, 1)), F.coalesce(F.sum(F.when(is_full, cap)), F.lit(0.0)),
            F.coalesce(F.sum(F.when(~is_full, F.col("weight"))), F.lit(0))).first()
        if now == full or not weight:
            return sizes.withColumn("target", F.when(is_full, cap).otherwise(F.col("weight") * F.lit(level)))
        level, full = (total - taken) / float(weight), now


def source_rates(docs: DataFrame) -> DataFrame:
    """(source, source_size, target, rate) of every source of ``docs``; null is a source too."""
    sizes = stored(docs.groupBy("source").agg(F.sum(word_count(F.col("text"))).alias("source_size")), "mix")
    place = (F.col("place") - 1) % len(WEIGHTS)
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), (place + 1).cast("int"))
    ranked = stored(global_position(sizes, [F.asc_nulls_last("source")], "place")
                    .select("source", "source_size", weight.alias("weight")), "mix")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    return stored(source_targets(ranked).select("source", "source_size", "target", rate.alias("rate")), "mix")


def copies(rate: Column, key: Column, seed: int = 0) -> Column:
    """How often a document is emitted: floor(rate), and one more by a draw from its key."""
    draw = F.pmod(F.xxhash64(F.lit(seed), key), F.lit(1 << 52)) / float(1 << 52)
    return (F.floor(rate) + (draw < rate - F.floor(rate)).cast("int")).cast("int")


def _with_rates(docs: DataFrame) -> DataFrame:
    """``docs`` as struct ``row`` beside the rates of its source. The table of rates is read from
    files, so Spark sends it to all tasks if it is small, and else splits large sources."""
    rates = source_rates(docs).withColumnRenamed("source", "_source")
    held = docs.select(F.struct(*docs.columns).alias("row"))
    return held.join(rates, F.col("row.source").eqNullSafe(F.col("_source")))


def mixed_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document the mix takes.

    A null text has no words. Rows with the same doc_id are drawn alike, and a source without
    any word has a target of 0."""
    docs = documents(spark, data_dir).select("doc_id", "source", "text")
    taken = _with_rates(docs).select("row.doc_id", word_count(F.col("row.text")).alias("size"),
                                     "source_size", "target", "rate")
    return taken.select("doc_id", "size", "source_size", "target",
                        (F.col("size") * copies(F.col("rate"), F.col("doc_id"))).alias("taken"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The mix itself: rows of ``docs``, each as often as it is emitted."""
    times = copies(F.col("rate"), F.col("row.doc_id"))
    return (_with_rates(docs).where(times > 0)
            .select("row", F.explode(F.array_repeat(F.lit(1), times))).select("row.*"))
