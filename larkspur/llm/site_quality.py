"""Quality of documents from their text and from the site they come from.

A classifier gives each document a probability from its text alone. Sites are judged by the mean
of their documents: a path is shrunk towards its host, and a host towards all documents, the more
so the fewer documents it has (empirical Bayes; how strongly follows from how much sites differ).
The two kinds of evidence are then combined as odds."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.llm.quality_rules import measured
from larkspur.llm.storage import documents, stored
from larkspur.sources.tables import read_table

TRAINING_ROWS = 20_000  # most labelled documents that the classifier learns from
LEAST_QUALITY = 0.5


def text_features() -> Column:
    """The classifier's view of a measured text, as array<double>."""
    mean_length = F.col("mean_word_length")
    return F.array(
        F.log1p("n_words"), mean_length, F.abs(mean_length - 5.0), F.least("symbols_per_word", F.lit(1.0)),
        F.least("stop_word_ratio", F.lit(0.1)), F.greatest(F.col("stop_word_ratio") - 0.3, F.lit(0.0)),
        F.col("repeated_words_ratio"), F.col("duplicate_line_ratio"))


def fit_text_classifier(labelled: DataFrame) -> Column:
    """Probability of good quality as an expression over ``features``, learnt from rows
    (doc_id, features, quality 0 or 1). Without rows of both kinds it is 0.5."""
    rows = stored(labelled.where("quality is not null").orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS)
                  .select(array_to_vector("features").alias("features"), F.col("quality").cast("double")), "quality")
    if rows.select("quality").distinct().count() < 2:
        return F.lit(0.5)
    model = LogisticRegression(labelCol="quality", regParam=1e-3).fit(rows)
    score = sum((F.get("features", F.lit(i)) * float(w) for i, w in enumerate(model.coefficients)), F.lit(float(model.intercept)))
    return 1 / (1 + F.exp(-score))


def _shrunk(groups: DataFrame, prior: Column, name: str) -> DataFrame:
    """Add ``name`` to groups (n, total, squares): their mean, drawn towards ``prior`` as if that
    were the mean of k more documents. k is the variance within groups over that between them."""
    mean = F.col("total") / F.col("n")
    within, off, n, count = groups.agg(
        F.sum(F.col("squares") - F.col("total") * mean), F.sum(F.col("n") * (mean - prior) ** 2),
        F.sum("n"), F.count("*")).first()
    within = max(within or 0.0, 0.0) / max((n or 0) - count, 1)
    between = max(((off or 0.0) - count * within) / max(n or 0, 1), 1e-6)
    k = within / between
    return groups.withColumn(name, (F.col("total") + k * prior) / (F.col("n") + k))


def site_posteriors(scored: DataFrame) -> DataFrame:
    """(host, path, everywhere, host_quality, path_quality) from scored (host, path, text_quality).
    Null hosts and paths are groups like others."""
    sums = [F.sum("n").alias("n"), F.sum("total").alias("total"), F.sum("squares").alias("squares")]
    paths = stored(scored.groupBy("host", "path").agg(
        F.count("*").alias("n"), F.sum("text_quality").alias("total"),
        F.sum(F.col("text_quality") ** 2).alias("squares")), "quality")
    everywhere = paths.agg(F.sum("total") / F.sum("n")).first()[0] or 0.5
    hosts = stored(_shrunk(paths.groupBy("host").agg(*sums), F.lit(everywhere), "host_quality")
                   .select(F.col("host").alias("_host"), "host_quality"), "quality")
    paths = paths.join(hosts, F.col("host").eqNullSafe(F.col("_host")))
    return stored(_shrunk(paths, F.col("host_quality"), "path_quality").select(
        "host", "path", F.lit(everywhere).alias("everywhere"), "host_quality", "path_quality"), "quality")


def _odds(quality: Column) -> Column:
    bounded = F.least(F.greatest(quality, F.lit(1e-6)), F.lit(1 - 1e-6))
    return bounded / (1 - bounded)


def judge(docs: DataFrame, labels: DataFrame, host: str, path: str) -> DataFrame:
    """Judge ``docs`` (doc_id, text and the columns named by host and path) after ``labels``
    (doc_id, quality).

    Returns doc_id, text_quality, host_quality, path_quality, quality and kept, a row for each
    row of ``docs``. A null or blank text is judged as a text without words."""
    measures = measured(docs.select("doc_id", "text", F.col(host).alias("host"), F.col(path).alias("path")))
    featured = stored(measures.select("doc_id", "host", "path", text_features().alias("features")), "quality")
    text_quality = fit_text_classifier(featured.join(labels.select("doc_id", "quality"), "doc_id"))
    scored = featured.select("doc_id", "host", "path", text_quality.alias("text_quality"))
    sites = site_posteriors(scored).withColumnsRenamed({"host": "_host", "path": "_path"})
    odds = (_odds(F.col("text_quality")) * _odds(F.col("path_quality")) / _odds(F.col("everywhere")))
    return (scored.join(sites, F.col("host").eqNullSafe(F.col("_host")) & F.col("path").eqNullSafe(F.col("_path")))
            .select("doc_id", "text_quality", "host_quality", "path_quality", (odds / (1 + odds)).alias("quality"))
            .withColumn("kept", F.col("quality") >= LEAST_QUALITY))


def judged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document. Its source is the host, and the source's language the path."""
    return judge(documents(spark, data_dir), read_table(spark, data_dir, "labels"), "source", "lang")
