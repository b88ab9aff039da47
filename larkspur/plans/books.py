"""Jobs over book text lines and XML book catalogs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.functions.text import strip_invisible, tokenize
from larkspur.operators.aggregates import global_position
from larkspur.operators.keywords import keywords
from larkspur.operators.sketches import heavy_hitters
from larkspur.sources.sinks import VersionedTable, output_path, write_table
from larkspur.sources.tables import read_table
from larkspur.sources.xml import book_records, books_from_xml


def _lines(spark, data_dir):
    return read_table(spark, data_dir, "book_text")


def words(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per lower-cased word token of the book text: (word)."""
    return tokenize(_lines(spark, data_dir), "value", "words")


def word_counts_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each space-separated token, case and punctuation kept."""
    tokens = tokenize(_lines(spark, data_dir), "value", "spaces")
    return tokens.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each lower-cased word."""
    return words(spark, data_dir).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def word_counts_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts with their 1-based place from least to most frequent (ties by word)."""
    return global_position(word_counts(spark, data_dir), [F.col("n"), F.col("word")])


def word_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each word with its length in characters and its count."""
    return word_counts(spark, data_dir).select(
        "word", F.length("word").cast("int").alias("length"), "n")


def strip_invisible_text(spark: SparkSession, data_dir: str, out: str | None = None
                         ) -> DataFrame:
    """Book lines with every invisible (category C) character removed, written as a table."""
    cleaned = _lines(spark, data_dir).select("line_no", "book_id",
                                             strip_invisible(F.col("value")).alias("value"))
    return write_table(cleaned, output_path(spark, "strip_invisible_text", out))


def approx_word_counts(spark: SparkSession, data_dir: str, eps: float = 0.0001) -> DataFrame:
    """Frequent words with counts over-estimated by at most ``eps`` times the token count,
    from mergeable per-task summaries of bounded size."""
    return heavy_hitters(words(spark, data_dir), "word", eps)


def _docs(spark, data_dir):
    return read_table(spark, data_dir, "book_xml")


def xml_books_inferred(spark: SparkSession, data_dir: str, out: str | None = None
                       ) -> DataFrame:
    """Typed book table parsed from the catalog documents, written as a table."""
    return write_table(books_from_xml(_docs(spark, data_dir)),
                       output_path(spark, "xml_books_inferred", out))


def xml_book_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Book records with their text fields exactly as written."""
    return book_records(_docs(spark, data_dir))


def works_per_author(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per author; a record without an author counts under ''."""
    return (book_records(_docs(spark, data_dir))
            .groupBy("author").agg(F.count(F.lit(1)).alias("works")))


RECORD = ["author", "title", "genre", "price", "publish_date", "description"]


def merge_catalog(docs: DataFrame, current: VersionedTable, quarantine: VersionedTable) -> None:
    """Merge the records of catalog documents (doc_id, xml) into the table of current books.

    The last usable record of an id, by doc_id and place in the document, replaces earlier ones as a
    whole. Records without an id, a price or a real date go to the quarantine with the reason. Both tables
    are keyed by a record's place, so documents may come in any order, and again, with the same result."""
    reason = (F.when(F.col("id").isNull(), "no id").when(F.col("price").isNull(), "no valid price")
              .when(F.col("publish_date").isNull(), "no valid publish date"))
    records = book_records(docs, keep=("doc_id", "position")).withColumn("reason", reason)
    usable = records.where("reason is null").drop("reason")
    old = current.read()
    place, record = F.struct("doc_id", "position"), F.struct(*RECORD, "doc_id", "position")
    merged = (usable if old is None else old.unionByName(usable)).groupBy("id").agg(F.max_by(record, place).alias("r"))
    current.replace(merged.select("id", "r.*"))
    bad, old = records.where("reason is not null"), quarantine.read()
    if old is not None:  # a document that comes again replaces its own records
        bad = old.join(docs.select("doc_id").distinct(), "doc_id", "left_anti").unionByName(bad)
    quarantine.replace(bad)


def book_catalog_current(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """One current record per book id over all catalog documents, kept as a table under ``out``/current;
    unusable records are in ``out``/quarantine. With the ``out`` of an earlier run, merges into its tables."""
    out = output_path(spark, "book_catalog", out)
    current = VersionedTable(spark, f"{out}/current")
    merge_catalog(_docs(spark, data_dir), current, VersionedTable(spark, f"{out}/quarantine"))
    return current.read().select("id", *RECORD, "doc_id")


def book_keywords(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` words that set the description of each current book apart from those of the others."""
    return keywords(book_catalog_current(spark, data_dir).select("id", "description"), "id", "description", k)
