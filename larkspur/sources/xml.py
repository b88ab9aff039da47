"""Book records from XML catalog documents.

Each input row holds one ``<catalog>`` document with repeated ``<book id="...">``
elements. Documents are parsed where they lie with the built-in ``from_xml`` expression, so
parsing spreads over all tasks; the ``xml`` file source (:func:`read_xml_files`) covers
the same records when they arrive as files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BOOK_FIELDS = ["author", "title", "genre", "price", "publish_date", "description"]
_BOOK_TEXT_SCHEMA = ("book array<struct<_id string, author string, title string, genre string,"
                     " price string, publish_date string, description string>>")
_XML_SPACE = r"\A[ \t\r\n]+|[ \t\r\n]+\z"


def _books(docs: DataFrame, xml_col: str, keep_spaces: bool, keep: tuple[str, ...] = ()) -> DataFrame:
    options = {"ignoreSurroundingSpaces": "false" if keep_spaces else "true"}
    return (docs
            .select(*keep, F.posexplode(F.from_xml(F.col(xml_col), _BOOK_TEXT_SCHEMA, options)["book"])
                    .alias("position", "b"))
            .select(*keep, "position", "b.*"))


def _typed(price: Column, date: Column) -> tuple[Column, Column]:
    return (price.try_cast("double").alias("price"),
            F.try_to_date(date, "yyyy-MM-dd").alias("publish_date"))


def books_from_xml(docs: DataFrame, xml_col: str = "xml") -> DataFrame:
    """Typed book table: text fields with surrounding white space removed (inner line
    breaks kept), missing elements null, unparsable prices and impossible dates null."""
    b = _books(docs, xml_col, keep_spaces=True)

    def clean(c):
        return F.regexp_replace(F.col(c), _XML_SPACE, "")

    price, date = _typed(clean("price"), clean("publish_date"))
    return b.select(F.col("_id").alias("id"), clean("author").alias("author"),
                    clean("title").alias("title"), clean("genre").alias("genre"),
                    price, date, clean("description").alias("description"))


def book_records(docs: DataFrame, xml_col: str = "xml", keep: tuple[str, ...] = ()) -> DataFrame:
    """Book records with text exactly as written (white space kept) and ``''`` for a
    missing text element; price and date typed as in :func:`books_from_xml`. The ``keep``
    columns of the documents follow (``position``: the record's place in its document)."""
    b = _books(docs, xml_col, keep_spaces=True, keep=tuple(name for name in keep if name != "position"))

    def text(c):
        return F.coalesce(F.col(c), F.lit("")).alias(c)

    price, date = _typed(F.col("price"), F.col("publish_date"))
    return b.select(F.col("_id").alias("id"), text("author"), text("title"), text("genre"),
                    price, date, text("description"), *keep)


def read_xml_files(spark: SparkSession, path: str, row_tag: str = "book") -> DataFrame:
    """Rows of XML files, one per ``row_tag`` element, schema inferred by the source."""
    return spark.read.option("rowTag", row_tag).xml(path)
