"""Small dictionaries and adjacency lists delivered as raw text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larkspur.functions.text import split_keep_leading


def decode_item_catalog(catalog: DataFrame, raw_col: str = "raw", order_col: str = "line_no"
                        ) -> DataFrame:
    """Item id -> title from pipe-separated catalog lines given as bytes.

    Bytes are decoded as UTF-8 with every invalid byte replaced by U+FFFD (Latin-1 titles
    therefore keep their place but not their accents). Lines with fewer than two fields
    are dropped, and when an id occurs on several lines the line with the largest
    ``order_col`` wins. The result has one row per id: (id, name).
    """
    text = F.make_valid_utf8(F.col(raw_col).cast("string"))
    parts = split_keep_leading(text, r"\|")
    lines = (catalog
             .select(F.col(order_col).alias("_order"), parts.alias("_parts"))
             .where(F.size("_parts") >= 2)
             .select("_order",
                     F.col("_parts")[0].try_cast("bigint").alias("id"),
                     F.col("_parts")[1].alias("name"))
             .where(F.col("id").isNotNull()))
    return lines.groupBy("id").agg(F.max_by("name", "_order").alias("name"))


def parse_node_names(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Parse ``id "NAME"`` lines into (line_no, id, name).

    The id is the text before the first double quote with surrounding spaces removed;
    the name is the text between the first and second quote, kept exactly. Lines with no
    quote, an empty name or a non-integer id give no row. Repeated ids stay separate rows.
    """
    parts = split_keep_leading(F.col(value_col), '"')
    return (lines
            .select("line_no", parts.alias("_p"))
            .where(F.size("_p") >= 2)
            .select("line_no",
                    F.trim(F.col("_p")[0]).try_cast("bigint").alias("id"),
                    F.col("_p")[1].alias("name"))
            .where(F.col("id").isNotNull() & (F.col("name") != "")))


def adjacency_tokens(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """One row per non-blank adjacency line: (node, neighbors array<bigint>). Tokens are
    separated by runs of white space; leading and trailing white space is ignored. A line
    whose first token is not an integer is skipped, and so is a non-integer neighbour."""
    tokens = F.split(F.regexp_replace(F.col(value_col), r"\A\s+|\s+\z", ""), r"\s+", -1)
    return (lines
            .select(tokens.alias("_t"))
            .where(F.get(F.col("_t"), 0) != "")
            .select(F.col("_t")[0].try_cast("bigint").alias("node"),
                    F.filter(F.transform(F.slice("_t", 2, F.greatest(F.size("_t") - 1, F.lit(0))),
                                         lambda t: t.try_cast("bigint")),
                             lambda v: v.isNotNull()).alias("neighbors"))
            .where(F.col("node").isNotNull()))


def adjacency_edges(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Edge list (src, dst): one row per neighbour token, repeats and self loops kept."""
    return (adjacency_tokens(lines, value_col)
            .select(F.col("node").alias("src"), F.explode("neighbors").alias("dst")))
