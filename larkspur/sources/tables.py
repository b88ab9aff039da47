"""Declared schemas of the raw input tables and readers for them.

Each input is stored as Parquet, one table per name, inside a data folder. Jobs read a
table with its declared schema so that a drifting file cannot silently change types.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SCHEMAS: dict[str, T.StructType] = {
    "access_log": T.StructType([
        T.StructField("line_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]),
    "ratings": T.StructType([
        T.StructField("user_id", T.LongType()),
        T.StructField("item_id", T.LongType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("rated_at", T.TimestampType()),
    ]),
    "item_catalog": T.StructType([
        T.StructField("line_no", T.LongType()),
        T.StructField("raw", T.BinaryType()),
    ]),
    "posts": T.StructType([
        T.StructField("post_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("lang", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("hashtags", T.ArrayType(T.StringType())),
        T.StructField("geo", T.StructType([
            T.StructField("lat", T.DoubleType()),
            T.StructField("lon", T.DoubleType()),
        ])),
    ]),
    "friends": T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("num_friends", T.IntegerType()),
    ]),
    "weather_lines": T.StructType([
        T.StructField("line_no", T.LongType()),
        T.StructField("value", T.StringType()),
    ]),
    "purchase_lines": T.StructType([
        T.StructField("line_no", T.LongType()),
        T.StructField("value", T.StringType()),
    ]),
    "graph_lines": T.StructType([
        T.StructField("line_no", T.LongType()),
        T.StructField("value", T.StringType()),
    ]),
    "node_names": T.StructType([
        T.StructField("line_no", T.LongType()),
        T.StructField("value", T.StringType()),
    ]),
    "book_text": T.StructType([
        T.StructField("line_no", T.LongType()),
        T.StructField("book_id", T.LongType()),
        T.StructField("value", T.StringType()),
    ]),
    "book_xml": T.StructType([
        T.StructField("doc_id", T.LongType()),
        T.StructField("xml", T.StringType()),
    ]),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema (column pruning and filter
    pushdown still reach the Parquet scan)."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Follow an input table as a stream of new Parquet files.

    A table stored as a folder is followed directly; a table stored as a single file is
    followed through its parent folder with a file-name filter, so new files named like
    it are picked up as they land.
    """
    path = table_path(data_dir, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if "://" not in path and os.path.isfile(path):
        return (reader.option("pathGlobFilter", f"{name}*.parquet")
                .parquet(os.path.dirname(path) or "."))
    return reader.parquet(path)
