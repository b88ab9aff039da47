"""Plain text inputs."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per text line of the files under ``path``: (value)."""
    return spark.read.text(path)


def read_delimited(spark: SparkSession, path: str, schema: T.StructType, sep: str = ",",
                   strict: bool = True) -> DataFrame:
    """Headerless delimited records typed by position. Quotes carry no meaning and extra
    fields are ignored. By default a short line or a field that does not convert fails
    the job with the offending line in the message; with ``strict=False`` such fields are
    null instead."""
    lines = spark.read.text(path)
    parts = F.split(F.col("value"), re.escape(sep), -1)  # the separator is no pattern
    columns = []
    for i, field in enumerate(schema.fields):
        raw = F.get(parts, i)
        typed = raw.try_cast(field.dataType)
        if strict:
            bad = raw.isNull() | (typed.isNull() & (raw != ""))
            if not isinstance(field.dataType, T.StringType):
                bad = bad | typed.isNull()
            typed = F.when(bad, F.raise_error(F.concat(
                F.lit(f"bad or missing field {field.name}: "), F.col("value")))
            ).otherwise(typed).cast(field.dataType)
        columns.append(typed.alias(field.name))
    return lines.select(*columns)


def decoded(body: Column, charset: str = "UTF-8") -> Column:
    """Bytes as text. In UTF-8, bytes that are not valid become U+FFFD instead of failing the job."""
    if charset.upper() in ("UTF-8", "UTF8"):
        return F.make_valid_utf8(body.cast("string"))
    return F.decode(body, charset)


def decode_envelopes(messages: DataFrame, body_col: str = "body", charset: str = "UTF-8",
                     keep: tuple[str, ...] = ()) -> DataFrame:
    """Binary message bodies of a log transport turned back into text lines (value)."""
    return messages.select(*keep, decoded(F.col(body_col), charset).alias("value"))
