"""Expressions over social posts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def post_digest(text: Column, hashtags: Column, width: int = 16) -> Column:
    """First ``width`` code points of the text (all of it when shorter), then
    ``'... : '``, then the hashtags joined by ``', '`` in list order."""
    return F.concat(F.substring(text, 1, width), F.lit("... : "), F.array_join(hashtags, ", "))


def second_of(ts: Column) -> Column:
    """The instant truncated to its whole second, independent of the session time zone."""
    return F.timestamp_seconds(F.floor(F.unix_micros(ts) / F.lit(1_000_000)))
