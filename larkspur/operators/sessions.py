"""Grouping of timed events into sessions that are separated by silence."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HOUR = 3600


def _joined(parts: DataFrame, within: list[str], gap: int) -> DataFrame:
    """Join parts of sessions whose distance is at most ``gap`` seconds, among those equal in ``within``."""
    order = Window.partitionBy(*within).orderBy("started")
    parts = parts.withColumn("_starts", F.coalesce(F.col("started") - F.lag("ended").over(order) > gap, F.lit(True)).cast("int"))
    parts = parts.withColumn("_session", F.sum("_starts").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return (parts.groupBy(*within, "_session")
            .agg(F.min("started").alias("started"), F.max("ended").alias("ended"), F.sum("events").alias("events"),
                 F.min("first").alias("first"), F.max("last").alias("last")).drop("_session"))


def sessions(events: DataFrame, key: str, time: str, order: str, value: str, gap: int = 1800) -> DataFrame:
    """Sessions of each ``key``: events at most ``gap`` seconds after the one before.

    Returns (key, started, ended, events, first, last), where ``first`` and ``last`` are the values of the first and last
    event by (``time``, ``order``). ``time`` is in whole epoch seconds. Rows that repeat an event in all four columns
    count once; the order of rows does not matter.

    Events of one second are summed up first, then sessions are formed within hours and joined across them.
    So no task gets more than a few thousand rows of one hour, or a few per hour, of the busiest key."""
    event = F.struct(F.col(time).alias("at"), F.col(order).alias("order"), F.col(value).alias("value"))
    seconds = (events.select(key, time, order, value).distinct().groupBy(key, F.col(time).alias("started"))
               .agg(F.count("*").alias("events"), F.min(event).alias("first"), F.max(event).alias("last"))
               .withColumns({"ended": F.col("started"), "_hour": F.floor(F.col("started") / HOUR)}))
    parts = _joined(seconds, [key, "_hour"], gap).drop("_hour")
    return _joined(parts, [key], gap).withColumns({"first": F.col("first.value"), "last": F.col("last.value")})
