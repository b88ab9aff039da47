"""Unbounded sources and a generic result publisher.

The table folders used by the jobs are followed with
:func:`larkspur.sources.tables.stream_table`; these readers cover the other ways lines and
posts arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from larkspur.sources.tables import SCHEMAS


def stream_lines(spark: SparkSession, path: str | None = None, host: str | None = None,
                 port: int | None = None, max_files_per_trigger: int | None = None
                 ) -> DataFrame:
    """Unbounded text lines (value) with their arrival time (received_at).

    From new files under ``path`` (replayable, so a restarted query resumes exactly), or
    from a TCP socket at ``host:port`` (for demonstrations only: a socket cannot replay,
    so it gives no recovery guarantee)."""
    if path is not None:
        reader = spark.readStream.format("text")
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        lines = reader.load(path)
    elif host is not None and port is not None:
        lines = (spark.readStream.format("socket").option("host", host)
                 .option("port", str(port)).load())
    else:
        raise ValueError("give a folder path or a socket host and port")
    return lines.select("value", F.current_timestamp().alias("received_at"))


def stream_posts_json(spark: SparkSession, path: str) -> DataFrame:
    """Posts delivered as JSON lines into a folder, read with the declared post schema."""
    return spark.readStream.schema(SCHEMAS["posts"]).json(path)


def publish(result: DataFrame, sink: str = "console", mode: str = "complete",
            checkpoint: str | None = None, trigger: dict | None = None,
            **options) -> StreamingQuery:
    """Emit the current result of a streaming query on every trigger."""
    writer = result.writeStream.outputMode(mode).format(sink)
    if checkpoint:
        writer = writer.option("checkpointLocation", checkpoint)
    for key, value in options.items():
        writer = writer.option(key, value)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()
