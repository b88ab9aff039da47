"""Sliding windows and outages over a stream.

Spark counts each slide-long interval in its state store and hands it over once the watermark has passed. Windows are
formed from these counts when they are complete; nothing is published before, and nothing is published twice."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from larkspur.operators.sliding import (bucket_size, first_of_window, idle_gaps, pane_counts, pane_of, panes_per_window,
                                        short_bucket, window_ends, window_stretches)
from larkspur.sources.sinks import VersionedTable, overwrite_batch
from larkspur.streaming.runner import dealt_out, folder_names, read_or_empty, start_foreach, state_on_disk


@dataclass(frozen=True)
class SlidingWindows:
    """Counts in windows of ``length`` seconds that slide by ``slide`` seconds of arrival time (``received_at``).

    ``rows`` maps the source to the rows to count, ``measures`` are 0/1 expressions over them, and ``top`` keeps the
    first keys of every window end. ``shape`` turns the windows into the published rows.

    Window ends are published in blocks of a fifth of ``length``, when a row has arrived ``lateness`` seconds after the
    end of the block. A row that arrives later than that is not counted."""

    rows: Callable[[DataFrame], DataFrame]
    keys: tuple[str, ...]
    measures: dict[str, Column]
    schema: T.StructType
    length: int = 300
    slide: int = 1
    top: int | None = None
    shape: Callable[[DataFrame], DataFrame] = lambda windows: windows
    lateness: int = 60

    @property
    def block(self) -> int:
        """Window ends in a block."""
        return short_bucket(self.length, self.slide)

    def _counted(self, panes: DataFrame, first: int | None, stop: int | None = None) -> DataFrame:
        """What is stored of the windows that end from ``first`` up to ``stop`` (exclusive): the ranking of every window
        end, or else stretches of window ends with the same counts, which are far fewer than the windows."""
        keys, measures = list(self.keys), list(self.measures)
        bucket = bucket_size(self.length, self.slide) if self.top is None else self.block
        stretches = window_stretches(panes, keys, measures, self.length, self.slide, bucket, first, stop, self.top)
        if self.top is None:
            return stretches
        return first_of_window(window_ends(stretches, [*keys, "bucket"], measures, self.slide), keys, measures[0], self.top)

    def _shown(self, stored: DataFrame) -> DataFrame:
        windows = window_ends(stored, list(self.keys), list(self.measures), self.slide) if self.top is None else stored
        return self.shape(windows).select(*self.schema.fieldNames())

    def _stored(self, spark: SparkSession, out: str) -> DataFrame:
        numbers = [T.StructField(name, T.LongType()) for name in ("pos", "next_pos", *self.measures)]
        schema = self.schema if self.top is not None else T.StructType([*(self.schema[key] for key in self.keys), *numbers])
        return read_or_empty(spark, f"{out}/result", schema).drop("batch_id")

    def _publish(self, closed: DataFrame, batch_id: int, out: str, carried: VersionedTable) -> None:
        """Publish the blocks that ``closed`` completes. Panes that also count for later ones are carried over."""
        closed.persist()
        try:
            last = closed.agg(F.max("block")).first()[0]
            if last is None:
                return
            stop = (last + 1) * self.block
            panes, first = closed.where(F.col("pane").isNotNull()).drop("block"), None
            earlier = carried.read(before=batch_id)
            if earlier is not None:
                first = earlier.agg(F.max("first")).first()[0]
                panes = panes.unionByName(earlier.drop("first"))
            overwrite_batch(self._counted(panes, first, stop), f"{out}/result", batch_id)
            later = panes.where(F.col("pane") + panes_per_window(self.length, self.slide) >= stop)
            carried.replace(later.withColumn("first", F.lit(stop).cast("bigint")).coalesce(1), batch_id)
        finally:
            closed.unpersist()

    def start(self, source: DataFrame, out: str, checkpoint: str, trigger: dict | None = None,
              after: Callable[[], None] | None = None) -> StreamingQuery:
        """Follow ``source`` and write the windows of every closed block to ``out``; then call ``after``."""
        carried = VersionedTable(source.sparkSession, f"{out}/carried")

        def handle(batch: DataFrame, batch_id: int) -> None:
            self._publish(batch, batch_id, out, carried)
            if after:
                after()

        # The rows behind a block of window ends arrive while it lasts, or up to a window's length before it. A row is
        # counted in the block in which it arrives. For the later ones a row without a pane tells when they are closed.
        seconds = self.block * self.slide
        behind = F.window("received_at", f"{self.length + seconds} seconds", f"{seconds} seconds")
        arrives = F.unix_seconds("received_at") >= F.unix_seconds("behind.start") + self.length
        counted = F.struct(pane_of(F.col("received_at"), self.slide).alias("pane"), *self.keys)
        closed = (self.rows(dealt_out(source)).withWatermark("received_at", f"{self.lateness} seconds")
                  .withColumn("behind", behind).groupBy("behind", F.when(arrives, counted).alias("counted"))
                  .agg(*(F.sum(measure.cast("bigint")).alias(name) for name, measure in self.measures.items()))
                  .select(((F.unix_seconds("behind.start") + self.length) / seconds).cast("bigint").alias("block"),
                          "counted.*", *self.measures))
        with state_on_disk(source.sparkSession):
            return start_foreach(closed, handle, checkpoint, trigger)

    def published(self, spark: SparkSession, out: str) -> DataFrame:
        """The windows of all closed blocks."""
        return self._shown(self._stored(spark, out))

    def up_to_now(self, source: DataFrame, out: str) -> DataFrame:
        """The published windows, and those still open, which are counted from ``source``, the same rows as a table.
        Only rows that can belong to open windows are read."""
        stored = self._stored(source.sparkSession, out)
        end = F.col("next_pos") - 1 if self.top is None else F.unix_seconds("window_end") / self.slide
        last, first_open = stored.agg(F.max(end).cast("bigint")).first()[0], None
        if last is not None:
            first_open = (last // self.block + 1) * self.block
            source = source.where(F.col("received_at") >= F.timestamp_seconds(F.lit(first_open * self.slide - self.length)))
        panes = pane_counts(self.rows(source), "received_at", list(self.keys), self.slide, self.measures)
        return self._shown(stored.unionByName(self._counted(panes, first_open)))


_ACTIVE = T.StructType([T.StructField("pane", T.LongType()), T.StructField("pday", T.LongType()),
                        T.StructField("batch_id", T.LongType())])


class IdleMonitorSink:
    """``foreachBatch`` handler keeping the outages seen so far in ``out/outages``.

    ``active`` maps a batch to its active panes (column ``pane``). They are stored by day and
    batch, and the outages that start on a day the batch can change are worked out again from all
    stored panes. Rows may therefore arrive in any order: late ones split or remove an outage, and
    a replayed batch changes nothing.
    """

    def __init__(self, out: str, active: Callable[[DataFrame], DataFrame], length: int = 300,
                 slide: int = 1, max_idle: int = 1800) -> None:
        self.out, self.active = out, active
        self.length, self.slide, self.max_idle = length, slide, max_idle
        self.day = max(1, 86_400 // slide)

    def _replace_days(self, rows: DataFrame, path: str, *columns: str) -> None:
        (rows.repartition("pday").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("pday", *columns).parquet(f"{self.out}/{path}"))

    def _active_on(self, spark: SparkSession, days: list[int]) -> DataFrame:
        """Active panes of some days; no other folders are listed."""
        return (spark.read.schema(_ACTIVE).option("basePath", f"{self.out}/active")
                .parquet(*(f"{self.out}/active/pday={day}" for day in days)))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        pane, pday = F.col("pane"), F.col("pday")
        self._replace_days(self.active(batch).select("pane").where(pane.isNotNull()).distinct()
                           .select("pane", F.floor(pane / self.day).alias("pday"),
                                   F.lit(batch_id).cast("bigint").alias("batch_id")),
                           "active", "batch_id")
        stored = sorted(int(name[5:]) for name in folder_names(spark, f"{self.out}/active") if name.startswith("pday="))
        try:
            written = spark.read.schema("pane bigint").parquet(f"{self.out}/active/pday=*/batch_id={batch_id}")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return  # no active pane in this batch
        lo, hi = written.agg(F.min("pane"), F.max("pane")).first()
        # The active panes next to the batch's own bound the outages that it can change.
        first, last = lo // self.day, hi // self.day
        earlier, later = [d for d in stored if d < first][-1:], [d for d in stored if d > last][:1]
        active = self._active_on(spark, [*earlier, *(d for d in stored if first <= d <= last), *later])
        before = active.where(pane < lo).agg(F.max("pane")).first()[0]
        first = (lo if before is None else before) // self.day
        after = active.where(pday > last).agg(F.min("pane").alias("pane")).where(pane.isNotNull())
        panes = active.where(pday.between(first, last)).select("pane").union(after)
        start = F.unix_seconds("last_active") / self.slide - panes_per_window(self.length, self.slide)
        outages = (idle_gaps(panes, self.length, self.slide, self.max_idle)
                   .withColumn("pday", F.floor(start / self.day)))
        # A row without times makes sure that a day is replaced even if no outage is left.
        days = spark.range(first, last + 1).select(F.col("id").alias("pday"))
        self._replace_days(outages.unionByName(days, allowMissingColumns=True), "outages")
