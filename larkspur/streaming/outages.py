"""An outage alarm that is raised while the silence lasts.

Outages follow from the *stretches* of traffic between them: times with no silence that is long enough for an
alarm. A line can only lengthen, join or add stretches, wherever it falls, so these few intervals are all that
has to be kept, and the order in which lines arrive does not matter. Each task reduces its lines to stretches.
Spark keeps those of the whole log as the state of one key, with a processing-time timer that runs out when
the silence has lasted too long, also while no line arrives at all."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from larkspur.functions import weblog as W
from larkspur.operators.sliding import pane_of, panes_per_window
from larkspur.sources.sinks import VersionedTable, overwrite_batch
from larkspur.sources.tables import stream_table
from larkspur.streaming.runner import AVAILABLE_NOW, read_or_empty, run_dirs, start_foreach, wait

OUTAGE = "last_active timestamp, alarm_at timestamp, ended_at timestamp"


def join_stretches(first: np.ndarray, last: np.ndarray, silence: int) -> tuple[np.ndarray, np.ndarray]:
    """Join intervals of panes with at most ``silence`` panes from the end of one to the start of the next."""
    order = np.argsort(first, kind="stable")
    first, last = first[order], np.maximum.accumulate(last[order])
    cut = np.flatnonzero(first[1:] - last[:-1] > silence)
    return first[np.append(0, cut + 1)] if len(first) else first, last[np.append(cut, len(last) - 1)] if len(last) else last


class Watch:
    """What the alarm knows, in panes: the earliest and latest line, the stretches, and the alarms raised."""

    def __init__(self, length: int, idle: int, start: int = 0, now: int = -1, first=(), last=(), raised=()) -> None:
        self.length, self.idle = length, idle  # panes in a window, and from the last active window to the alarm
        self.start, self.now, self.raised = start, now, list(raised)
        self.first, self.last = (np.array(x, np.int64) for x in (first, last))

    def see(self, first: np.ndarray, last: np.ndarray, active: np.ndarray) -> None:
        """Take in stretches, and as rows that are not active the times between which lines arrived."""
        self.start = int(min(self.start, first.min()) if self.now >= self.start else first.min())
        self.now = int(max(self.now, last.max()))
        self.first, self.last = join_stretches(np.append(self.first, first[active]), np.append(self.last, last[active]),
                                               self.idle + self.length - 1)

    def outages(self) -> list[tuple[int, int, int | None]]:
        """(last active window end, alarm, next active one) of every outage so far."""
        ends = [(self.start, self.start), *zip((self.first + 1).tolist(), (self.last + self.length).tolist())]
        found = [(a, a + self.idle, b) for (_, a), (b, _) in zip(ends, ends[1:]) if b - a > self.idle]
        a = ends[-1][1]
        return found + [(a, a + self.idle, None)] * (a + self.idle <= self.now)

    def raise_new(self) -> list[bool]:
        """Whether each outage needs an alarm. One that only a late line has moved has had its own."""
        new = [not any(a < alarm <= (b or alarm) for alarm in self.raised) for a, _, b in self.outages()]
        self.raised += [alarm for (_, alarm, _), is_new in zip(self.outages(), new) if is_new]
        return new

    def until_alarm(self) -> int | None:
        """Panes until the silence is too long, if it is not yet."""
        last = self.last[-1] + self.length if len(self.last) else self.start
        return int(last + self.idle - self.now) if last + self.idle > self.now else None


def _reduced(silence: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, last, seen = np.empty(0, np.int64), np.empty(0, np.int64), []
        for batch in batches:
            pane, active = batch.column(0).to_numpy(), batch.column(1).to_numpy(zero_copy_only=False)
            if len(pane):
                seen += [pane.min(), pane.max()]
                first, last = join_stretches(np.append(first, pane[active]), np.append(last, pane[active]), silence)
        if seen:
            yield pa.RecordBatch.from_arrays([pa.array(np.append(first, min(seen))), pa.array(np.append(last, max(seen))),
                                              pa.array([True] * len(first) + [False])], ["first", "last", "active"])
    return run


def live_outages(lines: DataFrame, length: int = 300, slide: int = 1, max_idle: int = 1800, timers: bool = True) -> DataFrame:
    """The outages of a stream of log lines (received_at, value): after each change all of them, with ``is_new`` for those
    that need an alarm now, and a row without times. Without ``timers``, only the arrival of lines moves the clock."""
    panes, idle = panes_per_window(length, slide), max_idle // slide + 1

    def update(key: tuple, rows: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        watch = Watch(panes, idle, *state.get) if state.exists else Watch(panes, idle)
        if state.hasTimedOut:
            watch.now += watch.until_alarm() or 0
        else:
            for part in rows:
                watch.see(*(part[name].to_numpy() for name in ("first", "last", "active")))
        new = watch.raise_new()
        state.update((watch.start, watch.now, watch.first.tolist(), watch.last.tolist(), watch.raised))
        if timers and (left := watch.until_alarm()) is not None:
            state.setTimeoutDuration(max(1, left * slide * 1000))
        columns = [pd.to_datetime(pd.Series([None if at is None else at * slide for at in column] + [None], dtype="float64"), unit="s")
                   for column in (zip(*watch.outages()) if new else ([], [], []))]
        yield pd.DataFrame(dict(zip(("last_active", "alarm_at", "ended_at"), columns)) | {"is_new": new + [False]})

    # Each costly step is a projection of its own, so that it runs once per line.
    status = F.when(F.col("_fields") != F.col("value"), F.get(F.split("_fields", "\n", -1), 5)).cast("int")
    reduced = (lines.where("received_at is not null")
               .select(pane_of(F.col("received_at"), slide).alias("pane"), "value", W.rewrite_line(F.col("value")).alias("_fields"))
               .select("pane", status.alias("_status"))
               .select("pane", F.coalesce(F.col("_status").between(200, 299) | F.col("_status").between(500, 599), F.lit(False)).alias("active"))
               .mapInArrow(_reduced(idle + panes - 1), "first long, last long, active boolean"))
    return reduced.withColumn("log", F.lit(0)).groupBy("log").applyInPandasWithState(
        update, f"{OUTAGE}, is_new boolean", "start long, now long, first array<long>, last array<long>, raised array<long>",
        "update", GroupStateTimeout.ProcessingTimeTimeout if timers else GroupStateTimeout.NoTimeout)


def outage_alarm_live_job(lines: DataFrame, out: str, checkpoint: str, length: int = 300, slide: int = 1, max_idle: int = 1800,
                          trigger: dict | None = None, notify: Callable[[list], None] | None = None) -> StreamingQuery:
    """Watch a log and keep its outages in ``out``/outages, with the end of those that are over, and every alarm, once,
    in ``out``/alarms. ``notify`` gets the (last_active, alarm_at) rows of new alarms as soon as they are stored; after a
    failure it may get the last ones again. A bounded run only looks at the times of the lines."""
    trigger = trigger or AVAILABLE_NOW
    table = VersionedTable(lines.sparkSession, f"{out}/outages")

    def publish(batch: DataFrame, batch_id: int) -> None:
        rows = batch.collect()  # a row per outage, and none where nothing has changed
        if rows:
            found = batch.sparkSession.createDataFrame(rows, batch.schema).where("last_active is not null")
            table.replace(found.drop("is_new").coalesce(1), batch_id)
            new = found.where("is_new").select("last_active", "alarm_at")
            overwrite_batch(new.coalesce(1), f"{out}/alarms", batch_id)
            alarms = new.collect()
            if notify and alarms:
                notify(alarms)

    return start_foreach(live_outages(lines, length, slide, max_idle, trigger != AVAILABLE_NOW), publish, checkpoint, trigger,
                         mode="update")


def read_live_outages(spark: SparkSession, out: str) -> DataFrame:
    found = VersionedTable(spark, f"{out}/outages").read()
    return spark.createDataFrame([], OUTAGE) if found is None else found


def read_alarms(spark: SparkSession, out: str) -> DataFrame:
    schema = spark.createDataFrame([], "last_active timestamp, alarm_at timestamp, batch_id long").schema
    return read_or_empty(spark, f"{out}/alarms", schema).select("last_active", "alarm_at")


def outage_alarm_live(spark: SparkSession, data_dir: str, max_idle: int = 1800) -> DataFrame:
    """All outages of the log, the one that still lasts included: (last_active, alarm_at, ended_at)."""
    out, checkpoint = run_dirs(spark, "outage_alarm_live")
    wait(outage_alarm_live_job(stream_table(spark, data_dir, "access_log"), out, checkpoint, max_idle=max_idle))
    return read_live_outages(spark, out)
