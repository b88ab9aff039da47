"""Messages about alerts, at most one per kind in a stated time.

A monitor may raise an alert every second while a fault lasts. The first one is sent; later ones are held back and
counted until the gap has passed. What was sent is stored, and the next alert is judged by it, so that a job that was
stopped goes on where it was."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from larkspur.plans import weblogs as B
from larkspur.session import work_dir
from larkspur.sources.sinks import VersionedTable, write_table
from larkspur.sources.tables import stream_table
from larkspur.streaming.runner import run_dirs, wait
from larkspur.streaming.weblogs import idle_alarm_job, read_outages, verdict_windows

ALERT = "alert_at timestamp, kind string, success long, failure long"
KINDS = ("errors", "idle")


def spaced(alerts: DataFrame, min_gap: int = 1800) -> DataFrame:
    """The first alert of every kind, and each later one at least ``min_gap`` seconds after the last one kept.

    An alert after such a silence is always kept, so a fault, the alerts between two silences, can be judged without
    those before it. Faults that start on one day are judged together."""
    gap = min_gap * 1_000_000
    order = Window.partitionBy("kind").orderBy("at")
    timed = alerts.select(F.unix_micros("alert_at").alias("at"), "kind", "success", "failure")
    starts = timed.withColumn("start", F.when(F.coalesce(F.col("at") - F.lag("at").over(order) >= gap, F.lit(True)), F.col("at")))
    began = F.max("start").over(order.rowsBetween(Window.unboundedPreceding, 0))
    faults = starts.withColumn("day", F.floor(began / 86_400_000_000)).drop("start")

    def keep(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("at", kind="stable")
        at, kept, i = rows["at"].to_numpy(), [], 0
        while i < len(at):
            kept.append(i)
            i = max(i + 1, int(np.searchsorted(at, at[i] + gap)))
        return rows.iloc[kept]

    return (faults.groupBy("kind", "day").applyInPandas(keep, faults.schema)
            .select(F.timestamp_micros("at").alias("alert_at"), "kind", "success", "failure"))


def with_held_back(sent: DataFrame, alerts: DataFrame) -> DataFrame:
    """The alerts sent, each with the number of alerts of its kind held back until the next one was sent."""
    order = Window.partitionBy("kind").orderBy("alert_at", F.desc("is_sent"))
    others = alerts.join(sent.select("alert_at", "kind"), ["alert_at", "kind"], "left_anti")
    rows = sent.withColumn("is_sent", F.lit(1)).unionByName(others.withColumn("is_sent", F.lit(0)))
    # Alerts that late lines have put before the first message count with it.
    number = F.greatest(F.sum("is_sent").over(order.rowsBetween(Window.unboundedPreceding, 0)), F.lit(1))
    message = F.max(F.when(F.col("is_sent") == 1, F.struct("alert_at", "success", "failure")))
    return (rows.withColumn("number", number).groupBy("kind", "number")
            .agg(message.alias("m"), F.count(F.when(F.col("is_sent") == 0, 1)).alias("held_back"))
            .select(F.col("m.alert_at").alias("sent_at"), "kind", "m.success", "m.failure", "held_back"))


class Messenger:
    """Sends the alerts of one kind, and keeps what it has sent as a table in ``path``.

    A message is stored before ``notify`` gets it, as a row (alert_at, kind, success, failure), and never sent again."""

    def __init__(self, spark: SparkSession, path: str, min_gap: int = 1800, notify: Callable[[list], None] | None = None) -> None:
        self.spark, self.table, self.min_gap, self.notify = spark, VersionedTable(spark, path), min_gap, notify

    def sent(self) -> DataFrame:
        found = self.table.read()
        return self.spark.createDataFrame([], ALERT) if found is None else found

    def send(self, alerts: DataFrame) -> None:
        """Send what is due of all ``alerts`` so far."""
        sent = self.sent()
        last = sent.agg(F.max(F.unix_micros("alert_at"))).first()[0]
        if last is not None:
            alerts = alerts.where(F.col("alert_at") >= F.timestamp_micros(F.lit(last + self.min_gap * 1_000_000)))
            if self.min_gap == 0:
                alerts = alerts.join(sent, ["alert_at", "kind"], "left_anti").select(*sent.columns)
        new = spaced(alerts, self.min_gap).orderBy("alert_at").collect()  # at most one row per gap
        if new:
            self.table.replace(sent.unionByName(self.spark.createDataFrame(new, ALERT)).coalesce(1))
            if self.notify:
                self.notify(new)


def _errors(windows: DataFrame) -> DataFrame:
    return B.alerts(windows, windows.sparkSession.createDataFrame([], "alarm_at timestamp"))


def _idle(spark: SparkSession, out: str) -> DataFrame:
    return B.alerts(spark.createDataFrame([], "window_end timestamp, verdict string, success long, failure long"), read_outages(spark, out))


def messengers(spark: SparkSession, out: str, min_gap: int = 1800, notify: Callable[[list], None] | None = None) -> dict[str, Messenger]:
    return {kind: Messenger(spark, f"{out}/messages/{kind}", min_gap, notify) for kind in KINDS}


def alarm_notifications_job(lines: DataFrame, out: str, checkpoint: str, min_gap: int = 1800, trigger: dict | None = None,
                            notify: Callable[[list], None] | None = None) -> list[StreamingQuery]:
    """Watch a stream of log lines for errors and outages, by one query each, and send messages after every micro-batch."""
    spark, windows = lines.sparkSession, verdict_windows()
    by_kind = messengers(spark, out, min_gap, notify)
    return [windows.start(lines, f"{out}/errors", f"{checkpoint}/errors", trigger,
                          after=lambda: by_kind["errors"].send(_errors(windows.published(spark, f"{out}/errors")))),
            idle_alarm_job(lines, f"{out}/idle", f"{checkpoint}/idle", trigger=trigger,
                           after=lambda: by_kind["idle"].send(_idle(spark, f"{out}/idle")))]


def read_messages(lines: DataFrame, out: str, min_gap: int = 1800) -> DataFrame:
    """All messages about a stream that has ended and is also stored as the table ``lines``: (sent_at, kind, success, failure,
    held_back). Sends those about its last minutes, whose windows were still open."""
    spark = lines.sparkSession
    errors = write_table(_errors(verdict_windows().up_to_now(lines, f"{out}/errors")), work_dir(spark, "alarm_notifications"))
    alerts = {"errors": errors, "idle": _idle(spark, f"{out}/idle")}
    by_kind = messengers(spark, out, min_gap)
    for kind in KINDS:
        by_kind[kind].send(alerts[kind])
    errors, idle = (with_held_back(by_kind[kind].sent(), alerts[kind]) for kind in KINDS)
    return errors.unionByName(idle)


def alarm_notifications(spark: SparkSession, data_dir: str, min_gap: int = 1800) -> DataFrame:
    """The messages about errors and outages of the log, with the number of alerts that each stands for."""
    out, checkpoint = run_dirs(spark, "alarm_notifications")
    for query in alarm_notifications_job(stream_table(spark, data_dir, "access_log"), out, checkpoint, min_gap):
        wait(query)
    return read_messages(B.access_log(spark, data_dir), out, min_gap)
