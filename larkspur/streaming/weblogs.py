"""Streaming jobs over the web access log.

The source is any stream of (line_id, received_at, value) rows: new Parquet files of the
``access_log`` table (:func:`larkspur.sources.tables.stream_table`), or a message topic
decoded with :func:`larkspur.sources.text.decode_envelopes`. Windows over arrival time use
``received_at``; hourly jobs use the event time inside the line.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from larkspur.functions import weblog as W
from larkspur.operators.sliding import pane_of
from larkspur.plans import weblogs as B
from larkspur.sources.sinks import VersionedTable, overwrite_batch
from larkspur.sources.tables import stream_table
from larkspur.sources.text import decoded
from larkspur.streaming.runner import dealt_out, read_or_empty, run_dirs, start_foreach, wait
from larkspur.streaming.windows import IdleMonitorSink, SlidingWindows

TS = T.TimestampType()
LONG = T.LongType()
STR = T.StringType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


URL_COUNTS = _schema(("window_end", TS), ("url", STR), ("n", LONG))
TOP_URLS = _schema(("window_end", TS), ("rank", T.IntegerType()), ("url", STR), ("n", LONG))
STATUS_COUNTS = _schema(("window_end", TS), ("success", LONG), ("failure", LONG),
                        ("other", LONG))
VERDICTS = _schema(("window_end", TS), ("success", LONG), ("failure", LONG),
                   ("ratio", T.DoubleType()), ("verdict", STR))
OUTAGES = _schema(("last_active", TS), ("alarm_at", TS))


# ----------------------------------------------------------------- sliding windows

def url_windows(length: int = 300, slide: int = 1) -> SlidingWindows:
    """Requests per URL in every sliding window."""
    return SlidingWindows(B.url_rows, ("url",), {"n": F.lit(1)}, URL_COUNTS, length, slide)


def top_url_windows(length: int = 300, slide: int = 1, k: int = 10) -> SlidingWindows:
    """The ``k`` most requested URLs of every sliding window."""
    return SlidingWindows(B.url_rows, ("url",), {"n": F.lit(1)}, TOP_URLS, length, slide, top=k)


def status_windows(length: int = 300, slide: int = 1) -> SlidingWindows:
    """Success / failure / other counts of every sliding window."""
    return SlidingWindows(B.status_rows, (), B.status_measures(), STATUS_COUNTS, length, slide)


def verdict_windows(length: int = 300, slide: int = 1, max_ratio: float = 0.5, min_events: int = 100) -> SlidingWindows:
    """Verdict on the failures of every sliding window."""
    return SlidingWindows(B.status_rows, (), B.status_measures(), VERDICTS, length, slide,
                          shape=lambda windows: B.verdicts(windows, max_ratio, min_events))


def _active(rows: DataFrame, slide: int) -> DataFrame:
    cls = W.status_class(F.col("status").cast("int"))
    return rows.where(cls != "Other").select(pane_of(F.col("received_at"), slide).alias("pane"))


# ----------------------------------------------------------------------- job starters

def idle_alarm_job(lines: DataFrame, out: str, checkpoint: str, length: int = 300,
                   slide: int = 1, max_idle: int = 1800, trigger: dict | None = None,
                   after: Callable[[], None] | None = None) -> StreamingQuery:
    """Outages of the log, kept up to date in ``out``; ``after`` is called after each micro-batch."""
    sink = IdleMonitorSink(out, lambda rows: _active(rows, slide), length, slide, max_idle)

    def handle(batch: DataFrame, batch_id: int) -> None:
        sink(B.status_rows(batch), batch_id)
        if after:
            after()

    return start_foreach(dealt_out(lines), handle, checkpoint, trigger)


def log_alarm_monitor_job(lines: DataFrame, out: str, checkpoint: str, length: int = 300,
                          slide: int = 1, max_ratio: float = 0.5, min_events: int = 100,
                          max_idle: int = 1800, trigger: dict | None = None) -> list[StreamingQuery]:
    """Error-rate alarms and outage alarms, by two queries that progress on their own."""
    errors = verdict_windows(length, slide, max_ratio, min_events)
    return [errors.start(lines, f"{out}/errors", f"{checkpoint}/errors", trigger),
            idle_alarm_job(lines, f"{out}/idle", f"{checkpoint}/idle", length, slide, max_idle, trigger)]


# -------------------------------------------------------------------------- readers

def read_outages(spark: SparkSession, out: str) -> DataFrame:
    return (read_or_empty(spark, f"{out}/outages", OUTAGES).where(F.col("last_active").isNotNull())
            .select("last_active", "alarm_at"))


def read_alerts(lines: DataFrame, out: str, **options) -> DataFrame:
    """All alerts so far, for log lines that are also stored as the table ``lines``. ``options`` are those of
    :func:`verdict_windows`."""
    errors = verdict_windows(**options).up_to_now(lines, f"{out}/errors")
    return B.alerts(errors, read_outages(lines.sparkSession, f"{out}/idle"))


# ------------------------------------------------------------ other streaming jobs

PARSED = _schema(("line_id", LONG), ("received_at", TS), ("ip", STR), ("ts", TS),
                 ("request", STR), ("status", T.IntegerType()), ("bytes", LONG),
                 ("referrer", STR), ("agent", STR))


class _TableWithQuarantine:
    def __init__(self, out: str) -> None:
        self.out = out

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            parsed = B.parse_lines(batch, keep=("line_id", "received_at"), with_ts=True)
            size = F.col("bytes")
            rows = parsed.select(
                "line_id", "received_at", "ip", "ts", "request",
                F.col("status").cast("int").alias("status"),
                F.when(size.rlike(r"\A-?\d+\z"), size.try_cast("bigint")).alias("bytes"),
                "referrer", "agent")
            bad = (batch.where(W.log_parts(F.col("value")).isNull())
                   .select("line_id", "received_at", "value"))
            overwrite_batch(rows, f"{self.out}/parsed", batch_id)
            overwrite_batch(bad, f"{self.out}/quarantine", batch_id)
        finally:
            batch.unpersist()


def log_stream_to_table_job(lines: DataFrame, out: str, checkpoint: str,
                            trigger: dict | None = None) -> StreamingQuery:
    """Parsed typed rows to ``out/parsed``; unparsable lines to ``out/quarantine``."""
    return start_foreach(lines, _TableWithQuarantine(out), checkpoint, trigger)


def read_parsed_table(spark: SparkSession, out: str) -> DataFrame:
    return read_or_empty(spark, f"{out}/parsed", PARSED).select(*PARSED.fieldNames())


def hourly_status_counts_job(lines: DataFrame, out: str, checkpoint: str,
                             trigger: dict | None = None) -> StreamingQuery:
    """Rows per status per event-time hour; no window ever closes, so late lines always
    count. Complete mode: every trigger replaces the whole table."""
    counts = (B.parse_lines(lines, keep=(), with_ts=True).where(F.col("ts").isNotNull())
              .groupBy(B.hour_start(F.col("ts")).alias("window_start"), "status")
              .agg(F.count(F.lit(1)).alias("n"))
              .select("window_start",
                      (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
                      "status", "n"))

    return start_foreach(counts, VersionedTable(lines.sparkSession, out).replace, checkpoint, trigger, mode="complete")


def read_hourly_status_counts(spark: SparkSession, out: str) -> DataFrame:
    found = VersionedTable(spark, out).read()
    return spark.createDataFrame([], HOURLY) if found is None else found


def read_latest_epoch(spark: SparkSession, out: str, schema: T.StructType) -> DataFrame:
    table = read_or_empty(spark, out, T.StructType(schema.fields + [T.StructField("epoch", LONG)]))
    latest = table.agg(F.max("epoch").alias("epoch"))
    return table.join(latest, "epoch").select(*[f for f in schema.fieldNames() if f != "epoch"])


HOURLY = _schema(("window_start", TS), ("window_end", TS), ("status", STR), ("n", LONG))


def hourly_status_counts_bounded_job(lines: DataFrame, out: str, checkpoint: str,
                                     lateness: str = "2 hours", trigger: dict | None = None
                                     ) -> StreamingQuery:
    """Hourly status counts with a lateness allowance: an hour is published once the
    watermark passes its end, then its state is dropped; lines later than the allowance
    are not counted. Appends closed hours to a Parquet table."""
    counts = (B.parse_lines(lines, keep=(), with_ts=True).where(F.col("ts").isNotNull())
              .withWatermark("ts", lateness)
              .groupBy(F.window("ts", "1 hour").alias("w"), "status")
              .agg(F.count(F.lit(1)).alias("n"))
              .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      "status", "n"))
    return (counts.writeStream.outputMode("append").format("parquet")
            .option("path", out).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def requests_per_agent_per_batch_job(lines: DataFrame, out: str, checkpoint: str,
                                     trigger: dict | None = None) -> StreamingQuery:
    """Counts requests per agent with SQL over each micro-batch registered as a view;
    nothing is carried from one batch to the next."""
    def count_batch(batch, batch_id):
        recs = B.records(B.parse_lines(batch, keep=("received_at",)), keep=("received_at",))
        recs.createOrReplaceTempView("log_batch")
        counted = batch.sparkSession.sql(
            "SELECT timestamp_seconds(floor(unix_micros(received_at) / 1000000)) AS batch_start,"
            " agent, count(*) AS n FROM log_batch GROUP BY 1, 2")
        overwrite_batch(counted, out, batch_id)
    return start_foreach(lines, count_batch, checkpoint, trigger or {"availableNow": True})


AGENT_BATCHES = _schema(("batch_start", TS), ("agent", STR), ("n", LONG))


def read_agent_batches(spark: SparkSession, out: str) -> DataFrame:
    """One row per (second, agent); a second split over two micro-batches is summed."""
    rows = read_or_empty(spark, out, AGENT_BATCHES)
    return rows.groupBy("batch_start", "agent").agg(F.sum("n").cast("bigint").alias("n"))


def _latest(rows: DataFrame) -> DataFrame:
    record = F.struct("url", "status", "agent", "received_at", "line_id")
    return rows.groupBy("ip").agg(F.max_by(record, F.struct("received_at", "line_id")).alias("r")).select("ip", "r.*")


class KeyedTable:
    """The latest record per ip, with one stored row for each.

    The table is cut into parts by a hash of the ip, so that a micro-batch only rewrites those with an ip of its own.
    It merges its latest rows into them. A later row is never replaced by an earlier one, so a batch that
    is replayed, or whose rows come late, leaves the same table."""

    def __init__(self, spark: SparkSession, out: str, parts: int = 8) -> None:
        self.spark, self.parts = spark, parts
        self.tables = [VersionedTable(spark, f"{out}/part={part}") for part in range(parts)]

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        recs = B.records_all(batch, keep=("line_id", "received_at")).where(F.col("ip").isNotNull())
        latest = _latest(recs).withColumn("part", F.pmod(F.xxhash64("ip"), F.lit(self.parts))).persist()
        try:
            for part, in latest.select("part").distinct().collect():
                old, new = self.tables[part].read(), latest.where(F.col("part") == part).drop("part")
                self.tables[part].replace(new if old is None else _latest(old.unionByName(new)))
        finally:
            latest.unpersist()

    def read(self) -> DataFrame:
        found = [rows for rows in (table.read() for table in self.tables) if rows is not None]
        rows = reduce(DataFrame.union, found) if found else self.spark.createDataFrame([], KEYED_ROWS)
        return rows.select(*KEYED_ROWS.fieldNames()[:4])


def keyed_request_sink_job(lines: DataFrame, out: str, checkpoint: str,
                           trigger: dict | None = None) -> StreamingQuery:
    """Per client address, the latest request record (arrival time, then line id)."""
    return start_foreach(lines, KeyedTable(lines.sparkSession, out), checkpoint, trigger)


KEYED_ROWS = _schema(("ip", STR), ("url", STR), ("status", T.IntegerType()), ("agent", STR),
                     ("received_at", TS), ("line_id", LONG))


def read_keyed_table(spark: SparkSession, out: str) -> DataFrame:
    return KeyedTable(spark, out).read()


def messages_to_lines(messages: DataFrame, charset: str = "UTF-8") -> DataFrame:
    """Kafka-shaped messages (value bytes, timestamp) as log lines (received_at, value)."""
    return messages.select(F.col("timestamp").alias("received_at"),
                           decoded(F.col("value"), charset).alias("value"))


def stream_kafka(spark: SparkSession, brokers: str, topics: str) -> DataFrame:
    """Subscribe to Kafka topics (needs the Kafka connector on the classpath); offsets are
    kept in the query checkpoint, so a restarted job resumes after the last batch."""
    return (spark.readStream.format("kafka").option("kafka.bootstrap.servers", brokers)
            .option("subscribe", topics).option("startingOffsets", "earliest").load())


# ------------------------------------------- registered runs over a table folder

def _run(spark, data_dir, job_name, start, read):
    out, checkpoint = run_dirs(spark, job_name)
    wait(start(stream_table(spark, data_dir, "access_log"), out, checkpoint))
    return read(spark, out)


def run_windows(stream: DataFrame, table: DataFrame, job: str, windows: SlidingWindows) -> DataFrame:
    """All windows of a stream that has an end and is also stored as a table."""
    out, checkpoint = run_dirs(table.sparkSession, job)
    wait(windows.start(stream, out, checkpoint))
    return windows.up_to_now(table, out)


def _run_windows(spark, data_dir, job, windows):
    return run_windows(stream_table(spark, data_dir, "access_log"), B.access_log(spark, data_dir), job, windows)


def url_sliding_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run_windows(spark, data_dir, "url_sliding_counts", url_windows())


def top_urls_sliding(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run_windows(spark, data_dir, "top_urls_sliding", top_url_windows())


def status_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run_windows(spark, data_dir, "status_window_counts", status_windows())


def error_ratio_alarm(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run_windows(spark, data_dir, "error_ratio_alarm", verdict_windows())


def idle_alarm(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run(spark, data_dir, "idle_alarm", idle_alarm_job, read_outages)


def log_alarm_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    out, checkpoint = run_dirs(spark, "log_alarm_monitor")
    for query in log_alarm_monitor_job(stream_table(spark, data_dir, "access_log"), out, checkpoint):
        wait(query)
    return read_alerts(B.access_log(spark, data_dir), out)


def log_stream_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run(spark, data_dir, "log_stream_to_table", log_stream_to_table_job,
                read_parsed_table)


def hourly_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run(spark, data_dir, "hourly_status_counts", hourly_status_counts_job,
                read_hourly_status_counts)


def hourly_status_counts_bounded_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run(spark, data_dir, "hourly_status_counts_bounded_state",
                hourly_status_counts_bounded_job,
                lambda s, o: read_or_empty(s, o, HOURLY).select(*HOURLY.fieldNames()))


def requests_per_agent_per_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run(spark, data_dir, "requests_per_agent_per_batch",
                requests_per_agent_per_batch_job, read_agent_batches)


def keyed_request_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run(spark, data_dir, "keyed_request_sink", keyed_request_sink_job,
                read_keyed_table)
