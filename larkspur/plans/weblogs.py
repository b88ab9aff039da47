"""Batch jobs over the web access log.

``access_log`` holds one raw combined-format line per row with its delivery offset
(``line_id``) and arrival time (``received_at``). The DataFrame-level functions here are
shared with the streaming jobs in :mod:`larkspur.streaming.weblogs`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larkspur.functions import weblog as W
from larkspur.operators.aggregates import rank_within
from larkspur.operators.sessions import sessions
from larkspur.operators.sliding import idle_gaps, pane_of, sliding_counts, top_sliding
from larkspur.session import work_dir
from larkspur.sources.sinks import write_table
from larkspur.sources.tables import read_table

HOUR = 3600


def access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw log table: (line_id, received_at, value)."""
    return read_table(spark, data_dir, "access_log")


# ---------------------------------------------------------------- DataFrame-level steps

def parse_lines(lines: DataFrame, keep: tuple[str, ...] = ("line_id",),
                with_ts: bool = False) -> DataFrame:
    """Matching lines split into the nine log fields (and the event time ``ts`` when
    ``with_ts``), after the ``keep`` columns.

    Each costly step is its own projection, so it runs once per row: the line regex, the
    split into fields, and the date parse. The fields then come out of an ``inline``
    generator that yields nothing for a non-matching line; later filters on the fields
    cannot be pushed below the generator and so never re-run the regex."""
    staged = (lines.select(*keep, "value", W.rewrite_line(F.col("value")).alias("_r"))
              .select(*keep, F.when(F.col("_r") != F.col("value"), F.split("_r", "\n", -1))
                      .alias("_p")))
    extra = []
    if with_ts:
        staged = staged.select(*keep, "_p", W.log_time(F.get(F.col("_p"), 3)).alias("_ts"))
        extra = [F.col("_ts").alias("ts")]
    record = F.when(F.col("_p").isNotNull(),
                    F.array(F.struct(*W.log_fields(F.col("_p")), *extra)))
    return staged.select(*keep, F.inline(record))


def hour_start(ts) -> F.Column:
    """Start of the UTC calendar hour holding ``ts`` (independent of the session zone)."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / HOUR) * HOUR)


def records(parsed: DataFrame, keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """(keep..., url, status, agent) with the lenient URL rule."""
    return parsed.select(*keep, W.request_url_lenient(F.col("request")).alias("url"),
                         F.col("status").cast("int").alias("status"), "agent")


def records_all(lines: DataFrame, keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """One record per line; lines that do not parse become ('error', 'error', 0, 'error')."""
    ok = F.col("_parts").isNotNull()
    staged = lines.select(*keep, W.log_parts(F.col("value")).alias("_parts"))
    f = dict(zip(W.LOG_FIELDS, [F.get(F.col("_parts"), i) for i in range(9)]))
    return staged.select(
        *keep,
        F.when(ok, F.nullif(f["ip"], F.lit(""))).otherwise(F.lit("error")).alias("ip"),
        F.when(ok, W.request_url_lenient(f["request"])).otherwise(F.lit("error")).alias("url"),
        F.when(ok, f["status"].cast("int")).otherwise(F.lit(0)).alias("status"),
        F.when(ok, f["agent"]).otherwise(F.lit("error")).alias("agent"))


def status_measures() -> dict:
    cls = W.status_class(F.col("status").cast("int"))
    return {"success": (cls == "Success").cast("int"),
            "failure": (cls == "Failure").cast("int"),
            "other": (cls == "Other").cast("int")}


def verdicts(counts: DataFrame, max_ratio: float = 0.5, min_events: int = 100,
             keep: tuple[str, ...] = ()) -> DataFrame:
    """Add ratio (failure / success, null without successes) and the verdict."""
    s, f = F.col("success"), F.col("failure")
    return counts.select(
        "window_end", "success", "failure", *keep,
        F.when(s == 0, F.lit(None).cast("double")).otherwise(f.cast("double") / s).alias("ratio"),
        F.when(s + f <= min_events, "insufficient")
        .when(f > F.lit(max_ratio) * s, "alarm").otherwise("ok").alias("verdict"))


def alerts(verdict_rows: DataFrame, outages: DataFrame) -> DataFrame:
    """Error-rate alarms and outage alarms as one alert list."""
    errors = (verdict_rows.where(F.col("verdict") == "alarm")
              .select(F.col("window_end").alias("alert_at"), F.lit("errors").alias("kind"),
                      "success", "failure"))
    idle = outages.select(F.col("alarm_at").alias("alert_at"), F.lit("idle").alias("kind"),
                          F.lit(0).cast("bigint").alias("success"),
                          F.lit(0).cast("bigint").alias("failure"))
    return errors.unionByName(idle)


def hourly_top(rows: DataFrame, k: int, count_col: str) -> DataFrame:
    """Top ``k`` urls per event-time hour (count desc, url asc). Rows without a time or
    url are grouped and then dropped, which costs one group instead of a second pass."""
    counts = (rows.groupBy(hour_start(F.col("ts")).alias("window_start"), "url")
              .agg(F.count(F.lit(1)).alias(count_col))
              .where(F.col("window_start").isNotNull() & F.col("url").isNotNull()))
    ranked = rank_within(counts, ["window_start"], [F.desc(count_col), F.asc("url")], k)
    return ranked.select("window_start", F.col("rank").cast("int"), "url", count_col)


# ---------------------------------------------------------------------------- jobs

def access_log_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nine fields of every fully matching line."""
    return parse_lines(access_log(spark, data_dir))


def access_log_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event time of every parsed line, zone discarded; null for non-canonical dates."""
    return parse_lines(access_log(spark, data_dir), with_ts=True).select("line_id", "ts")


def request_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """URL of every parsed line whose request is exactly method, path and protocol."""
    return (access_log_parse(spark, data_dir)
            .select("line_id", W.request_url_strict(F.col("request")).alias("url"))
            .where(F.col("url").isNotNull()))


def request_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """(line_id, url, status, agent) of every parsed line, '[error]' for odd requests."""
    return records(access_log_parse(spark, data_dir))


def request_records_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """A record for every line, the sentinel for lines that do not parse."""
    return records_all(access_log(spark, data_dir))


def status_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Success / Failure / Other of every parsed line."""
    status = F.col("status").cast("int")
    return access_log_parse(spark, data_dir).select(
        "line_id", status.alias("status"), W.status_class(status).alias("status_class"))


def client_request_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed requests per client address (no address: ip null)."""
    return (access_log_parse(spark, data_dir).groupBy("ip")
            .agg(F.count(F.lit(1)).alias("n")))


def agent_request_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed requests per user agent."""
    return (request_records(spark, data_dir).groupBy("agent")
            .agg(F.count(F.lit(1)).alias("n")))


def hourly_top_urls(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most requested URLs (strict URL rule) per event-time hour."""
    parsed = parse_lines(access_log(spark, data_dir), keep=(), with_ts=True)
    rows = parsed.select("ts", W.request_url_strict(F.col("request")).alias("url"))
    return hourly_top(rows, k, "n")


def failing_urls_hourly(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` URLs with most 5xx responses per event-time hour."""
    parsed = parse_lines(access_log(spark, data_dir), keep=(), with_ts=True)
    rows = (parsed.where(F.col("status").cast("int").between(500, 599))
            .select("ts", W.request_url_strict(F.col("request")).alias("url")))
    return hourly_top(rows, k, "failures")


def hourly_status_counts_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per status string per event-time hour (batch form of the streaming job)."""
    parsed = parse_lines(access_log(spark, data_dir), keep=(), with_ts=True)
    return (parsed.where(F.col("ts").isNotNull())
            .groupBy(hour_start(F.col("ts")).alias("window_start"), "status")
            .agg(F.count(F.lit(1)).alias("n"))
            .select("window_start",
                    (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
                    "status", "n"))


def visitor_sessions(spark: SparkSession, data_dir: str, gap: int = 1800) -> DataFrame:
    """Visits of each client address: requests with at most ``gap`` seconds of silence between them, by
    event time, with the page where the visit began and the one where it ended. Repeated deliveries count once."""
    parsed = parse_lines(access_log(spark, data_dir), with_ts=True).where(F.col("ip").isNotNull() & F.col("ts").isNotNull())
    requests = parsed.select("ip", F.unix_seconds("ts").alias("at"), "line_id", W.request_url_lenient(F.col("request")).alias("url"))
    return sessions(requests, "ip", "at", "line_id", "url", gap).select(
        "ip", F.timestamp_seconds("started").alias("started_at"), F.timestamp_seconds("ended").alias("ended_at"),
        F.col("events").alias("requests"), F.col("first").alias("first_url"), F.col("last").alias("last_url"))


def site_report_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests, bytes sent, server failures, visitors (addresses), first-time visitors and visits of every UTC day.

    Lines count on the day of their event time, whenever they arrive, and repeated deliveries once. A visit
    counts on the day it began. The log is parsed once: its few fields needed here are stored, then summed up per
    address and day, so that a busy address costs no more than any other."""
    def day_of(seconds):
        return F.date_from_unix_date(F.floor(seconds / 86_400).cast("int"))

    size = F.coalesce(F.when(F.col("bytes").rlike(r"\A-?\d+\z"), F.col("bytes").try_cast("bigint")), F.lit(0))
    parsed = parse_lines(access_log(spark, data_dir), with_ts=True).where(F.col("ts").isNotNull())
    requests = write_table(
        parsed.select("line_id", "ip", F.unix_seconds("ts").alias("at"), size.alias("bytes"),
                      F.coalesce(F.col("status").try_cast("int").between(500, 599), F.lit(False)).cast("int").alias("failed"))
        .dropDuplicates(["line_id"]), work_dir(spark, "site_report_daily"))
    by_address = (requests.groupBy(day_of(F.col("at")).alias("day"), "ip")
                  .agg(F.count("*").alias("requests"), F.sum("bytes").alias("bytes"), F.sum("failed").alias("failures"))
                  .withColumn("first_day", F.min("day").over(Window.partitionBy("ip"))))
    days = by_address.groupBy("day").agg(
        *(F.sum(name).alias(name) for name in ("requests", "bytes", "failures")), F.count("ip").alias("visitors"),
        F.count(F.when(F.col("day") == F.col("first_day"), F.col("ip"))).alias("new_visitors"))
    visits = (sessions(requests.where(F.col("ip").isNotNull()).withColumn("page", F.lit("")), "ip", "at", "line_id", "page")
              .groupBy(day_of(F.col("started")).alias("day")).agg(F.count("*").alias("visits")))
    return days.join(visits, "day", "left").withColumn("visits", F.coalesce("visits", F.lit(0)))


# ------------------------------------------------ sliding windows over arrival time

def url_rows(lines: DataFrame) -> DataFrame:
    """(received_at, url) of parsed lines with a strict URL."""
    return (parse_lines(lines, keep=("received_at",))
            .select("received_at", W.request_url_strict(F.col("request")).alias("url"))
            .where(F.col("url").isNotNull()))


def status_rows(lines: DataFrame) -> DataFrame:
    return parse_lines(lines, keep=("received_at",)).select("received_at", "status")


def url_sliding_counts(spark: SparkSession, data_dir: str, length: int = 300, slide: int = 1
                       ) -> DataFrame:
    """Requests per URL in every sliding window (batch form)."""
    return (sliding_counts(url_rows(access_log(spark, data_dir)), "received_at", ["url"],
                           length, slide)
            .select("window_end", "url", "n"))


def top_urls_sliding(spark: SparkSession, data_dir: str, length: int = 300, slide: int = 1,
                     k: int = 10) -> DataFrame:
    """Top ``k`` URLs of every sliding window (batch form)."""
    return (top_sliding(url_rows(access_log(spark, data_dir)), "received_at", ["url"], k, length, slide)
            .select("window_end", "rank", "url", "n"))


def status_window_counts(spark: SparkSession, data_dir: str, length: int = 300,
                         slide: int = 1) -> DataFrame:
    """Success / failure / other counts of every sliding window (batch form)."""
    return (sliding_counts(status_rows(access_log(spark, data_dir)), "received_at", [],
                           length, slide, status_measures())
            .select("window_end", "success", "failure", "other"))


def error_ratio_alarm(spark: SparkSession, data_dir: str, length: int = 300, slide: int = 1,
                      max_ratio: float = 0.5, min_events: int = 100) -> DataFrame:
    """Verdict of every sliding window (batch form)."""
    return verdicts(status_window_counts(spark, data_dir, length, slide), max_ratio,
                    min_events)


def active_panes(lines: DataFrame, slide: int) -> DataFrame:
    """Panes holding at least one Success or Failure request."""
    cls = W.status_class(F.col("status").cast("int"))
    return (status_rows(lines).where(cls != "Other")
            .select(pane_of(F.col("received_at"), slide).alias("pane")).distinct())


def idle_alarm(spark: SparkSession, data_dir: str, length: int = 300, slide: int = 1,
               max_idle: int = 1800) -> DataFrame:
    """One alarm per outage between active windows (batch form)."""
    return idle_gaps(active_panes(access_log(spark, data_dir), slide), length, slide, max_idle)


def idle_alarm_replay(spark: SparkSession, data_dir: str, start: int, end: int,
                      length: int = 300, slide: int = 1, max_idle: int = 1800) -> DataFrame:
    """Outage alarms over ``(start, end]`` (epoch seconds), silence at either end included."""
    return idle_gaps(active_panes(access_log(spark, data_dir), slide), length, slide, max_idle,
                     start=start, end=end)


def log_alarm_monitor(spark: SparkSession, data_dir: str, length: int = 300, slide: int = 1,
                      max_ratio: float = 0.5, min_events: int = 100, max_idle: int = 1800
                      ) -> DataFrame:
    """Every error-rate and outage alert (batch form)."""
    return alerts(error_ratio_alarm(spark, data_dir, length, slide, max_ratio, min_events),
                  idle_alarm(spark, data_dir, length, slide, max_idle))


def arrival_day_bounds(spark: SparkSession, data_dir: str) -> tuple[int, int]:
    """(start, end) epoch seconds of the complete UTC days of arrivals: from the midnight
    starting the first arrival's day to the midnight starting the last arrival's day (the
    last, partial day is left to the live monitor). A log within one day gives that day."""
    row = access_log(spark, data_dir).agg(
        F.min(F.unix_seconds("received_at")).alias("lo"),
        F.max(F.unix_seconds("received_at")).alias("hi")).first()
    day = 86_400
    start, end = (row["lo"] // day) * day, (row["hi"] // day) * day
    return start, max(end, start + day)


def idle_alarm_replay_over_log(spark: SparkSession, data_dir: str, max_idle: int = 1800
                               ) -> DataFrame:
    """Replay over the complete UTC days of the log's arrivals."""
    start, end = arrival_day_bounds(spark, data_dir)
    return idle_alarm_replay(spark, data_dir, start, end, max_idle=max_idle)

