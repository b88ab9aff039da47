import datetime as dt
import re
from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from larkspur.functions import weblog as W
from larkspur.plans import weblogs

GOOD = '1.2.3.4 - - [29/Nov/2015:03:50:05 +0200] "GET /a HTTP/1.1" 200 - "-" "ua"'


def _lines(spark, values):
    return spark.createDataFrame([(i, dt.datetime(2026, 3, 2), v) for i, v in enumerate(values)],
                                 "line_id bigint, received_at timestamp, value string")


def test_parse_accepts_and_rejects(spark):
    values = [GOOD,
              GOOD.replace("1.2.3.4", "host.example"),
              GOOD.replace("1.2.3.4", "::1"),
              GOOD + " x",
              GOOD[len("1.2.3.4"):],
              GOOD[:40],
              ""]
    parsed = {r.line_id: r for r in weblogs.parse_lines(_lines(spark, values)).collect()}
    assert set(parsed) == {0, 4}
    assert parsed[0].ip == "1.2.3.4" and parsed[0].date_time == "[29/Nov/2015:03:50:05 +0200]"
    assert parsed[0].request == "GET /a HTTP/1.1" and parsed[0].bytes == "-"
    assert parsed[4].ip is None


def test_records_all_gives_sentinel(spark):
    got = {r.line_id: tuple(r)[1:] for r in weblogs.records_all(
        _lines(spark, [GOOD, GOOD + " x"])).collect()}
    assert got == {0: ("1.2.3.4", "/a", 200, "ua"), 1: ("error", "error", 0, "error")}


def test_log_time_discards_zone_and_rejects_bad_dates(spark):
    df = spark.createDataFrame([(s,) for s in [
        "[29/Nov/2015:03:50:05 +0200]", "[31/Feb/2026:01:00:00 +0000]",
        "[1/Nov/2015:03:50:05 +0000]", "[29/nov/2015:03:50:05 +0000]",
        "[29/Nov/2015:24:00:00 +0000]", "[29/Nov/2015:03:50:05]"]], "d string")
    got = [r[0] for r in df.select(W.log_time(F.col("d"))).collect()]
    assert got[0] == dt.datetime(2015, 11, 29, 3, 50, 5)
    assert got[1:] == [None] * 5


def test_url_rules(spark):
    df = spark.createDataFrame([(s,) for s in ["GET /a HTTP/1.1", "GET /a", "-",
                                               "GET /x y HTTP/1.1", "GET /a HTTP/1.1  ", ""]],
                               "r string")
    got = df.select(W.request_url_strict(F.col("r")), W.request_url_lenient(F.col("r"))).collect()
    assert [tuple(r) for r in got] == [("/a", "/a"), (None, "/a"), (None, "[error]"),
                                       (None, "/x"), ("/a", "/a"), (None, "[error]")]


def test_status_classes(spark):
    df = spark.createDataFrame([(s,) for s in [199, 200, 299, 404, 500, 599, 600]], "s int")
    got = [r[0] for r in df.select(W.status_class(F.col("s"))).collect()]
    assert got == ["Other", "Success", "Success", "Other", "Failure", "Failure", "Other"]


PATTERN = re.compile(r'(\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3})? (\S+) (\S+) (\[.+?\]) "(.*?)" '
                     r'(\d{3}) (\S+) "(.*?)" "(.*?)"')


def test_parse_matches_python_regex_on_odd_rows(spark, data_root):
    path = f"{data_root}/odd"
    expected = Counter()
    for r in pq.read_table(f"{path}/access_log.parquet").to_pylist():
        m = PATTERN.fullmatch(r["value"])
        if m:
            expected[(r["line_id"], *m.groups())] += 1
    got = Counter(map(tuple, weblogs.access_log_parse(spark, path).collect()))
    assert got == expected
    counts = weblogs.client_request_counts(spark, path)
    assert counts.agg(F.sum("n")).first()[0] == sum(expected.values())


def test_hourly_top_urls_ranks(spark, small_dir):
    top = weblogs.hourly_top_urls(spark, small_dir).collect()
    by_hour = {}
    for r in top:
        by_hour.setdefault(r.window_start, []).append(r)
    for hour_rows in by_hour.values():
        hour_rows.sort(key=lambda r: r.rank)
        assert [r.rank for r in hour_rows] == list(range(1, len(hour_rows) + 1))
        keys = [(-r.n, r.url) for r in hour_rows]
        assert keys == sorted(keys)
