"""Streaming jobs: results equal the batch form, across a stop and restart, and replayed
micro-batches leave the sinks unchanged."""

import datetime as dt
import time
from collections import Counter

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from larkspur.operators.sliding import idle_gaps, sliding_counts
from larkspur.plans import posts as post_jobs
from larkspur.plans import weblogs
from larkspur.sources.tables import stream_table
from larkspur.streaming import posts as P
from larkspur.streaming import weblogs as S
from larkspur.streaming.runner import read_or_empty, wait
from larkspur.streaming.windows import IdleMonitorSink


def _split(src_dir, dst_dir, table, time_col):
    data = pq.read_table(f"{src_dir}/{table}.parquet")
    times = data.column(time_col)
    cut = pc.min_max(times)["min"].value + (pc.min_max(times)["max"].value
                                            - pc.min_max(times)["min"].value) // 2
    first = data.filter(pc.less(pc.cast(times, "int64"), cut))
    second = data.filter(pc.greater_equal(pc.cast(times, "int64"), cut))
    pq.write_table(first, f"{dst_dir}/{table}.parquet")
    return second


def _two_runs(spark, tmp_path, small_dir, table, time_col, start, read):
    """Run a job over the first half of a table, and again when the rest has arrived. ``read`` takes (table, out)."""
    src = tmp_path / "src"
    src.mkdir()
    rest = _split(small_dir, src, table, time_col)
    out, checkpoint = str(tmp_path / "out"), str(tmp_path / "checkpoint")
    for run in range(2):
        if run:
            pq.write_table(rest, f"{src}/{table}-2.parquet")
        queries = start(stream_table(spark, str(src), table), out, checkpoint)
        for query in queries if isinstance(queries, list) else [queries]:
            wait(query)
    return read(spark.read.parquet(str(src)), out)


def _same(a, b):
    assert Counter(map(tuple, a.collect())) == Counter(map(tuple, b.collect()))


@pytest.mark.parametrize("windows,batch", [(S.url_windows, weblogs.url_sliding_counts),
                                           (S.top_url_windows, weblogs.top_urls_sliding),
                                           (S.status_windows, weblogs.status_window_counts),
                                           (S.verdict_windows, weblogs.error_ratio_alarm)])
def test_windows_resume_to_batch_result(spark, tmp_path, small_dir, windows, batch):
    got = _two_runs(spark, tmp_path, small_dir, "access_log", "received_at", windows().start, windows().up_to_now)
    _same(got, batch(spark, small_dir))


@pytest.mark.parametrize("start,read,batch", [
    (S.idle_alarm_job, lambda t, o: S.read_outages(t.sparkSession, o), weblogs.idle_alarm),
    (S.log_alarm_monitor_job, S.read_alerts, weblogs.log_alarm_monitor),
    (S.hourly_status_counts_job, lambda t, o: S.read_hourly_status_counts(t.sparkSession, o),
     weblogs.hourly_status_counts_batch),
])
def test_log_stream_resumes_to_batch_result(spark, tmp_path, small_dir, start, read, batch):
    got = _two_runs(spark, tmp_path, small_dir, "access_log", "received_at", start, read)
    _same(got, batch(spark, small_dir))


def test_log_table_and_keyed_sink_resume(spark, tmp_path, small_dir):
    (tmp_path / "a").mkdir()
    got = _two_runs(spark, tmp_path / "a", small_dir, "access_log", "received_at",
                    S.log_stream_to_table_job, lambda t, o: S.read_parsed_table(spark, o))
    assert got.count() == weblogs.access_log_parse(spark, small_dir).count()
    (tmp_path / "b").mkdir()
    keyed = _two_runs(spark, tmp_path / "b", small_dir, "access_log", "received_at",
                      S.keyed_request_sink_job, lambda t, o: S.read_keyed_table(spark, o))
    once = S.keyed_request_sink(spark, small_dir)
    _same(keyed, once)


def test_post_streams_resume(spark, tmp_path, small_dir):
    (tmp_path / "a").mkdir()
    totals = _two_runs(spark, tmp_path / "a", small_dir, "posts", "received_at",
                       P.running_post_length_job,
                       lambda t, o: S.read_latest_epoch(spark, o, P.LENGTHS))
    _same(totals, post_jobs.running_post_length_batch(spark, small_dir))
    (tmp_path / "b").mkdir()
    tags = _two_runs(spark, tmp_path / "b", small_dir, "posts", "received_at",
                     P.top_tag_windows().start, P.top_tag_windows().up_to_now)
    _same(tags, post_jobs.top_hashtags_sliding(spark, small_dir))
    (tmp_path / "c").mkdir()
    digests = _two_runs(spark, tmp_path / "c", small_dir, "posts", "received_at",
                        P.tagged_post_digests_job, lambda t, o: P.read_digest_folders(spark, o))
    _same(digests, post_jobs.digests(spark.read.parquet(f"{small_dir}/posts.parquet")))


def test_replayed_batches_change_nothing(spark, tmp_path, small_dir):
    lines = spark.read.parquet(f"{small_dir}/access_log.parquet")
    keyed = S.KeyedTable(spark, str(tmp_path / "keyed"))
    first_half = lines.where("received_at < timestamp'2026-03-03 12:00:00'")
    keyed(first_half, 0)
    keyed(lines, 1)
    before = Counter(map(tuple, S.read_keyed_table(spark, str(tmp_path / "keyed")).collect()))
    keyed(lines, 1)
    after = Counter(map(tuple, S.read_keyed_table(spark, str(tmp_path / "keyed")).collect()))
    assert before == after
    assert before == Counter(map(tuple, S.keyed_request_sink(spark, small_dir).collect()))
    assert max(Counter(ip for ip, *_ in before).values()) == 1
    late = S.KeyedTable(spark, str(tmp_path / "keyed"))  # after a restart, with rows older than the stored ones
    late(first_half, 2)
    assert before == Counter(map(tuple, late.read().collect()))


def test_capture_stops_after_limit(spark, small_dir):
    saved = P.capture_tagged_posts_until(spark, small_dir, limit=20).collect()
    per_second = Counter(r.batch_start for r in saved)
    seconds = sorted(per_second)
    assert sum(per_second[s] for s in seconds[:-1]) <= 20 < len(saved)


def test_text_folder_stream_and_publish(spark, tmp_path):
    from larkspur.sources.streams import publish, stream_lines
    src = tmp_path / "lines"
    src.mkdir()
    (src / "a.txt").write_text("one\ntwo\n")
    lines = stream_lines(spark, path=str(src))
    query = publish(lines.select("value"), sink="parquet", mode="append",
                    checkpoint=str(tmp_path / "ck"), trigger={"availableNow": True},
                    path=str(tmp_path / "out"))
    wait(query)
    assert sorted(r.value for r in spark.read.parquet(str(tmp_path / "out")).collect()) == \
        ["one", "two"]


def test_only_complete_windows_are_published(spark, tmp_path, small_dir):
    lines = spark.read.parquet(f"{small_dir}/access_log.parquet")
    out, windows = str(tmp_path / "out"), S.top_url_windows()
    wait(windows.start(stream_table(spark, small_dir, "access_log"), out, str(tmp_path / "ck")))
    last_arrival = lines.agg(F.max("received_at")).first()[0]
    ends = windows.published(spark, out).agg(F.max("window_end")).first()[0]
    everything = weblogs.top_urls_sliding(spark, small_dir).persist()
    assert ends <= last_arrival
    assert everything.where(F.col("window_end").between(ends, last_arrival - dt.timedelta(seconds=120))
                            & (F.col("window_end") > ends)).count() == 0
    _same(windows.published(spark, out), everything.where(F.col("window_end") <= ends))
    _same(windows.up_to_now(lines, out), everything)


def _posts_table(rows):
    """A posts table in the declared schema from (post_id, received_at, text, tags)."""
    import pyarrow as pa
    return pa.table({
        "post_id": pa.array([r[0] for r in rows], pa.int64()),
        "user_id": pa.array([1] * len(rows), pa.int64()),
        "created_at": pa.array([r[1] for r in rows], pa.timestamp("us", tz="UTC")),
        "received_at": pa.array([r[1] for r in rows], pa.timestamp("us", tz="UTC")),
        "lang": pa.array(["en"] * len(rows)),
        "text": pa.array([r[2] for r in rows]),
        "hashtags": pa.array([r[3] for r in rows], pa.list_(pa.string())),
        "geo": pa.array([None] * len(rows),
                        pa.struct([("lat", pa.float64()), ("lon", pa.float64())])),
    })


def test_running_length_published_per_batch(spark, tmp_path):
    t0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    src = tmp_path / "src"
    src.mkdir()
    # Made-up posts: two texts of length 3 and 4, later one of length 10.
    pq.write_table(_posts_table([(1, t0, "abc", []), (2, t0, "abcd", [])]),
                   f"{src}/posts.parquet")
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    wait(P.running_post_length_job(stream_table(spark, str(src), "posts"), out, ck))
    pq.write_table(_posts_table([(3, t0, "0123456789", [])]), f"{src}/posts-2.parquet")
    wait(P.running_post_length_job(stream_table(spark, str(src), "posts"), out, ck))
    epochs = sorted((r.epoch, r.posts, r.chars, r.mean) for r in spark.read.parquet(out).collect())
    assert [e[1:] for e in epochs] == [(2, 7, 3), (3, 17, 5)]


def test_capture_overshoots_by_whole_batches(spark, tmp_path):
    t0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    rows, pid = [], 0
    # Made-up tagged posts: 60, 0, 40, 5 and 7 in five consecutive arrival seconds.
    for second, count in enumerate([60, 0, 40, 5, 7]):
        for _ in range(count):
            rows.append((pid, t0 + dt.timedelta(seconds=second), "text", ["t"]))
            pid += 1
    src = tmp_path / "src"
    src.mkdir()
    pq.write_table(_posts_table(rows), f"{src}/posts.parquet")
    query, flag = P.capture_tagged_posts_until_job(stream_table(spark, str(src), "posts"),
                                                   str(tmp_path / "out"), str(tmp_path / "ck"))
    wait(query, stop_when=flag)
    saved = P.read_digest_folders(spark, str(tmp_path / "out" / "archive")).collect()
    assert len(saved) == 105
    assert len({r.batch_start for r in saved}) == 3


def _log_table(rows):
    """An access_log table from (line_id, received_at, event time) with made-up lines."""
    import pyarrow as pa
    lines = [f'10.0.0.1 - - [{t:%d/%b/%Y:%H:%M:%S} +0000] "GET /p HTTP/1.1" 200 1 "-" "ua"'
             for _, _, t in rows]
    return pa.table({
        "line_id": pa.array([r[0] for r in rows], pa.int64()),
        "received_at": pa.array([r[1] for r in rows], pa.timestamp("us", tz="UTC")),
        "value": pa.array(lines),
    })


def test_bounded_state_drops_lines_later_than_allowance(spark, tmp_path):
    t0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    hour = dt.timedelta(hours=1)
    src = tmp_path / "src"
    src.mkdir()
    # Made-up log: lines in hours 0 and 1, then one in hour 6 moves the watermark on.
    pq.write_table(_log_table([(0, t0, t0), (1, t0 + hour, t0 + hour),
                               (2, t0 + 6 * hour, t0 + 6 * hour)]), f"{src}/access_log.parquet")
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    lines = stream_table(spark, str(src), "access_log")
    wait(S.hourly_status_counts_bounded_job(lines, out, ck, lateness="2 hours"))
    # A line for hour 0 arriving now is beyond the two-hour allowance.
    pq.write_table(_log_table([(3, t0 + 6 * hour, t0)]), f"{src}/access_log-2.parquet")
    lines = stream_table(spark, str(src), "access_log")
    wait(S.hourly_status_counts_bounded_job(lines, out, ck, lateness="2 hours"))
    got = sorted((r.window_start.replace(tzinfo=None), r.n)
                 for r in read_or_empty(spark, out, S.HOURLY).collect())
    naive = t0.replace(tzinfo=None)
    assert got == [(naive, 1), (naive + hour, 1)]


@pytest.mark.parametrize("batches", [[[20_000], [0, 9000]], [[0, 5000], [1500, 3000]],
                                     [[200_000, 0], [90_000], [], [89_000, 400_000], [1]]])
def test_outages_do_not_depend_on_arrival_order(spark, tmp_path, batches):
    sink = IdleMonitorSink(str(tmp_path), lambda rows: rows)
    frames = [spark.createDataFrame([(p,) for p in panes], "pane long") for panes in batches]
    for batch_id, frame in [*enumerate(frames), (len(frames) - 1, frames[-1])]:  # the last one twice
        sink(frame, batch_id)
    everything = spark.createDataFrame([(p,) for panes in batches for p in panes], "pane long")
    _same(S.read_outages(spark, str(tmp_path)), idle_gaps(everything, 300, 1, 1800))


@pytest.mark.parametrize("length, slide", [(300, 1), (10, 2), (60, 60), (21, 3)])
def test_windows_of_many_small_batches(spark, tmp_path, length, slide):
    """Open windows are carried from run to run, and each is published once."""
    t0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    src = tmp_path / "src"
    src.mkdir()
    windows = S.url_windows(length, slide)
    for i, seconds in enumerate([[0, 1, 590], [595, 599, 600], [601, 2000], [2001]]):
        pq.write_table(_log_table([(s, t0 + dt.timedelta(seconds=s), t0) for s in seconds]), f"{src}/access_log-{i}.parquet")
        if i == 0:
            (src / "access_log-0.parquet").rename(src / "access_log.parquet")
        wait(windows.start(stream_table(spark, str(src), "access_log"), str(tmp_path / "out"), str(tmp_path / "ck")))
        lines = spark.read.parquet(str(src))
        _same(windows.up_to_now(lines, str(tmp_path / "out")).select("url", "window_end", "n"),
              sliding_counts(weblogs.url_rows(lines), "received_at", ["url"], length, slide).select("url", "window_end", "n"))
    assert windows.published(spark, str(tmp_path / "out")).count() > 0


def test_windows_keep_and_store_no_row_per_window(spark, tmp_path):
    """A request is kept once while its windows are open, and equal counts of consecutive windows are stored as one row."""
    t0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    src, out = tmp_path / "src", str(tmp_path / "out")
    src.mkdir()
    # Made-up log: a line per second for ten minutes, and one an hour later.
    pq.write_table(_log_table([(s, t0 + dt.timedelta(seconds=s), t0) for s in [*range(600), 4200]]), f"{src}/access_log.parquet")
    windows = S.url_windows()
    query = windows.start(stream_table(spark, str(src), "access_log"), out, str(tmp_path / "ck"))
    wait(query)
    assert 601 <= max(p["stateOperators"][0]["numRowsUpdated"] for p in query.recentProgress) < 700
    counts = [min(end, 600, 300, 900 - end) for end in range(1, 900)]
    assert [r.n for r in windows.published(spark, out).orderBy("window_end").collect()] == counts
    assert spark.read.parquet(f"{out}/result").count() < 620


def test_second_spread_over_batches_is_saved_whole(spark, tmp_path):
    t0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    src = tmp_path / "src"
    src.mkdir()
    # Made-up tagged posts: 151 of one second in two deliveries, then one of the next second.
    posts = [(i, t0, "text", ["t"]) for i in range(151)] + [(151, t0 + dt.timedelta(seconds=1), "text", ["t"])]
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    for name, part in [("posts", posts[:101]), ("posts-2", posts[101:])]:
        pq.write_table(_posts_table(part), f"{src}/{name}.parquet")
        query, flag = P.capture_tagged_posts_until_job(stream_table(spark, str(src), "posts"), out, ck)
        wait(query)
        assert flag() == (name == "posts-2")
    assert {r.post_id for r in P.read_digest_folders(spark, f"{out}/archive").collect()} == set(range(151))
    assert [p.name for p in (tmp_path / "out" / "archive").glob("second=*")] == [f"second={int(t0.timestamp())}"]


def test_digests_of_thousands_of_seconds_are_archived_quickly(spark, tmp_path):
    rows = spark.range(4_000).selectExpr("timestamp_seconds(id) AS batch_start", "id AS post_id",
                                         "concat('a b\n\"', id) AS digest")
    began = time.monotonic()
    for _ in range(2):  # a replayed micro-batch
        P._write_digest_folders(rows, f"file://{tmp_path}/archive", 0)
    found = P.read_digest_folders(spark, f"file://{tmp_path}/archive")
    assert found.exceptAll(rows).isEmpty() and found.count() == 4_000
    assert (tmp_path / "archive/second=3999/batch_id=0").is_dir()
    assert time.monotonic() - began < 30


def test_open_windows_are_kept_on_disk(spark, tmp_path, small_dir):
    setting = "spark.sql.streaming.stateStore.providerClass"
    before, in_memory = spark.conf.get(setting), "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    spark.conf.set(setting, in_memory)
    try:
        query = S.url_windows().start(stream_table(spark, small_dir, "access_log"), f"{tmp_path}/out", f"{tmp_path}/checkpoint")
        wait(query)
        assert spark.conf.get(setting) == in_memory
    finally:
        spark.conf.set(setting, before)
    assert any("rocksdb" in name for name in query.recentProgress[0]["stateOperators"][0]["customMetrics"])


def test_a_file_is_parsed_by_many_tasks(spark, tmp_path, small_dir, capsys):
    query = S.idle_alarm_job(stream_table(spark, small_dir, "access_log"), f"{tmp_path}/out", f"{tmp_path}/checkpoint")
    wait(query)
    query.explain()
    assert "hashpartitioning(received_at" in capsys.readouterr().out
