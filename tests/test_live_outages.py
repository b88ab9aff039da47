"""The outage alarm that is raised while the silence lasts."""

import datetime as dt
import random
import time

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from larkspur.plans import weblogs
from larkspur.sources.tables import stream_table
from larkspur.streaming import outages
from larkspur.streaming.runner import wait


def write_lines(path, events):
    """A log with made-up lines at (second, status)."""
    t0 = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    pq.write_table(pa.table({
        "line_id": pa.array(range(len(events)), pa.int64()),
        "received_at": pa.array([t0 + dt.timedelta(seconds=s) for s, _ in events], pa.timestamp("us", tz="UTC")),
        "value": pa.array([f'10.0.0.1 - - [02/Mar/2026:00:00:00 +0000] "GET /p HTTP/1.1" {status} 1 "-" "ua"' if status else "?"
                           for _, status in events], pa.string())}), path)


def outages_in_python(events, length=300, max_idle=1800):
    start, now = min(s for s, _ in events), max(s for s, _ in events)
    active = {start} | {e for s, status in events if status in (200, 500) for e in range(s + 1, s + length + 1)}
    active = sorted(active)
    found = [(a, a + max_idle + 1, b) for a, b in zip(active, active[1:]) if b - a > max_idle + 1]
    return found + [(active[-1], active[-1] + max_idle + 1, None)] * (active[-1] + max_idle + 1 <= now)


def seconds(rows):
    return sorted(tuple(None if at is None else int(at.replace(tzinfo=dt.timezone.utc).timestamp()) for at in row) for row in rows.collect())


RNG = random.Random(5)
LOGS = [[(0, 200), (5000, 200), (9000, 404)], [(0, None), (7000, 500), (7000, 200)], [(50, 404)],
        [(RNG.randrange(60_000), RNG.choice([200, 500, 404, None])) for _ in range(25)]]


@pytest.mark.parametrize("number", range(len(LOGS)))
def test_outages_in_any_order_and_after_restarts(spark, tmp_path, number):
    log, out = LOGS[number], str(tmp_path / "out")
    events = random.Random(number).sample(log, len(log))
    (tmp_path / "in").mkdir()
    for part in range(3):  # each run resumes from the last one's checkpoint
        if events[part::3]:
            write_lines(f"{tmp_path}/in/access_log-{part}.parquet", events[part::3])
        if part == 0:  # a table of one file is followed through its folder
            (tmp_path / "in" / "access_log-0.parquet").rename(tmp_path / "in" / "access_log.parquet")
        wait(outages.outage_alarm_live_job(stream_table(spark, str(tmp_path / "in"), "access_log"), out, str(tmp_path / "ck")))
    assert seconds(outages.read_live_outages(spark, out)) == outages_in_python(log)
    alarms = seconds(outages.read_alarms(spark, out))
    assert len(set(alarms)) == len(alarms)


def test_alarm_comes_while_no_line_arrives(spark, tmp_path):
    """Made-up log: traffic, silence in which the job is also restarted, then traffic again."""
    (tmp_path / "in").mkdir()
    out, checkpoint, told = str(tmp_path / "out"), str(tmp_path / "ck"), []

    def start():
        return outages.outage_alarm_live_job(stream_table(spark, str(tmp_path / "in"), "access_log"), out, checkpoint, length=2,
                                             max_idle=3, trigger={"processingTime": "200 milliseconds"}, notify=told.extend)

    def until(met):
        for _ in range(300):
            if met():
                return True
            time.sleep(0.1)

    write_lines(f"{tmp_path}/in/access_log.parquet", [(100, 200)])
    query = start()
    assert until(lambda: told)
    assert seconds(outages.read_live_outages(spark, out)) == [(102, 106, None)]
    query.stop()
    query = start()
    time.sleep(2)
    write_lines(f"{tmp_path}/in/access_log-2.parquet", [(120, 200)])
    assert until(lambda: (102, 106, 121) in seconds(outages.read_live_outages(spark, out)))
    query.stop()
    assert [int(row.last_active.replace(tzinfo=dt.timezone.utc).timestamp()) for row in told].count(102) == 1


def test_closed_outages_equal_those_of_the_replay(spark, small_dir):
    live = outages.outage_alarm_live(spark, small_dir)
    first = weblogs.access_log(spark, small_dir).agg(F.min("received_at")).first()[0].replace(microsecond=0)
    closed = live.where(F.col("ended_at").isNotNull() & (F.col("last_active") != F.lit(first))).drop("ended_at")
    assert seconds(closed) == seconds(weblogs.idle_alarm(spark, small_dir))
    assert live.count()
