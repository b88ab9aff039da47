"""Messages about alerts against plain Python, also when they are sent in steps."""

import random
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from larkspur.plans import weblogs
from larkspur.streaming.messages import ALERT, Messenger, alarm_notifications, spaced, with_held_back

START = datetime(2025, 1, 1, tzinfo=timezone.utc)


def messages_in_python(seconds, gap):
    sent = []
    for at in sorted(seconds):
        if not sent or at - sent[-1][0] >= gap:
            sent.append([at, 0])
        else:
            sent[-1][1] += 1
    return [tuple(m) for m in sent]


def alerts_at(spark, by_kind):
    rows = [(START + timedelta(seconds=s), kind, s, 1) for kind, seconds in by_kind.items() for s in seconds]
    random.Random(1).shuffle(rows)
    return spark.createDataFrame(rows, ALERT)


def of_kind(messages, kind):
    rows = messages.where(F.col("kind") == kind).orderBy("sent_at").collect()
    return [(r.success, r.held_back) for r in rows]


@pytest.mark.parametrize("gap", [0, 1, 1800])
def test_messages_keep_their_distance(spark, gap):
    rng = random.Random(gap)
    by_kind = {"errors": [0, 1000, 1800, 3500, *(s for s in range(10_000, 30_000) if rng.random() < 0.3), 40_000],
               "idle": [5, 1804, 1805, 9000]}
    alerts = alerts_at(spark, by_kind)
    messages = with_held_back(spaced(alerts, gap), alerts)
    for kind, seconds in by_kind.items():
        assert of_kind(messages, kind) == messages_in_python(seconds, gap)


def test_messages_in_steps_are_sent_once(spark, tmp_path):
    seconds = [0, 1000, 1800, 3500, 3601, 9000, 9001, 10_799, 10_800, 10_801]
    heard = []
    for step in (1, 1, 4, 6, 9, 10, 10):  # each step is a restart that reads what was sent before
        messenger = Messenger(spark, str(tmp_path / "sent"), 1800, heard.extend)
        messenger.send(alerts_at(spark, {"errors": seconds[:step]}))
    expected = messages_in_python(seconds, 1800)
    assert [r.success for r in heard] == [at for at, _ in expected]
    assert of_kind(with_held_back(messenger.sent(), alerts_at(spark, {"errors": seconds})), "errors") == expected


def test_messages_of_the_log(spark, mid_dir):
    alerts = weblogs.log_alarm_monitor(spark, mid_dir).select(F.unix_seconds("alert_at").alias("at"), "kind").collect()
    got = alarm_notifications(spark, mid_dir).select(F.unix_seconds("sent_at").alias("at"), "kind", "held_back").orderBy("at").collect()
    for kind in ("errors", "idle"):
        assert [(r.at, r.held_back) for r in got if r.kind == kind] == messages_in_python([a.at for a in alerts if a.kind == kind], 1800)
    assert got
