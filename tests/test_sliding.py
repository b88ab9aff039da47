import datetime as dt
from collections import Counter

import pytest

from larkspur.operators.sliding import idle_gaps, short_bucket, sliding_counts, top_sliding, window_stretches

EPOCH = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def _at(seconds):
    return EPOCH + dt.timedelta(seconds=seconds)


def _at_ms(millis):
    return EPOCH + dt.timedelta(milliseconds=millis)


def _brute(events, length, slide):
    counts = Counter()
    for t_ms, key in events:
        pane = t_ms // (slide * 1000)
        for e in range(pane + 1, pane + length // slide + 1):
            counts[(e * slide, key)] += 1
    return counts


@pytest.mark.parametrize("length,slide", [(300, 1), (10, 2), (60, 60)])
def test_sliding_counts_match_brute_force(spark, length, slide):
    base = EPOCH.timestamp()
    # Made-up events: a hot key, bursts, gaps longer than a window and sub-second times.
    events = [(i * 700, "hot") for i in range(400)] + [(i * 37_300, "b") for i in range(40)] + \
             [(5_000_500, "c"), (5_000_900, "c"), (9_000_000, "hot")]
    df = spark.createDataFrame([(_at_ms(t), k) for t, k in events], "ts timestamp, k string")
    got = {(int(r.window_end.timestamp() - base), r.k): r.n
           for r in sliding_counts(df, "ts", ["k"], length, slide).collect()}
    assert got == dict(_brute(events, length, slide))


@pytest.mark.parametrize("length,slide,k", [(300, 1, 2), (10, 2, 1), (60, 60, 3), (21, 3, 2)])
def test_top_keys_match_brute_force(spark, length, slide, k):
    base = EPOCH.timestamp()
    # Made-up events: steady keys, some with equal counts, and keys that are busy for a moment only.
    events = [(i * 900, "steady") for i in range(900)] + [(i * 900 + 1, "Steady") for i in range(900)] + \
             [(400_000 + i * 20, "burst") for i in range(500)] + [(i * 7_000, f"rare{i % 9}") for i in range(150)]
    df = spark.createDataFrame([(_at_ms(t), key) for t, key in events], "ts timestamp, k string")
    ranked = {}
    for (end, key), n in _brute(events, length, slide).items():
        ranked.setdefault(end, []).append((-n, key))
    expected = {(end, rank, key, -n) for end, keys in ranked.items() for rank, (n, key) in enumerate(sorted(keys)[:k], 1)}
    got = top_sliding(df, "ts", ["k"], k, length, slide).collect()
    assert {(int(r.window_end.timestamp() - base), r["rank"], r.k, r.n) for r in got} == expected
    assert len(got) == len(expected)


def test_ranking_counts_missing_keys_and_repeated_rows(spark):
    # Made-up events: some without a key or a time, and rows that come twice.
    events = [(_at(0), None), (_at(0), None), (_at(0), "a"), (_at(3), "b"), (_at(3), "b"), (_at(3), "b"), (None, "a"), (None, None)]
    df = spark.createDataFrame(events, "ts timestamp, k string")
    got = {(int(r.window_end.timestamp() - EPOCH.timestamp()), r["rank"], r.k, r.n) for r in top_sliding(df, "ts", ["k"], 2, 5, 1).collect()}
    assert got == ({(end, rank, k, n) for end in (1, 2, 3) for rank, k, n in ((1, None, 2), (2, "a", 1))}
                   | {(end, rank, k, n) for end in (4, 5) for rank, k, n in ((1, "b", 3), (2, None, 2))}
                   | {(end, 1, "b", 3) for end in (6, 7, 8)})


def test_ranking_moves_each_pane_once_before_it_is_copied(spark):
    panes = spark.createDataFrame([("a", 7, 1)], "k string, pane bigint, n bigint")
    found = window_stretches(panes, ["k"], ["n"], 300, 1, short_bucket(300, 1), top=10)
    plan = found._jdf.queryExecution().executedPlan().toString()
    above, between, below = plan.split("Exchange hashpartitioning")  # one exchange by key, one by time
    assert "Join" not in plan
    assert "explode(array(" not in below and "explode(array(" in between


def test_single_event_fills_exactly_its_windows(spark):
    df = spark.createDataFrame([(_at(0),)], "ts timestamp")
    ends = sorted(int(r.window_end.timestamp() - EPOCH.timestamp())
                  for r in sliding_counts(df, "ts", []).collect())
    assert ends == list(range(1, 301))


def _panes(spark, seconds):
    base = int(EPOCH.timestamp())
    return spark.createDataFrame([(base + s,) for s in seconds], "pane bigint")


def test_idle_outage_example(spark):
    base = int(EPOCH.timestamp())
    got = [(int(r.last_active.timestamp()) - base, int(r.alarm_at.timestamp()) - base)
           for r in idle_gaps(_panes(spark, [0, 5000]), 300, 1, 1800).collect()]
    assert got == [(300, 2101)]
    # A gap of exactly max_idle + 1 second raises nothing.
    assert idle_gaps(_panes(spark, [0, 300 + 1801 - 1]), 300, 1, 1800).count() == 0
    assert idle_gaps(_panes(spark, [0, 300 + 1801]), 300, 1, 1800).count() == 1


def test_idle_replay_includes_both_ends(spark):
    base = int(EPOCH.timestamp())
    got = sorted((int(r.last_active.timestamp()) - base, int(r.alarm_at.timestamp()) - base)
                 for r in idle_gaps(_panes(spark, [5000]), 300, 1, 1800,
                                    start=base, end=base + 10000).collect())
    assert got == [(0, 1801), (5300, 7101)]
    empty = spark.createDataFrame([], "pane bigint")
    got = [(int(r.last_active.timestamp()) - base)
           for r in idle_gaps(empty, 300, 1, 1800, start=base, end=base + 10000).collect()]
    assert got == [0]


def test_idle_gaps_across_many_buckets(spark):
    seconds = [0, 10, 100_000, 100_050, 400_000]
    base = int(EPOCH.timestamp())
    got = sorted(int(r.last_active.timestamp()) - base
                 for r in idle_gaps(_panes(spark, seconds), 300, 1, 1800).collect())
    assert got == [310, 100_350]


def test_verdicts(spark):
    from larkspur.plans.weblogs import verdicts
    rows = [(_at(i), s, f) for i, (s, f) in enumerate([(50, 50), (100, 50), (100, 51), (0, 101),
                                                        (101, 0)])]
    df = spark.createDataFrame(rows, "window_end timestamp, success bigint, failure bigint")
    got = [(r.verdict, r.ratio) for r in verdicts(df).orderBy("window_end").collect()]
    assert got == [("insufficient", 1.0), ("ok", 0.5), ("alarm", 0.51), ("alarm", None),
                   ("ok", 0.0)]
