"""Randomized checks: thousands of generated cases per Spark job against plain Python."""

import random
import re

from pyspark.sql import functions as F

from larkspur.functions.text import split_keep_leading
from larkspur.operators.sliding import consecutive_pairs
from larkspur.plans import weblogs

ALPHABET = ["a", "b", "Z", "_", "7", " ", " ", ",", ".", "-", "é", "\t", "'", "😀", "\n"]


def _java_split(s, sep):
    if s == "":
        return [""]
    parts = re.split(sep, s)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def test_split_matches_java_semantics(spark):
    rng = random.Random(7)
    texts = ["".join(rng.choice(ALPHABET) for _ in range(rng.randint(0, 12)))
             for _ in range(3000)]
    df = spark.createDataFrame(list(enumerate(texts)), "i int, v string")
    for sep in (" ", "[^A-Za-z0-9_]+", ","):
        got = dict(df.select("i", split_keep_leading(F.col("v"), sep)).collect())
        for i, text in enumerate(texts):
            assert got[i] == _java_split(text, sep), (sep, text)


GOOD = '10.1.2.3 - u1 [02/Mar/2026:00:00:11 +0000] "GET /a?q=1 HTTP/1.1" 200 512 "-" "UA x"'
PATTERN = re.compile(r'(\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3})? (\S+) (\S+) (\[.+?\]) "(.*?)" '
                     r'(\d{3}) (\S+) "(.*?)" "(.*?)"')


def _mutate(rng, line):
    # Made-up corruptions of a log line: deletions, insertions and replacements.
    chars = list(line)
    for _ in range(rng.randint(0, 3)):
        pos = rng.randrange(len(chars) + 1)
        op = rng.random()
        if op < 0.3 and pos < len(chars):
            del chars[pos]
        elif op < 0.7:
            chars.insert(pos, rng.choice([" ", '"', "[", "]", "x", "1", "-", ":"]))
        elif pos < len(chars):
            chars[pos] = rng.choice([" ", '"', "a", "9"])
    return "".join(chars)


def test_log_parser_matches_python_regex(spark):
    rng = random.Random(11)
    lines = [_mutate(rng, GOOD) for _ in range(3000)]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(lines)],
                               "line_id bigint, value string")
    got = {r[0]: tuple(r[1:]) for r in weblogs.parse_lines(df).collect()}
    for i, line in enumerate(lines):
        m = PATTERN.fullmatch(line)
        if m is None:
            assert i not in got, line
        else:
            assert got[i] == m.groups(), line


def test_consecutive_pairs_match_sorting(spark):
    rng = random.Random(3)
    values = [rng.randint(0, 200_000) for _ in range(2000)] + [5, 5, 86_399, 86_400]
    df = spark.createDataFrame([(v,) for v in values], "p bigint")
    got = sorted(tuple(r) for r in consecutive_pairs(df, "p", 1000).collect())
    ordered = sorted(set(values))
    assert got == list(zip(ordered, ordered[1:]))


def test_sliding_counts_random_events(spark):
    import datetime as dt
    from collections import Counter
    from larkspur.operators.sliding import sliding_counts
    rng = random.Random(5)
    epoch = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    base = int(epoch.timestamp())
    for length, slide in [(300, 1), (120, 30), (7, 7), (3600, 5)]:
        events = [(rng.randint(0, 20_000_000), rng.choice("abc")) for _ in range(300)]
        df = spark.createDataFrame([(epoch + dt.timedelta(milliseconds=t), k) for t, k in events],
                                   "ts timestamp, k string")
        expected = Counter()
        for t, k in events:
            # Windows are aligned to the Unix epoch, like Spark's window().
            pane = (base * 1000 + t) // (slide * 1000)
            for e in range(pane + 1, pane + length // slide + 1):
                expected[(e * slide - base, k)] += 1
        got = {(int(r.window_end.timestamp()) - base, r.k): r.n
               for r in sliding_counts(df, "ts", ["k"], length, slide).collect()}
        assert got == dict(expected), (length, slide)
