"""Daily, monthly and keyword reports and link suggestions against plain Python."""

import math
import re
from collections import Counter, defaultdict
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from larkspur.operators import graph as g
from larkspur.operators.keywords import keywords
from larkspur.plans import books, graph, weather, weblogs


def stored(spark, rows, schema, folder, name):
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_monthly_climate(spark, tmp_path):
    lines = ["A,20250101,TMAX,100", "A,20250102,TMAX,105", "A,20250102,TMAX,105", "A,20250131,PRCP,0", "A,20250201,TMIN,-31",
             "A,20250201,TMIN,-33", "A,20250201,TMIN,-9999", "A,20250201,tmax,500", "B,20250201,SNOW,3", "C,20250230,TMAX,1"]
    folder = stored(spark, list(enumerate(lines)), "line_no long, value string", tmp_path, "weather_lines")
    assert sorted(map(tuple, weather.station_climate_monthly(spark, folder).collect())) == [
        ("A", date(2025, 1, 1), 10.25, None, 0.0, 2, 0, 1), ("A", date(2025, 2, 1), None, -3.3, None, 0, 1, 0)]


def test_monthly_climate_of_the_table(spark, mid_dir):
    latest = {}
    for r in sorted(weather.weather_readings(spark, mid_dir).where("tenths is not null").collect(), key=lambda r: r.line_no):
        latest[r.station_id, r.obs_date, r.entry_type] = r.tenths
    months = defaultdict(lambda: defaultdict(list))
    for (station, day, kind), tenths in latest.items():
        if kind in ("TMAX", "TMIN", "PRCP"):
            months[station, day.replace(day=1)][kind].append(tenths)
    got = {(r.station_id, r.month): tuple(r)[2:] for r in weather.station_climate_monthly(spark, mid_dir).collect()}
    assert got.keys() == months.keys()
    for key, kinds in months.items():
        high, low, rain = (kinds[kind] for kind in ("TMAX", "TMIN", "PRCP"))
        expected = [sum(x) / len(x) / 10 if x else None for x in (high, low)] + [sum(rain) / 10 if rain else None]
        assert got[key][3:] == (len(high), len(low), len(rain))
        assert [x is None for x in got[key][:3]] == [x is None for x in expected]
        assert [x for x in got[key][:3] if x is not None] == pytest.approx([x for x in expected if x is not None])


def test_daily_report(spark, mid_dir):
    rows = {r.line_id: r for r in weblogs.parse_lines(weblogs.access_log(spark, mid_dir), with_ts=True).where("ts is not null")
            .withColumn("at", F.unix_seconds("ts")).collect()}
    days = defaultdict(list)
    for r in rows.values():
        days[date(1970, 1, 1) + timedelta(seconds=r.at)].append(r)
    visits = Counter(date(1970, 1, 1) + timedelta(seconds=r[0]) for r in
                     weblogs.visitor_sessions(spark, mid_dir).select(F.unix_seconds("started_at")).collect())
    seen, expected = set(), []
    for day in sorted(days):
        addresses = {r.ip for r in days[day]} - {None}
        expected.append((day, len(days[day]), sum(int(r.bytes) for r in days[day] if re.fullmatch(r"-?[0-9]+", r.bytes)),
                         sum(500 <= int(r.status) <= 599 for r in days[day]), len(addresses), len(addresses - seen), visits[day]))
        seen |= addresses
    assert sorted(map(tuple, weblogs.site_report_daily(spark, mid_dir).collect())) == expected
    assert len(expected) > 2


def keywords_in_python(texts, k):
    counts = {key: Counter(w for w in re.split(r"[^a-z0-9_]+", text.lower()) if w) for key, text in texts if text}
    spread = Counter(word for words in counts.values() for word in words)
    found = []
    for key, words in counts.items():
        scored = sorted((-round(n * math.log(len(texts) / spread[w]), 9), w, n) for w, n in words.items() if spread[w] < len(texts))
        found += [(key, rank, w, n, pytest.approx(-score, abs=1e-8)) for rank, (score, w, n) in enumerate(scored[:k], 1)]
    return sorted(found, key=lambda row: row[:2])


def test_keywords(spark, mid_dir):
    texts = [("a", "The cat, the CAT\nsat"), ("b", "the dog_1 sat"), ("c", "The end the"), ("d", "the"), ("e", "the x' y x y z")]
    got = keywords(spark.createDataFrame(texts, "id string, text string"), "id", "text", 2)
    assert sorted(map(tuple, got.collect())) == keywords_in_python(texts, 2)
    with_gaps = spark.createDataFrame([("a", "one"), ("b", None), ("c", "")], "id string, text string")
    assert [r.word for r in keywords(with_gaps, "id", "text").collect()] == ["one"]
    assert keywords(with_gaps.limit(0), "id", "text").count() == 0
    catalog = [tuple(r) for r in books.book_catalog_current(spark, mid_dir).select("id", "description").collect()]
    assert sorted(map(tuple, books.book_keywords(spark, mid_dir).collect())) == keywords_in_python(catalog, 10)


def suggestions_in_python(edges, k):
    linked = defaultdict(set)
    for a, b in edges:
        if a != b:
            linked[a].add(b)
            linked[b].add(a)
    found = []
    for node in linked:
        shared = Counter(other for via in linked[node] for other in linked[via] if other != node and other not in linked[node])
        best = sorted(shared.items(), key=lambda item: (-item[1], item[0]))[:k]
        found += [(node, rank, other, n) for rank, (other, n) in enumerate(best, 1)]
    return sorted(found)


@pytest.mark.parametrize("part_links", [1000, 3])
def test_suggested_links(spark, part_links):
    example = [(1, 2), (3, 2), (3, 4)]
    hub = example + [(2, 1), (4, 4), (3, 2)] + [(9, n) for n in range(1, 40)] + [(n, n * 7 % 40) for n in range(40)]
    for edges in (example, hub, [(b, a) for a, b in hub]):
        got = g.shared_neighbours(spark.createDataFrame(edges, "src long, dst long"), 3, part_links)
        assert sorted(map(tuple, got.collect())) == suggestions_in_python(edges, 3)


def test_suggested_links_around_a_hub_with_many_neighbours(spark):
    edges = spark.range(1, 20_001).selectExpr("0L AS src", "id AS dst")  # 200 million pairs share the hub
    got = g.shared_neighbours(edges, 2).groupBy("rank", "suggested_id", "shared").count().collect()
    assert sorted(map(tuple, got)) == [(1, 1, 1, 19_999), (1, 2, 1, 1), (2, 2, 1, 19_998), (2, 3, 1, 2)]


def test_suggested_links_of_the_table(spark, small_dir):
    rows = graph.suggested_links(spark, small_dir).collect()
    edges = [tuple(r) for r in graph.adjacency_edges(spark, small_dir).collect()]
    assert sorted((r.id, r.rank, r.suggested_id, r.shared) for r in rows) == suggestions_in_python(edges, 10)
    names = {}
    for r in sorted(graph.node_names_parse(spark, small_dir).collect(), key=lambda r: r.line_no):
        names.setdefault(r.id, r.name)
    assert all(r.suggested_name == names.get(r.suggested_id) for r in rows) and any(r.suggested_name for r in rows)
