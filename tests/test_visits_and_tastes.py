"""Visits, recommendations and the merged book catalog against brute force and their laws."""

import random
from collections import defaultdict
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from larkspur.operators.recommend import TasteModel, _best, held_out_error, latest_ratings
from larkspur.operators.sessions import sessions
from larkspur.plans import books, weblogs
from larkspur.sources.sinks import VersionedTable
from larkspur.sources.tables import read_table
from larkspur.sources.xml import book_records


def visits_in_python(events, gap):
    found, by_key = [], defaultdict(list)
    for key, at, order, value in set(events):
        by_key[key].append((at, order, value))
    for key, rows in by_key.items():
        visit = []
        for row in sorted(rows) + [(float("inf"),)]:
            if visit and row[0] - visit[-1][0] > gap:
                found.append((key, visit[0][0], visit[-1][0], len(visit), visit[0][2], visit[-1][2]))
                visit = []
            visit.append(row)
    return sorted(found)


@pytest.mark.parametrize("gap", [0, 1800, 10_000])
def test_visits_in_any_order_equal_brute_force(spark, gap):
    rng = random.Random(gap)
    events = [("busy", t // 3, t, f"/{t % 7}") for t in range(0, 40_000, 2)]  # one very busy address
    for i in range(60):
        at = rng.randrange(100_000)
        for j in range(rng.randrange(1, 40)):
            at += rng.choice([0, 1, 600, 1800, 1801, 3600, 7200, 10_001])
            events.append((f"v{i}", at, i * 100 + j, f"/{rng.randrange(9)}"))
    events += rng.sample(events, 300)
    rng.shuffle(events)
    frame = spark.createDataFrame(events, "ip string, at long, line long, url string")
    assert sorted(map(tuple, sessions(frame, "ip", "at", "line", "url", gap).collect())) == visits_in_python(events, gap)


def test_visits_of_the_log(spark, small_dir):
    parsed = weblogs.parse_lines(weblogs.access_log(spark, small_dir), with_ts=True).where("ip is not null and ts is not null")
    visits = weblogs.visitor_sessions(spark, small_dir)
    assert visits.agg(F.sum("requests")).first()[0] == parsed.select("line_id").distinct().count()
    urls = dict(weblogs.request_records(spark, small_dir).select("line_id", "url").collect())
    events = [(r.ip, int(r.s), r.line_id, urls[r.line_id]) for r in parsed.select("ip", F.unix_seconds("ts").alias("s"), "line_id").collect()]
    got = visits.select("ip", F.unix_seconds("started_at"), F.unix_seconds("ended_at"), "requests", "first_url", "last_url").collect()
    assert sorted(map(tuple, got)) == visits_in_python(events, 1800)


def test_a_taste_is_learnt(spark):
    """Ratings made up for the test: two groups of users like opposite items."""
    rng = random.Random(2)
    rows = [(u * 10**10, i, 5.0 if (u + i) % 2 else 1.0) for u in range(40) for i in range(40) if rng.random() < .6]
    rated = spark.createDataFrame(rows, "user_id long, item_id long, rating double")
    best = TasteModel(rated).best_unrated(rated, 3).collect()
    assert sum((r.user_id // 10**10 + r.item_id) % 2 for r in best) > 0.95 * len(best) > 100
    error = held_out_error(rated).first()
    assert error.model_error < 0.5 * error.mean_error
    assert TasteModel(rated.limit(0)).best_unrated(rated.limit(0), 3).count() == 0


def test_the_latest_rating_counts(spark):
    rows = [(1, 1, 2.0, 5), (1, 1, 3.0, 7), (1, 1, 4.0, 7), (1, 1, 5.0, 6), (2, 1, 1.0, 1)]
    frame = spark.createDataFrame(rows, "user_id long, item_id long, rating double, rated_at long")
    assert sorted(map(tuple, latest_ratings(frame).collect())) == [(1, 1, 4.0), (2, 1, 1.0)]


def _catalog(*records):
    body = "".join(f"<book{'' if i is None else f' id={chr(34)}{i}{chr(34)}'}><title>{t}</title><price>{p}</price>"
                   f"<publish_date>{d}</publish_date></book>" for i, t, p, d in records)
    return f"<catalog>{body}</catalog>"


def test_catalog_merge_can_be_repeated(spark, tmp_path):
    docs = [(1, _catalog(("a", "old", 1, "2020-01-01"), ("b", "b1", 2, "2020-01-01"), ("b", "b2", 3, "2020-01-01"))),
            (2, _catalog(("a", "new", 4, "2021-01-01"), ("b", "bad", "", "2021-01-01"), (None, "x", 1, "2021-01-01"))),
            (3, _catalog(("c", "c", 5, "2021-02-31"), ("A", "upper", 6, "2021-02-01")))]
    expected = {("a", "new", 2), ("b", "b2", 1), ("A", "upper", 3)}
    reasons = {(2, 1, "no valid price"), (2, 2, "no id"), (3, 0, "no valid publish date")}
    for number, order in enumerate([[docs], [docs[2:], docs[:2]], [docs[1:], docs[:1], docs[1:], docs]]):
        tables = [VersionedTable(spark, f"{tmp_path}/{number}/{name}") for name in ("current", "quarantine")]
        for part in order:
            books.merge_catalog(spark.createDataFrame(part, "doc_id long, xml string"), *tables)
        current, quarantine = (table.read() for table in tables)
        assert {(r.id, r.title, r.doc_id) for r in current.collect()} == expected and current.count() == 3
        assert sorted((r.doc_id, r.position, r.reason) for r in quarantine.collect()) == sorted(reasons)


def test_current_catalog_of_the_table(spark, mid_dir):
    rows = book_records(read_table(spark, mid_dir, "book_xml"), keep=("doc_id", "position")).collect()
    last = {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.position)):
        if r.id is not None and r.price is not None and r.publish_date is not None:
            last[r.id] = (r.id, r.author, r.title, r.genre, r.price, r.publish_date, r.description, r.doc_id)
    assert sorted(map(tuple, books.book_catalog_current(spark, mid_dir).collect())) == sorted(last.values())


def test_items_out_of_reach_change_nothing():
    """The best items are those of a search through all of them, also when most are never scored."""
    rng = np.random.default_rng(3)
    ids, base, factors = np.sort(rng.choice(10**6, 20_000, replace=False)), rng.normal(3, 1, 20_000), rng.normal(0, .1, (20_000, 8))
    over, vectors = rng.normal(0, 1, 30), rng.normal(0, .1, (30, 8))
    scores = vectors @ factors.T + base + over[:, None]
    rated = [np.sort(np.argsort(-row)[:n * 7]) for n, row in enumerate(scores)]
    users = pa.RecordBatch.from_pydict({"user_id": list(range(30)), "user_over": over, "factors": vectors.tolist(),
                                        "rated": [ids[places].tolist() for places in rated]})
    found = pa.Table.from_batches(_best(SimpleNamespace(value=(ids, base, factors)), 5)(iter([users]))).to_pydict()
    for row, places in zip(scores, rated):
        row[places] = -np.inf
    assert found["item_id"] == ids[np.argsort(-scores, axis=1)[:, :5]].ravel().tolist()
    assert found["user_id"] == np.repeat(range(30), 5).tolist()
