from collections import Counter

import pytest

from larkspur.operators.sketches import heavy_hitters


@pytest.mark.parametrize("eps", [0.01, 0.05, 0.2])
def test_heavy_hitter_bounds_over_many_partitions(spark, eps):
    # Made-up skewed stream: one item is a third of all rows, plus a long tail.
    items = ["hot"] * 3000 + [f"w{i % 97}" for i in range(4000)] + [f"t{i}" for i in range(2000)]
    groups = [i % 3 for i in range(len(items))]
    df = spark.createDataFrame(list(zip(groups, items)), "g int, item string").repartition(7)
    exact = Counter(zip(groups, items))
    totals = Counter(groups)
    got = {(r.g, r.item): r.n_est for r in heavy_hitters(df, "item", eps, ["g"]).collect()}
    for key, est in got.items():
        assert exact[key] <= est <= exact[key] + eps * totals[key[0]]
    for key, n in exact.items():
        if n >= 2 * eps * totals[key[0]]:
            assert key in got
    ungrouped = {r.item: r.n_est for r in heavy_hitters(df, "item", eps).collect()}
    flat = Counter(items)
    assert all(flat[w] <= n <= flat[w] + eps * len(items) for w, n in ungrouped.items())
    assert "hot" in ungrouped


def test_approx_jobs_within_bounds(spark, mid_dir):
    from larkspur.plans import books
    exact = dict(books.word_counts(spark, mid_dir).collect())
    total = sum(exact.values())
    eps = 0.002
    est = dict(books.approx_word_counts(spark, mid_dir, eps).collect())
    assert all(exact[w] <= n <= exact[w] + eps * total for w, n in est.items())
    assert {w for w, n in exact.items() if n >= 2 * eps * total} <= set(est)


def test_null_items_are_ignored(spark):
    df = spark.createDataFrame([("a",), (None,), ("a",), (None,), ("b",)], "item string")
    got = {r.item: r.n_est for r in heavy_hitters(df, "item", 0.2).collect()}
    assert got == {"a": 2, "b": 1}
