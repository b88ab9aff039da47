from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from larkspur.operators import graph as g
from larkspur.operators.links import Links
from larkspur.plans import graph
from larkspur.sources.dictionaries import adjacency_tokens, parse_node_names


def _lines(spark, values):
    return spark.createDataFrame(list(enumerate(values)), "line_no bigint, value string")


def test_degrees_and_most_connected(spark):
    adj = adjacency_tokens(_lines(spark, ["1 2 3", "1 3 ", "9 1  2 3", "4", "  ", " 5"]))
    got = dict(g.node_degrees(adj).collect())
    assert got == {1: 3, 9: 3, 4: 0, 5: 0}


def test_node_name_parsing(spark):
    names = parse_node_names(_lines(spark, ['1 "ONE"', ' 2 "TWO/2 X"', '3 ""', "4", '5 "FIVE',
                                            '1 "UNO"']))
    assert sorted(map(tuple, names.collect())) == [(0, 1, "ONE"), (1, 2, "TWO/2 X"),
                                                   (4, 5, "FIVE"), (5, 1, "UNO")]


EDGES = [(1, 2), (1, 3), (2, 4), (3, 4), (4, 5), (4, 5), (5, 5)]


def test_bfs_example(spark):
    edges = spark.createDataFrame(EDGES, "src bigint, dst bigint")
    got = dict(g.bfs_distances(spark, edges, 1).collect())
    assert got == {1: 0, 2: 1, 3: 1, 4: 2, 5: 3}
    assert dict(g.bfs_distances(spark, edges, 9).collect()) == {9: 0}
    assert dict(g.bfs_distances(spark, edges, 1, max_depth=2).collect()) == {1: 0, 2: 1, 3: 1, 4: 2}


def test_degrees_of_separation_examples(spark):
    edges = spark.createDataFrame(EDGES[:5], "src bigint, dst bigint")
    cases = {4: (2, 2), 5: (3, 1), 1: (0, 0), 6: (None, 0)}
    for target, expected in cases.items():
        got = tuple(g.degrees_of_separation(spark, edges, 1, target).first())
        assert got == expected, target


def test_graph_jobs_match_brute_force(spark, data_root):
    path = f"{data_root}/sf0.01"
    lines = [r["value"] for r in pq.read_table(f"{path}/graph_lines.parquet").to_pylist()]
    degree, adj = Counter(), defaultdict(set)
    for v in lines:
        t = v.split()
        if t:
            degree[int(t[0])] += len(t) - 1
            for x in t[1:]:
                adj[int(t[0])].add(int(x))
    assert dict(graph.node_degrees(spark, path).collect()) == dict(degree)
    source = max(degree, key=lambda k: (degree[k], k))
    best = graph.most_connected_node(spark, path).first()
    assert (best.id, best.degree) == (source, degree[source])
    dist, frontier = {source: 0}, [source]
    for d in range(1, 11):
        reached = []
        for u in frontier:
            for v in adj[u]:
                if v not in dist:
                    dist[v] = d
                    reached.append(v)
        frontier = reached
    assert dict(graph.bfs_distances(spark, path, source=source).collect()) == dist
    hist = dict(graph.separation_histogram(spark, path, source=source).collect())
    assert hist == dict(Counter(dist.values()))


def test_named_and_top_nodes(spark, mid_dir):
    named = graph.named_degrees(spark, mid_dir).collect()
    top = graph.top_connected_nodes(spark, mid_dir).orderBy("rank").collect()
    expected = sorted(named, key=lambda r: (-r.degree, r.id, r.name))[:10]
    assert [(r.id, r.name, r.degree) for r in top] == [tuple(r) for r in expected]
    lookup = graph.node_name_lookup(spark, mid_dir, 10 ** 12).collect()
    assert [tuple(r) for r in lookup] == [(10 ** 12, None)]


@pytest.mark.parametrize("part_links", [1_000_000, 2])
def test_links_are_followed_without_moving_them(spark, part_links):
    edges = spark.createDataFrame(EDGES + [(1, n) for n in range(10, 20)], "src bigint, dst bigint")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        with Links(edges, part_links) as links:
            found = links.follow(spark.createDataFrame([(1, "a"), (4, "b"), (7, "c")], "id bigint, tag string"))
            assert sorted((r.id, r.tag, r.dst, r.share) for r in found.collect()) == (
                [(1, "a", n, 1 / 12) for n in (2, 3, *range(10, 20))] + [(4, "b", 5, 1.0)])
            plan = found._jdf.queryExecution().executedPlan().toString()
            scanned = plan[:plan.index("FileScan parquet")].splitlines()
            assert "Exchange" not in "".join(line for line in scanned[-4:])
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def exact_influence(nodes, edges, damping):
    """Solve the linear system for the scores."""
    place = {n: i for i, n in enumerate(nodes)}
    moves = np.zeros((len(nodes), len(nodes)))
    for a, b in edges:
        moves[place[b], place[a]] += 1
    out = moves.sum(axis=0)
    moves[:, out == 0] = 1
    moves /= moves.sum(axis=0)
    return dict(zip(nodes, np.linalg.solve(np.eye(len(nodes)) - damping * moves, np.full(len(nodes), (1 - damping) / len(nodes)))))


RNG = np.random.default_rng(3)
GRAPHS = {
    "one edge": ([1, 2], [(1, 2)]),
    "no edges": ([1, 2, 3], []),
    "star both ways": (range(30), [(0, i) for i in range(1, 30)] + [(i, 0) for i in range(1, 30)]),
    "uneven ring": (range(9), [(0, 1), (1, 2), (2, 0)] + [(i, 0) for i in range(3, 9)]),
    "chain": (range(25), [(i, i + 1) for i in range(24)]),
    "random": (range(150), [(int(a), int(b)) for a, b in zip(RNG.zipf(1.6, 600) % 150, RNG.integers(0, 140, 600))]),
}


@pytest.mark.parametrize("name", GRAPHS)
def test_influence_is_close_to_the_solution(spark, name):
    nodes, edges = GRAPHS[name]
    damping = 0.5 if name == "uneven ring" else 0.85  # no bound holds there before the terms vanish
    got = dict(g.influence(spark.createDataFrame([(int(n),) for n in nodes], "id bigint"),
                           spark.createDataFrame(edges, "src bigint, dst bigint"), damping).collect())
    assert got == pytest.approx(exact_influence(list(nodes), edges, damping), rel=0.001)
    assert sum(got.values()) == pytest.approx(1, abs=1e-9)


def test_influence_of_the_table(spark, small_dir):
    rows = graph.node_influence(spark, small_dir).collect()
    edges = list(map(tuple, graph.adjacency_edges(spark, small_dir).collect()))
    alone = {r.id for r in graph.node_degrees(spark, small_dir).collect()}
    nodes = sorted(alone | {n for edge in edges for n in edge})
    assert {r.id: r.score for r in rows} == pytest.approx(exact_influence(nodes, edges, 0.85), rel=0.001)
    assert len(rows) == len(nodes) and any(r.name for r in rows)
