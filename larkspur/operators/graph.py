"""Degree statistics, breadth-first search and influence scores over edge tables."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.operators.aggregates import rank_within
from larkspur.operators.links import Links
from larkspur.session import ensure_checkpoint_dir, work_dir
from larkspur.sources.sinks import write_table

BLOCKS = 8  # of nodes, at least, that are compared with each other in parallel


def node_degrees(adjacency: DataFrame) -> DataFrame:
    """Neighbour entries per heading node, summed over all of its lines: (id, degree)."""
    return (adjacency.groupBy(F.col("node").alias("id"))
            .agg(F.sum(F.size("neighbors")).cast("bigint").alias("degree")))


def _cut(df: DataFrame) -> DataFrame:
    """Materialise a BFS level in the reliable checkpoint folder so the plan of the next
    level starts from files, not from the whole chain of earlier joins."""
    return df.checkpoint(eager=True)


def bfs_levels(spark: SparkSession, edges: DataFrame, source: int, max_depth: int = 10,
               target: int | None = None):
    """Breadth-first search from ``source`` over directed edges (src, dst).

    Yields ``(depth, frontier)`` for depth 0..max_depth, where ``frontier`` holds the nodes
    (id) first reached at that depth. Each level is one join of the frontier with the stored
    edges, a distinct, and an anti-join against everything already visited. Stops early when
    a level is empty or, if given, when ``target`` has been reached.
    """
    ensure_checkpoint_dir(spark)
    frontier = spark.range(1).select(F.lit(source).cast("bigint").alias("id"))
    visited = frontier
    yield 0, frontier
    if target is not None and target == source:
        return
    with Links(edges) as links:
        for depth in range(1, max_depth + 1):
            reached = (links.follow(frontier).select(F.col("dst").alias("id")).distinct()
                       .join(visited, "id", "left_anti"))
            reached = _cut(reached)
            if reached.isEmpty():
                return
            yield depth, reached
            if target is not None and not reached.where(F.col("id") == target).isEmpty():
                return
            visited = _cut(visited.unionByName(reached))
            frontier = reached


def bfs_distances(spark: SparkSession, edges: DataFrame, source: int, max_depth: int = 10
                  ) -> DataFrame:
    """(id, distance) for every node within ``max_depth`` hops of ``source``."""
    levels = [lvl.select("id", F.lit(d).cast("int").alias("distance"))
              for d, lvl in bfs_levels(spark, edges, source, max_depth)]
    out = levels[0]
    for lvl in levels[1:]:
        out = out.unionByName(lvl)
    return out


def degrees_of_separation(spark: SparkSession, edges: DataFrame, source: int, target: int,
                          max_depth: int = 10) -> DataFrame:
    """One row (distance, hits): the shortest directed distance from ``source`` to
    ``target`` (null beyond ``max_depth``) and the number of edge rows, repeats counted,
    from a node one level closer into the target. Expansion stops at the target's level."""
    if source == target:
        return spark.createDataFrame([(0, 0)], "distance int, hits bigint")
    previous = None
    for depth, level in bfs_levels(spark, edges, source, max_depth, target=target):
        if depth > 0 and not level.where(F.col("id") == target).isEmpty():
            hits = (edges.where(F.col("dst") == target)
                    .join(previous, edges["src"] == previous["id"], "left_semi"))
            return hits.agg(F.lit(depth).cast("int").alias("distance"),
                            F.count(F.lit(1)).cast("bigint").alias("hits"))
        previous = level
    return spark.createDataFrame([(None, 0)], "distance int, hits bigint")


def influence(nodes: DataFrame, edges: DataFrame, damping: float = 0.85,
              tolerance: float = 0.001) -> DataFrame:
    """PageRank of all ``nodes`` (id, distinct) over ``edges`` (src, dst), repeats counted:
    (id, score). The scores sum to 1, and each is within ``tolerance`` times itself of the exact one.

    A score is proportional to the sum of the weights of all paths that end at the node, where every
    edge passes on ``damping`` times its share of its source's weight. (Spreading the score of nodes
    without links over all nodes only scales this sum.) Paths are added two lengths at a time.
    If these two terms are between ``low`` and ``high`` times the two before them at every node,
    so are all later ones, and what is still missing lies between two geometric series. The search ends
    when these are close enough, which takes far fewer steps than waiting for the terms to vanish."""
    spark = nodes.sparkSession

    def step(weights: DataFrame) -> DataFrame:
        return (links.follow(weights).groupBy(F.col("dst").alias("id"))
                .agg((damping * F.sum(F.col("weight") * F.col("share"))).alias("weight")))

    def column(weights: DataFrame, name: str) -> DataFrame:
        return weights.select("id", F.col("weight").alias(name))

    with Links(edges) as links:
        number, steps = nodes.count(), 0
        state = nodes.select("id", F.lit(1.0).alias("total"), F.lit(1.0).alias("last"), F.lit(1.0).alias("new"))
        while True:
            first = step(state.select("id", F.col("last").alias("weight")).where("weight > 0"))
            second = step(first)
            parts = (state.select("id", "total", F.col("new").alias("old"))
                     .unionByName(column(first, "first"), allowMissingColumns=True)
                     .unionByName(column(second, "last"), allowMissingColumns=True))
            summed = parts.groupBy("id").agg(*(F.coalesce(F.sum(name), F.lit(0.0)).alias(name)
                                               for name in ("total", "old", "first", "last")))
            state = write_table(summed.withColumn("new", F.col("first") + F.col("last"))
                                .select("id", (F.col("total") + F.col("new")).alias("total"), "old", "last", "new"),
                                work_dir(spark, "influence"))
            steps += 2
            ratio = F.when(F.col("old") > 0, F.col("new") / F.col("old"))
            low, high, most = state.agg(F.min(ratio), F.max(ratio), F.max(F.col("new") / F.col("total"))).first()
            if not number or most == 0 or number * damping ** (steps + 1) / (1 - damping) <= 0.4 * tolerance:
                missing = 0.0
                break
            if steps > 2 and high < 1:  # the first step has no two terms before it
                least, greatest = low / (1 - low), high / (1 - high)
                missing = (least + greatest) / 2
                if (greatest - least) / 2 * most <= 0.4 * tolerance:
                    break
    score = F.col("total") + missing * F.col("new")
    whole = state.agg(F.sum(score)).first()[0]
    return state.select("id", (score / F.lit(whole)).alias("score"))


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links (block, id, other), sorted by block, as one row of two lists for each block in a batch."""
    for batch in batches:
        block = batch.column(0).to_numpy()
        cuts = np.flatnonzero(np.diff(block, prepend=-1, append=-1))
        lists = [pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), batch.column(i)) for i in (1, 2)]
        yield pa.RecordBatch.from_arrays([pa.array(block[cuts[:-1]]), *lists], ["block", "ids", "others"])


def _most_shared(k: int):
    """For a block of nodes, the ``k`` nodes of another block that each isn't linked to and shares the most neighbours with."""
    def run(block: pa.Table, candidates: pa.Table) -> pa.Table:
        def links(table: pa.Table, by: int) -> tuple[np.ndarray, np.ndarray]:
            ids, others = (pc.list_flatten(table[name]).to_numpy() for name in ("ids", "others"))
            order = np.argsort((ids, others)[by], kind="stable")
            return ids[order], others[order]

        ids, vias = links(block, by=0)
        names, met_at = links(candidates, by=1)
        found: list[tuple[np.ndarray, ...]] = []
        if len(ids) and len(names):
            names, near = np.unique(names, return_inverse=True)
            hubs, first = np.unique(met_at, return_index=True)
            bounds = np.append(first, len(met_at))
            # Where the neighbours of each neighbour lie in ``near``, and which candidates are linked already.
            hub = np.minimum(np.searchsorted(hubs, vias), len(hubs) - 1)
            known = hubs[hub] == vias
            starts, ends = np.where(known, bounds[hub], 0), np.where(known, bounds[hub + 1], 0)
            place = np.minimum(np.searchsorted(names, vias), len(names) - 1)
            is_name = names[place] == vias
            nodes, cuts = np.unique(ids, return_index=True)
            excluded = np.zeros(len(names), bool)
            for node, a, b in zip(nodes.tolist(), cuts.tolist(), [*cuts[1:].tolist(), len(ids)]):
                met = np.concatenate([near[s:e] for s, e in zip(starts[a:b].tolist(), ends[a:b].tolist())])
                if 16 * len(met) < len(names):
                    other, shared = np.unique(met, return_counts=True)
                else:
                    counts = np.bincount(met, minlength=len(names))
                    other = np.flatnonzero(counts)
                    shared = counts[other]
                linked = place[a:b][is_name[a:b]]
                excluded[linked] = True
                keep = ~excluded[other] & (names[other] != node)
                excluded[linked] = False
                other, shared = other[keep], shared[keep]
                if len(other) > k:
                    from_top = np.cumsum(np.bincount(shared)[::-1])
                    keep = shared >= len(from_top) - 1 - np.searchsorted(from_top, k)
                    other, shared = other[keep], shared[keep]
                    best = np.lexsort((other, -shared))[:k]
                    other, shared = other[best], shared[best]
                found.append((np.full(len(other), node), names[other], shared))
        columns = [np.concatenate(column) for column in zip(*found)] or [[]] * 3
        return pa.table({name: pa.array(column, pa.int64()) for name, column in zip(("id", "suggested_id", "shared"), columns)})
    return run


def shared_neighbours(edges: DataFrame, k: int = 10, block_links: int = 8_000_000) -> DataFrame:
    """For every node, the ``k`` nodes that it is not linked to and that share the most neighbours with it:
    (id, rank, suggested_id, shared), ties by id. An edge (src, dst) links both ways, repeats and self loops count for nothing.

    Nodes are dealt to at least ``BLOCKS`` blocks, with about ``block_links`` links each at most. Every pair of blocks is a
    group, which counts what the nodes of one share with those of the other and hands on the best ``k`` of each. So the
    pairs of nodes, whose number grows with the squares of the numbers of neighbours, are never stored: only the links
    are, twice for every block."""
    spark = edges.sparkSession
    linked = write_table(edges.select(F.explode(F.array(F.struct(F.col("src").alias("id"), F.col("dst").alias("other")),
                                                        F.struct(F.col("dst").alias("id"), F.col("src").alias("other")))).alias("link"))
                         .select("link.*").where("id <> other").distinct(), work_dir(spark, "shared_neighbours"))
    blocks = max(BLOCKS, -(-linked.count() // block_links))
    block = F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block")
    packed = write_table(linked.select(block, "id", "other").repartitionByRange("block", "id", "other")
                         .sortWithinPartitions("block", "id", "other")
                         .mapInArrow(_packed, "block long, ids array<long>, others array<long>"), work_dir(spark, "shared_neighbours"))
    every = F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(blocks - 1).cast("bigint")))
    one = packed.select(F.col("block").alias("one"), every.alias("two"), "ids", "others")
    two = packed.select(every.alias("one"), F.col("block").alias("two"), "ids", "others")
    best = one.groupBy("one", "two").cogroup(two.groupBy("one", "two")).applyInArrow(
        _most_shared(k), "id long, suggested_id long, shared long")
    ranked = rank_within(best, ["id"], [F.desc("shared"), F.asc("suggested_id")], k)
    return ranked.select("id", F.col("rank").cast("int"), "suggested_id", "shared")
