"""Ranked lexical search of many queries at once over all documents.

Queries with terms in common repeat each other's work. So the largest sets of terms that queries share are
mined first, and queries and sets become a graph: a node is the sum of some terms and of smaller nodes.
Each document's weights are then added up once per node, however many queries use it.

Texts are read once and become counts of the query terms. Statistics of all documents follow from these
counts, and so do the scores. Every task keeps the best documents of each query that it meets, so
only a few rows per task and query are shuffled. More than QUERIES queries are searched in several passes."""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.llm.storage import documents, stored
from larkspur.operators.aggregates import rank_within
from larkspur.sources.tables import read_table

QUERIES = 500  # in one pass
LEAST_SHARED = 3  # terms that are worth a node of their own
CELLS = 4_000_000  # sums that a task holds at once: documents by terms and nodes

# Lower-cases A-Z and turns every other ASCII character than letters and digits into a space.
_FOLD = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def terms(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(_FOLD).split()


def sharing_graph(queries: list[set[int]], n_terms: int) -> tuple[list[list[int]], list[list[int]]]:
    """What to add up for each shared node, and for each query: terms by number, and node i as ``n_terms`` + i.
    A node only uses nodes before it.

    The two rows (queries or nodes found earlier) with most terms in common give the next node, which then
    replaces these terms in all rows that have them, until no two rows share LEAST_SHARED terms."""
    seen = np.bincount(np.fromiter(chain.from_iterable(queries), np.int64), minlength=n_terms)
    column = np.cumsum(seen > 1) - 1  # terms of a single query cannot be shared
    columns = np.flatnonzero(seen > 1)
    held = np.zeros((len(queries), len(columns)), np.float32)
    for row, found in zip(held, queries):
        row[[column[t] for t in found if seen[t] > 1]] = 1
    common = np.tril(held @ held.T, -1)
    uses: list[list[int]] = [[] for _ in queries]
    while common.size and common.max() >= LEAST_SHARED:
        a, b = np.unravel_index(common.argmax(), common.shape)
        shared = held[a] * held[b]
        users = np.flatnonzero(held @ shared == shared.sum())
        for row in users:
            uses[row].append(len(uses))
        held[users] -= shared
        held = np.vstack([held, shared])
        uses.append([])
        changed = [*users, len(uses) - 1]
        common = np.pad(common, (0, 1))
        again = held[changed] @ held.T
        common[changed] = again
        common[:, changed] = again.T
        common = np.tril(common, -1)
    # A node is used by older rows only, so the latest come first.
    place = {row: n_terms + i for i, row in enumerate(range(len(uses) - 1, len(queries) - 1, -1))}
    sums = [columns[np.flatnonzero(row)].tolist() + [place[node] for node in used] for row, used in zip(held, uses)]
    alone = [[t for t in found if seen[t] == 1] for found in queries]
    return sums[:len(queries) - 1:-1] if len(uses) > len(queries) else [], [a + b for a, b in zip(sums, alone)]


class Best:
    """The k best documents per query among those seen so far: highest score, then smallest id, null first."""

    def __init__(self, queries: int, k: int) -> None:
        self.k, self.least = k, np.ones(queries, np.int64)  # scores below are out
        self.rows = np.empty((4, 0), np.int64)  # query, score, has an id, id

    def add(self, scores: np.ndarray, has_id: np.ndarray, ids: np.ndarray) -> None:
        query, doc = np.nonzero(scores >= self.least[:, None])
        rows = np.concatenate([self.rows, [query, scores[query, doc], has_id[doc], ids[doc]]], axis=1)
        rows = rows[:, np.lexsort((rows[3], rows[2], -rows[1], rows[0]))]
        rank = np.arange(rows.shape[1]) - np.searchsorted(rows[0], rows[0])
        self.rows = rows[:, rank < self.k]
        last = rows[:, rank == self.k - 1]
        self.least[last[0]] = last[1]


def _counted(numbers):
    """Documents as counts of the query terms."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = numbers.value
        for batch in batches:
            lengths, found, counts = [], [], []
            for text in batch.column(1):
                words = terms(text.as_py())
                ids = np.fromiter(map(number.get, words, repeat(-1)), np.int32, len(words))
                ids, times = np.unique(ids[ids >= 0], return_counts=True)
                lengths.append(len(words))
                found.append(ids)
                counts.append(times)
            ends = pa.array(np.cumsum([0, *map(len, found)]), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(lengths, pa.int64()),
                 *(pa.ListArray.from_arrays(ends, pa.array(np.concatenate(part), pa.int32())) for part in (found, counts))],
                ["doc_id", "n_terms", "terms", "counts"])
    return run


def _scored(plan, k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, docs, length, nodes, queries = plan.value
        best = Best(len(queries), k)
        step = max(1, CELLS // (len(weights) + len(nodes) + len(queries)))
        for whole in batches:
            for batch in (whole.slice(at, step) for at in range(0, len(whole), step)):
                sizes = batch.column(1).to_numpy()
                norm = 100 - 90 + 90 * sizes * docs // length
                found, counts = (batch.column(i).flatten().to_numpy().astype(np.int64) for i in (2, 3))
                doc = np.repeat(np.arange(len(batch)), np.diff(batch.column(2).offsets.to_numpy()))
                sums = np.zeros((len(weights) + len(nodes), len(batch)), np.int64)
                sums[found, doc] = weights[found] * (1_000_000_000 * counts // (1000 * counts + 8 * norm[doc]))
                for i, parts in enumerate(nodes, len(weights)):
                    sums[parts].sum(axis=0, out=sums[i])
                scores = np.stack([sums[parts].sum(axis=0) for parts in queries])
                best.add(scores, batch.column(0).is_valid().to_numpy(zero_copy_only=False), batch.column(0).fill_null(0).to_numpy())
        query, score, has_id, ids = best.rows
        if len(query):
            yield pa.RecordBatch.from_arrays([pa.array(query), pa.array(ids, mask=has_id == 0), pa.array(score)],
                                             ["query", "doc_id", "score"])
    return run


def _search(docs: DataFrame, queries: list[set[bytes]], k: int) -> DataFrame:
    """(query, rank, doc_id, score) for queries given as sets of terms."""
    spark = docs.sparkSession
    numbers = {term: i for i, term in enumerate(sorted(set().union(*queries)))}
    counted = stored(docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(
        _counted(spark.sparkContext.broadcast(numbers)), "doc_id long, n_terms long, terms array<int>, counts array<int>")
        .where("n_terms > 0"), "search")
    n, length = counted.agg(F.count("*"), F.sum("n_terms")).first()
    holding = dict(counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect())  # a row per query term
    weights = np.array([math.floor(1000 * math.log((2 * n + 2) / (2 * holding.get(i, 0) + 1))) for i in range(len(numbers))], np.int64)
    plan = (weights, n, length, *sharing_graph([{numbers[t] for t in query} for query in queries], len(numbers)))
    found = counted.mapInArrow(_scored(spark.sparkContext.broadcast(plan), k), "query long, doc_id long, score long")
    return rank_within(found, ["query"], [F.desc("score"), F.asc("doc_id")], k)


def ranked_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents that score highest for each item: (item_id, rank, doc_id, score).

    ``docs`` has doc_id and text, ``items`` item_id and text, both any other columns. A term is a run of ASCII letters, digits
    and other characters beyond ASCII, with A-Z lower-cased. The weight of a term falls with the number of documents that
    hold it, its share in a score rises with its count and falls with the length of the document (BM25 in whole numbers).
    Only scores above 0 count; equal scores are in the order of doc_id, null first. Null texts have no terms. Items that
    repeat another one's id and text count once; items with one id and different texts are searched separately."""
    spark = docs.sparkSession
    items = stored(items.select("item_id", "text").where("text is not null").distinct(), "search")
    passes = math.ceil(items.count() / QUERIES)
    found = spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for part in range(passes):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == part).collect()
        rows = [(row["item_id"], set(terms(row["text"].encode()))) for row in rows]
        rows = [row for row in rows if row[1]]
        if rows:
            names = spark.createDataFrame([(i, item_id) for i, (item_id, _) in enumerate(rows)], "query long, item_id long")
            found = found.union(_search(docs, [query for _, query in rows], k).join(names, "query").select(
                "item_id", F.col("rank").cast("int"), "doc_id", "score"))
    return found


def ranked_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents closest to each benchmark item."""
    return ranked_documents(documents(spark, data_dir), read_table(spark, data_dir, "benchmark"))
