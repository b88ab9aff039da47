"""Jobs over an adjacency file of a co-occurrence graph and its node-name dictionary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.operators import graph as g
from larkspur.operators.aggregates import top_k
from larkspur.sources import dictionaries as d
from larkspur.sources.tables import read_table

DEFAULT_SOURCE = 5306
DEFAULT_TARGET = 14


def _lines(spark, data_dir):
    return read_table(spark, data_dir, "graph_lines")


def adjacency_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """(src, dst) for every neighbour entry of every adjacency line."""
    return d.adjacency_edges(_lines(spark, data_dir))


def node_names_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """(line_no, id, name) of every well-formed dictionary line."""
    return d.parse_node_names(read_table(spark, data_dir, "node_names"))


def node_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Neighbour entries per heading node over all its lines."""
    return g.node_degrees(d.adjacency_tokens(_lines(spark, data_dir)))


def named_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Degrees paired with every name row of the node (inner join)."""
    names = node_names_parse(spark, data_dir).select("id", "name")
    return node_degrees(spark, data_dir).join(names, "id").select("id", "name", "degree")


def _first_names(spark, data_dir):
    """One name per id: the one on the smallest line number."""
    return (node_names_parse(spark, data_dir).groupBy("id")
            .agg(F.min_by("name", "line_no").alias("name")))


def most_connected_node(spark: SparkSession, data_dir: str) -> DataFrame:
    """The node with the largest degree (largest id among ties) with its name."""
    best = (node_degrees(spark, data_dir)
            .agg(F.max(F.struct("degree", "id")).alias("m"))
            .select(F.col("m.id").alias("id"), F.col("m.degree").alias("degree"))
            .where(F.col("id").isNotNull()))
    return best.join(_first_names(spark, data_dir), "id", "left").select("id", "name", "degree")


def top_connected_nodes(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` highest-degree named rows (degree desc, id, name)."""
    top = top_k(named_degrees(spark, data_dir),
                [F.desc("degree"), F.asc("id"), F.asc("name")], k)
    return top.select(F.col("rank").cast("int"), "id", "name", "degree")


def node_name_lookup(spark: SparkSession, data_dir: str, id: int) -> DataFrame:
    """Exactly one row: the id and its first name, or null."""
    probe = spark.range(1).select(F.lit(id).cast("bigint").alias("id"))
    names = node_names_parse(spark, data_dir).where(F.col("id") == id)
    first = names.groupBy("id").agg(F.min_by("name", "line_no").alias("name"))
    return probe.join(first, "id", "left").select("id", "name")


def bfs_distances(spark: SparkSession, data_dir: str, source: int = DEFAULT_SOURCE,
                  max_depth: int = 10) -> DataFrame:
    """Fewest hops from ``source`` to every node reachable within ``max_depth``."""
    return g.bfs_distances(spark, adjacency_edges(spark, data_dir), source, max_depth)


def degrees_of_separation(spark: SparkSession, data_dir: str, source: int = DEFAULT_SOURCE,
                          target: int = DEFAULT_TARGET, max_depth: int = 10) -> DataFrame:
    """(distance, hits) from ``source`` to ``target``."""
    return g.degrees_of_separation(spark, adjacency_edges(spark, data_dir), source, target,
                                   max_depth)


def separation_histogram(spark: SparkSession, data_dir: str, source: int = DEFAULT_SOURCE,
                         max_depth: int = 10) -> DataFrame:
    """Nodes per hop distance from ``source``."""
    return (bfs_distances(spark, data_dir, source, max_depth)
            .groupBy("distance").agg(F.count(F.lit(1)).alias("nodes")))


def node_influence(spark: SparkSession, data_dir: str, damping: float = 0.85) -> DataFrame:
    """PageRank score of every node, those alone on their line included, with its first name or null."""
    lines = d.adjacency_tokens(_lines(spark, data_dir))
    nodes = lines.select(F.explode(F.concat(F.array("node"), "neighbors")).alias("id")).distinct()
    scores = g.influence(nodes, adjacency_edges(spark, data_dir), damping)
    return scores.join(_first_names(spark, data_dir), "id", "left").select("id", "name", "score")


def suggested_links(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """For every node, the ``k`` nodes without a link to it that share the most neighbours with it, with their first name or null."""
    names = _first_names(spark, data_dir).select(F.col("id").alias("suggested_id"), F.col("name").alias("suggested_name"))
    return (g.shared_neighbours(adjacency_edges(spark, data_dir), k).join(names, "suggested_id", "left")
            .select("id", "rank", "suggested_id", "suggested_name", "shared"))
