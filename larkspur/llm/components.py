"""Connected components of an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larkspur.llm.storage import Scratch, stored


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (a, b) other than the roots themselves, where
    root is the smallest node of the component. Self loops and repeated edges are allowed.

    Alternating large-star and small-star steps (Kiveris et al., 2014): each turn hooks the
    neighbours of a node to the smallest of them, and the number of turns grows with the
    logarithm of the component size. Every turn is written to the shared folder."""
    with Scratch() as scratch:
        stars = stored(edges.where("a <> b")
                       .select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
                       .distinct(), "components")
        before = None
        while True:
            # Large star: what is above a node moves to the node's smallest neighbour. These are stored first,
            # so that nothing stands between the shuffle and the join, and the links of a busy node can be split.
            lowest = stored(stars.union(stars.select("root", "node")).groupBy(F.col("node").alias("root"))
                            .agg(F.min("root").alias("low")), "components")
            large = stars.join(lowest, "root").select("node", F.least("root", "low").alias("root"))
            # Small star: the other smaller neighbours of a node move to the smallest one.
            low = F.min("root").over(Window.partitionBy("node"))
            small = (large.withColumn("low", low)
                     .select(F.when(F.col("root") == F.col("low"), F.col("node")).otherwise(F.col("root")).alias("node"),
                             F.col("low").alias("root"))
                     .distinct())
            stars = stored(small, "components")
            scratch.clear(but=1)
            now = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first()
            if now == before:
                return scratch.result(stars, "components")
            before = now
