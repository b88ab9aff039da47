"""Edges stored by their source, for jobs that follow them again and again."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larkspur.session import work_dir

PART_LINKS = 1_000_000  # links of one node that are stored together


class Links:
    """The distinct edges (src, dst) of an edge table, with the ``share`` of the source's edges that each stands for.

    They are kept in a bucketed table, so following them moves the nodes but never the edges. The links of
    a node with very many of them are cut into parts that lie in different buckets. Use it in a ``with`` block,
    which takes the table out of the session's catalog at the end."""

    def __init__(self, edges: DataFrame, part_links: int = PART_LINKS) -> None:
        spark = edges.sparkSession
        counted = edges.groupBy("src", "dst").count()
        sizes = counted.groupBy("src").agg(F.ceil(F.count("*") / part_links).alias("parts"), F.sum("count").alias("all"))
        rows = counted.join(sizes, "src").select(
            "src", F.pmod(F.xxhash64("dst"), "parts").alias("part"), "dst", (F.col("count") / F.col("all")).alias("share"), "parts")
        buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.name = f"links_{uuid.uuid4().hex}"
        (rows.repartition(buckets, "src", "part").write.bucketBy(buckets, "src", "part").sortBy("src", "part")
         .option("path", work_dir(spark, "links")).saveAsTable(self.name))
        self.table = spark.table(self.name)
        split = self.table.where("parts > 1").select(F.col("src").alias("id"), "parts").distinct()
        self.split = None if split.isEmpty() else split

    def __enter__(self) -> Links:
        return self

    def __exit__(self, *error) -> None:
        self.table.sparkSession.sql(f"DROP TABLE IF EXISTS {self.name}")

    def follow(self, nodes: DataFrame) -> DataFrame:
        """``nodes`` (id, any other columns) with each of their links: dst and share."""
        part = F.lit(0).cast("bigint")
        if self.split is not None:
            nodes = nodes.join(self.split, "id", "left")
            part = F.explode(F.sequence(part, F.coalesce("parts", F.lit(1)) - 1))
        nodes = nodes.withColumn("part", part).drop("parts")
        return nodes.join(self.table.drop("parts").withColumnRenamed("src", "id"), ["id", "part"]).drop("part")
