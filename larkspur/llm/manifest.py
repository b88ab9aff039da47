"""Merkle manifest of a dataset: one root digest for all rows, and a proof for each of them.

The rows of each group, in order, are the leaves of a tree in which every WIDTH neighbours have a
parent; the roots of the groups are the leaves of a last tree. The witness of a node is what has to be
hashed with it, level by level, to arrive at the root.

Leaves are appended in blocks, one per task. A block is a stream of appends to open subtrees: the
nodes of an open run share one partial witness, which every later sibling extends as soon as it is
complete. The roots of blocks are appended in the same way to the tree above them, and so on, and
their witnesses continue those of their leaves. Only digests are moved, never texts."""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larkspur.llm.storage import stored
from larkspur.operators.aggregates import global_position

WIDTH = 8
LEVELS = 4  # of a tree in one block, so a task appends 4,096 leaves at once
WITNESS = "array<struct<left: string, right: string>>"


def leaf_digest(*fields: Column) -> Column:
    """SHA-256 of fields that cannot run into each other: each with its length in bytes, or ``-`` for null."""
    texts = [field.cast("string") for field in fields]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts)), 256)


def proof_digest(witness: Column) -> Column:
    return F.sha2(F.array_join(F.transform(witness, lambda step: F.concat(step["left"], step["right"])), ""), 256)


def fold(leaf: Column, witness: Column) -> Column:
    """The root that follows from a leaf and a witness."""
    return F.aggregate(witness, leaf, lambda digest, step: F.sha2(F.concat(step["left"], digest, step["right"]), 256))


class OpenTree:
    """A tree that grows by appending leaves. ``runs[level]`` holds runs of siblings; all members of a run
    share it as their witness on that level, which is partial while the run is open."""

    def __init__(self) -> None:
        self.runs: list[list[list[str]]] = []

    def append(self, digest: str, level: int = 0) -> None:
        if level == len(self.runs):
            self.runs.append([])
        runs = self.runs[level]
        if not runs or len(runs[-1]) == WIDTH:
            runs.append([])
        runs[-1].append(digest)
        if len(runs[-1]) == WIDTH:
            self._complete(level)

    def _complete(self, level: int) -> None:
        self.append(sha256("".join(self.runs[level][-1]).encode()).hexdigest(), level + 1)

    def close(self, levels: int | None = None) -> str:
        """Complete the open runs on so many levels, or until one node is left, and return that node."""
        level = 0
        while level < levels if levels is not None else len(self.runs[level]) > 1 or len(self.runs[level][0]) > 1:
            if len(self.runs[level][-1]) < WIDTH:
                self._complete(level)
            level += 1
        del self.runs[level + 1:]
        return self.runs.pop()[0][0]


class Blocks:
    """Trees in blocks of so many levels."""

    def __init__(self, levels: int) -> None:
        self.levels, self.leaves = levels, WIDTH ** levels

    def _grow(self, block: pa.Table) -> tuple[OpenTree, str]:
        """The tree of one block, and its root. A block that is a part of a larger tree has full height."""
        tree = OpenTree()
        for digest in block.column("digest").to_pylist():
            tree.append(digest)
        return tree, tree.close(self.levels if block.column("size")[0].as_py() > self.leaves else None)

    def _root(self, block: pa.Table) -> pa.Table:
        block = block.sort_by("place")
        first = block.slice(0, 1).to_pylist()[0]
        return pa.Table.from_pylist([{"tree": first["tree"], "place": first["place"] // self.leaves,
                                      "size": -(-first["size"] // self.leaves), "digest": self._grow(block)[1]}])

    def _extend(self, block: pa.Table, above: pa.Table) -> pa.Table:
        """Add witnesses to the rows of a block, and to them that of its root, which is the row of ``above``."""
        block = block.sort_by("place")
        above = above.to_pylist()[0]
        left, right, steps, first, places = [], [], [], 0, np.arange(len(block))
        for level in self._grow(block)[0].runs:
            for run in level:
                left += ["".join(run[:i]) for i in range(len(run))]
                right += ["".join(run[i + 1:]) for i in range(len(run))]
            steps.append(first + places)
            places, first = places // WIDTH, len(left)
        for step in above["witness"]:
            steps.append(np.full(len(block), len(left)))
            left.append(step["left"])
            right.append(step["right"])
        order = pa.array(np.stack(steps, axis=1).ravel() if steps else [], pa.int64())
        both = pa.StructArray.from_arrays([pa.array(side, pa.string()).take(order) for side in (left, right)], ["left", "right"])
        ends = pa.array(np.arange(len(block) + 1) * len(steps), pa.int32())
        block = block.append_column("witness", pa.ListArray.from_arrays(ends, both))
        for name in ("subroot", "root"):
            block = block.append_column(name, pa.array([above[name]] * len(block), pa.string()))
        return block

    def _dealt(self, nodes: DataFrame):
        return nodes.groupBy("tree", F.floor(F.col("place") / self.leaves).alias("block"))

    def climb(self, nodes: DataFrame) -> list[DataFrame]:
        """``nodes`` (tree, place, size of the tree, digest), the roots of their blocks, and so on up to the roots."""
        levels = [nodes]
        while len(levels) == 1 or not levels[-1].where("size > 1").isEmpty():
            thin = levels[-1].select("tree", "place", "size", "digest")
            levels.append(stored(self._dealt(thin).applyInArrow(lambda block: self._root(block), "tree long, place long, size long, digest string"),
                                 "manifest"))
        return levels

    def descend(self, levels: list[DataFrame], above: DataFrame) -> DataFrame:
        """The lowest level with witnesses, given those of the roots: ``above`` (tree, place, witness, subroot, root)."""
        for level in levels[-2::-1]:
            fields = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in level.schema)
            above = above.select("tree", "place", "witness", "subroot", "root").groupBy("tree", "place")
            above = self._dealt(level).cogroup(above).applyInArrow(
                lambda block, above: self._extend(block, above), f"{fields}, witness {WITNESS}, subroot string, root string")
        return above


def with_proofs(leaves: DataFrame, levels: int = LEVELS) -> DataFrame:
    """Add the witness, the root of the group and the root of the dataset to ``leaves`` (doc_id, group, leaf,
    received), as ``witness``, ``subroot`` and ``root``.

    Groups are in the order of their names and leaves in that of doc_id, null first; rows that repeat a doc_id
    are in the order of their digests. An empty table has no rows, and so no root."""
    blocks = Blocks(levels)
    placed = global_position(leaves, ["group", "doc_id", "leaf"])
    # Stored tables have known sizes, so a small one is broadcast, and a hot group is split in any other join.
    groups = stored(placed.groupBy(F.col("group").alias("name")).agg(F.min("position").alias("tree"), F.count("*").alias("size")),
                    "manifest")
    nodes = placed.join(groups, F.col("group").eqNullSafe(F.col("name"))).select(
        "tree", (F.col("position") - F.col("tree")).alias("place"), "size", F.col("leaf").alias("digest"), "doc_id", "received")
    leaves = blocks.climb(stored(nodes, "manifest"))
    number = groups.count()
    roots = blocks.climb(stored(global_position(leaves[-1].select("digest", F.col("tree").alias("group")), ["group"]).select(
        F.lit(0).cast("bigint").alias("tree"), (F.col("position") - 1).alias("place"), F.lit(number).cast("bigint").alias("size"),
        "digest", "group"), "manifest"))
    top = roots[-1].select("tree", "place", F.array().cast(WITNESS).alias("witness"), F.col("digest").alias("subroot"),
                           F.col("digest").alias("root"))
    groups = blocks.descend(roots, top).select(
        F.col("group").alias("tree"), F.lit(0).cast("bigint").alias("place"), "witness", F.col("digest").alias("subroot"), "root")
    return blocks.descend(leaves, groups).withColumnRenamed("digest", "leaf")


def audited(docs: DataFrame, levels: int = LEVELS) -> DataFrame:
    """Check a copy of a dataset against the manifest of the original.

    ``docs`` holds documents (doc_id, source, lang, n_chars, text) and, as ``received``, the text that the copy
    has for each. Returns per document its leaf, the roots and the digest of its proof in the original, the root
    that follows from the received text, and whether that is the right one."""
    rest = [F.col(name) for name in ("doc_id", "source", "lang", "n_chars")]
    proofs = with_proofs(stored(docs.select("doc_id", F.col("lang").alias("group"), leaf_digest(*rest, F.col("text")).alias("leaf"),
                                            leaf_digest(*rest, F.col("received")).alias("received")), "manifest"), levels)
    return (proofs.select("doc_id", "leaf", "subroot", "root", proof_digest(F.col("witness")).alias("proof_sha256"),
                          fold(F.col("received"), F.col("witness")).alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))
