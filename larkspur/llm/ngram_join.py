"""Similarity join of documents on their word n-grams, and the groups that its links form.

Two documents link when the Jaccard similarity of their n-gram sets reaches a threshold. The
overlaps are entries of the product of the document by n-gram incidence matrix with its
transpose. It is never formed whole; bounds that follow from the set sizes leave out what
cannot reach the threshold:

1. The columns (n-gram hashes) are cut into blocks. Similar sets differ in so few columns that
   some blocks are the same in both, so only rows that share the whole content of that many blocks
   with others can link. The rarest of these blocks is enough to bring them together, so each row
   leaves out its most common ones, such as those of a passage that many documents share.
2. Rows that may link are gathered into cells of bounded weight. A large gathering is cut by
   set size, and only cells of neighbouring sizes are multiplied.
3. In a cell, overlap counts are accumulated column by column. A row with more columns of its
   own than its size allows is left out before that.
4. This is done twice: first with the blocks as columns, which are few, and then, for the rows
   that still may link, with the n-grams of their texts.

Documents with equal sets count as one row, so copies never meet each other.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from larkspur.llm.components import connected_components
from larkspur.llm.storage import Scratch, documents, stored

U = np.uint64
# Most rows and n-grams in one cell: each row weighs ROW_WEIGHT and its n-grams.
ROW_WEIGHT, CELL_WEIGHT = 1024, 4_000_000
CLASS = 1.25  # largest by smallest set size in a class


def _mix(h: np.ndarray) -> np.ndarray:
    for _ in range(2):
        h = (h ^ (h >> U(32))) * U(0xD6E8FEB86659FD93)
    return h ^ (h >> U(32))


def ngram_set(text: bytes | None, width: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the word n-grams of a UTF-8 text, with A-Z
    lower-cased. A text of fewer words than ``width`` is one n-gram; one without words is empty."""
    words = (text or b"").lower().split()  # of bytes: ASCII letters and ASCII white space only
    if not words:
        return np.empty(0, U)
    hashes = np.fromiter(map(xxh3_64_intdigest, words), U, len(words))
    width = min(width, len(words))
    grams = np.full(len(words) - width + 1, width, U)
    for i in range(width):
        grams = _mix(grams + hashes[i:i + len(grams)])
    grams.sort()
    return grams[np.concatenate(([True], grams[1:] != grams[:-1]))]


def _set_id(grams: np.ndarray) -> int:
    return int(_mix(grams).sum().view(np.int64))


def _most_different(n: int, percent: int) -> int:
    """Most n-grams by which a set of size n and a similar set differ."""
    return n * (100 - percent) // percent


def _blocks_compared(n: int, percent: int) -> int:
    """Blocks that are compared: more than similar sets can differ in."""
    return _most_different(n, percent) + _blocks_shared(n, percent)


def _blocks_shared(n: int, percent: int) -> int:
    """How many of the compared blocks are at least the same in similar sets."""
    return 4 + _most_different(n, percent) // 4


def _size_class(n: int) -> int:
    return math.floor(math.log(n, CLASS))


def block_keys(grams: np.ndarray, percent: int) -> tuple[np.ndarray, int]:
    """Hashes of the content of each compared column block of one row, and how many of them the
    row has at least in common with any similar one. The last bit of a hash is 1 for an empty block, the two
    before it tell size classes apart.

    Sets are compared within size classes, each with its own number of blocks, so that few blocks are empty;
    a set that can be similar to one of the next class has keys in both, and shares enough within one of them."""
    n = len(grams)
    if not _most_different(n, percent):
        return np.empty(0, np.int64), 0
    compared, keys = _blocks_compared(n, percent), []
    for k in range(_size_class(n), _size_class(n + _most_different(n, percent)) + 1):
        blocks = _blocks_compared(math.ceil(CLASS ** (k + 1)), percent)
        block = (grams >> U(32)) * U(blocks) >> U(32)
        end = np.searchsorted(block, compared)
        filled, starts = np.unique(block[:end], return_index=True)
        if len(starts):
            keys.append(_mix(np.add.reduceat(_mix(grams[:end] + U(k)), starts)) & ~U(7) | U(k % 4 * 2))
        empty = np.setdiff1d(np.arange(compared, dtype=U), filled, assume_unique=True)
        keys.append(_mix(_mix(empty + U(1)) + U(k)) & ~U(7) | U(k % 4 * 2 + 1))
    return np.concatenate(keys).view(np.int64), _blocks_shared(-(-n * percent // 100), percent)


def _profile(width: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in batches:
            sizes, sets, keys, needed = [], [], [], []
            for text in batch.column("text"):
                grams = ngram_set(text.as_py(), width)
                sizes.append(len(grams))
                sets.append(_set_id(grams) if len(grams) else None)
                found, least = block_keys(grams, percent)
                keys.append(found[:0] if sets[-1] in seen else found)
                seen.add(sets[-1])
                needed.append(least)
            ends = np.cumsum([0] + [len(k) for k in keys])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_hash"), pa.array(sizes, pa.int64()), pa.array(sets, pa.int64()),
                 pa.ListArray.from_arrays(pa.array(ends, pa.int32()),
                                          pa.array(np.concatenate(keys) if keys else [], pa.int64())),
                 pa.array(needed, pa.int64())],
                ["doc_id", "text_hash", "n_shingles", "set_id", "keys", "needed"])
    return run


def linked_rows(sets: list[np.ndarray], side: np.ndarray, most_own: np.ndarray,
                similar: Callable[[int, np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Links between the rows of one cell: a label per row, equal for rows that are joined by
    links, and each row's number of links. Rows of side 0 meet those of side 1; in a cell
    of side -1 all rows meet.

    A row with more than its ``most_own`` columns that no other row has links with nothing.
    ``similar`` tells from row i's overlaps with all rows to which of them it links."""
    sizes = np.array([len(s) for s in sets])
    labels, links = np.arange(len(sets)), np.zeros(len(sets), np.int64)
    rows = np.repeat(np.arange(len(sets)), sizes)
    columns, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)[1:]
    own = np.bincount(rows, weights=seen[columns] == 1, minlength=len(sets))
    keep = (own <= most_own)[rows] & (seen[columns] > 1)
    rows, columns = rows[keep], columns[keep]
    order = np.argsort(columns, kind="stable")
    posting = rows[order]
    first = np.searchsorted(columns[order], np.arange(len(seen) + 1))
    row_first = np.searchsorted(rows, np.arange(len(sets) + 1))
    across = side[0] >= 0
    for i in np.unique(rows):
        if across and side[i]:
            continue
        mine = columns[row_first[i]:row_first[i + 1]]
        lengths = first[mine + 1] - first[mine]
        at = np.repeat(first[mine] - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
        overlap = np.bincount(posting[at], minlength=len(sets))
        linked = similar(i, overlap) & ((side == 1) if across else (np.arange(len(sets)) > i))
        found = np.flatnonzero(linked)
        if len(found):
            links[i] += len(found)
            links[found] += 1
            joined = np.unique(labels[np.append(found, i)])
            labels[np.isin(labels, joined)] = joined[0]
    return labels, links


def _multiply(width: int, percent: int):
    def run(cell: pd.DataFrame) -> pd.DataFrame:
        sets = {}  # a repeated doc_id may have brought another text along
        for wanted, side, text in zip(cell["set_id"], cell["side"], cell["text"]):
            if _set_id(grams := ngram_set(text, width)) == wanted:
                sets[wanted] = grams, side
        if not sets:
            return pd.DataFrame({"a": [], "b": [], "links": []}, dtype="int64")
        ids = np.array(list(sets))
        sizes = np.array([len(grams) for grams, _ in sets.values()])
        labels, links = linked_rows(
            [grams for grams, _ in sets.values()], np.array([side for _, side in sets.values()]),
            _most_different(sizes, percent),
            lambda i, overlap: 100 * overlap >= percent * (sizes[i] + sizes - overlap))
        return pd.DataFrame({"a": ids, "b": ids[labels], "links": links})[links > 0]
    return run


def _multiply_blocks(cell: pd.DataFrame) -> pd.DataFrame:
    needed, ids = cell["needed"].to_numpy(), cell["set_id"].to_numpy()
    labels, _ = linked_rows(list(cell["keys"]), cell["side"].to_numpy(), cell["keys"].map(len).to_numpy() - needed,
                            lambda i, overlap: overlap >= np.maximum(needed, needed[i]))
    return pd.DataFrame({"a": ids, "b": ids[labels]})[ids != ids[labels]]


def _cells(rows: DataFrame, percent: int) -> DataFrame:
    """Add ``cell`` and ``side`` to rows (set_id, n_shingles, root): one output row for each
    cell in which the row takes part. Gatherings within CELL_WEIGHT share cells; larger ones
    are cut by size step and hash, and every two parts that may hold a link get a cell."""
    columns = [name for name in rows.columns if name not in ("n_shingles", "root")]
    weight = F.sum(F.col("n_shingles") + ROW_WEIGHT)
    # Sizes of similar sets are at most one step apart.
    rows = rows.withColumn("step", F.floor(F.log(F.col("n_shingles")) / float(np.log(102 / percent))))
    whole = rows.groupBy("root").agg(weight.alias("whole"))
    shared = F.lit(math.ceil(2 * whole.agg(F.sum("whole")).first()[0] / CELL_WEIGHT))
    parts = rows.groupBy("root", "step").agg(F.ceil(weight / CELL_WEIGHT).alias("parts"))
    above = parts.select("root", (F.col("step") - 1).alias("step"), F.col("parts").alias("above"))
    below = parts.select("root", (F.col("step") + 1).alias("step"), F.col("parts").alias("below"))
    rows = (rows.join(whole, "root").join(parts, ["root", "step"])
            .join(above, ["root", "step"], "left").join(below, ["root", "step"], "left")
            .withColumn("part", F.pmod(F.xxhash64("set_id"), "parts")))

    def pairs(count: str, cell) -> F.Column:
        upto = F.sequence(F.lit(0).cast("bigint"), F.coalesce(F.col(count), F.lit(0)) - 1, F.lit(1).cast("bigint"))
        return F.when(F.coalesce(F.col(count), F.lit(0)) > 0, F.transform(upto, cell)).otherwise(F.array())

    def cell(step, low, high, side):
        return F.struct(F.xxhash64("root", step, low, high).alias("cell"), side.cast("int").alias("side"))

    step, part = F.col("step"), F.col("part")
    same = pairs("parts", lambda p: cell(step, F.least(p, part) * 2, F.greatest(p, part),
                                        F.when(p == part, -1).when(p < part, 1).otherwise(0)))
    up = pairs("above", lambda p: cell(step, part * 2 + 1, p, F.lit(0)))
    down = pairs("below", lambda p: cell(step - 1, p * 2 + 1, part, F.lit(1)))
    small = F.array(F.struct(F.pmod(F.xxhash64("root"), shared).alias("cell"), F.lit(-1).alias("side")))
    return rows.select(*columns, F.inline(
        F.when(F.col("whole") <= CELL_WEIGHT, small).otherwise(F.concat(same, up, down))))


def _with_root(rows: DataFrame, edges: DataFrame) -> DataFrame:
    """Rows whose set_id is in ``edges`` (a, b), with the root of its component."""
    found = connected_components(edges)
    return rows.join(found.union(found.select("root", "root").distinct()).withColumnRenamed("node", "set_id"), "set_id")


def _sharing_blocks(profile: DataFrame, keyed: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) that connect all sets that may link, from ``profile`` (set_id, n_shingles, needed) and the
    ``keys`` of their blocks in ``keyed``.
    Sets link only if they have as many keys in common as similar sets of their sizes must have.

    Of the keys that two such sets share, the rarest one has all others behind it in both sets. So each set
    meets others by its keys without the most common ones, one fewer of these than it needs in common.
    Empty blocks are alike in many rows and count as the most common keys. They bring rows together only if both
    are sparse: have so many that these can be all they have in common."""
    is_empty = F.col("key").bitwiseAND(F.lit(1)) == 1
    # A task gives the keys of a set only once, so a large group of copies brings a few rows per task to a key.
    known = profile.where("needed > 0").select("set_id", "n_shingles", "needed").distinct()
    by_key = Window.partitionBy("key")
    common = (keyed.select("set_id", F.explode("keys").alias("key"))
              .withColumns({"held": F.count("*").over(by_key), "first": F.min("set_id").over(by_key), "last": F.max("set_id").over(by_key)})
              .where(is_empty | (F.col("first") < F.col("last"))))
    entry = F.struct(is_empty.alias("empty"), F.when(is_empty, 0).otherwise(F.col("held")).alias("held"), "key")
    sets = stored(common.groupBy("set_id", F.col("key").bitwiseAND(F.lit(6)).alias("class")).agg(F.sort_array(F.collect_set(entry)).alias("entries"))
                  .join(known, "set_id").where(F.size("entries") >= F.col("needed")), "ngrams")
    sparse = F.size(F.filter("entries", lambda e: e["empty"])) >= F.col("needed")
    rare = sets.select("set_id", sparse.alias("sparse"), F.explode(
        F.slice("entries", F.lit(1), F.size("entries") - F.col("needed") + 1)).alias("entry"))
    first = F.min("set_id").over(Window.partitionBy("entry.key"))
    meeting = stored(rare.where("sparse or not entry.empty").select(first.alias("a"), F.col("set_id").alias("b")).where("a < b").distinct(),
                     "ngrams")
    rows = stored(_with_root(sets.select("set_id", "n_shingles", "needed", F.col("entries.key").alias("keys")), meeting), "ngrams")
    if rows.isEmpty():
        return meeting.limit(0)
    return stored(_cells(rows, percent).groupBy("cell").applyInPandas(_multiply_blocks, "a bigint, b bigint"), "ngrams")


def _grouped(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """(doc_id, text_hash, n_shingles, root, component_id, n_links) for every row of ``docs`` (doc_id, text);
    ``root`` is equal in the rows of a group, and null for an empty set."""
    spark = docs.sparkSession
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    with Scratch() as scratch:
        # The keys take more space than all else, so they are worked out again rather than kept.
        keyed = texts.withColumn("text_hash", F.xxhash64("text")).mapInArrow(
            _profile(width, percent), "doc_id bigint, text_hash bigint, n_shingles bigint, set_id bigint, keys array<bigint>, needed bigint")
        profile = stored(keyed.drop("keys"), "ngrams")
        with Scratch() as inner:
            meeting = inner.result(_sharing_blocks(profile, keyed, percent), "ngrams")
        sets = (profile.where("set_id is not null").groupBy("set_id", "n_shingles")
                .agg(F.min("doc_id").alias("doc_id")))
        rows = stored(_with_root(sets, meeting), "ngrams")
        if rows.isEmpty():
            links = spark.createDataFrame([], "a bigint, b bigint, links bigint")
        else:
            links = stored(texts.join(_cells(rows, percent), "doc_id").groupBy("cell")
                           .applyInPandas(_multiply(width, percent), "a bigint, b bigint, links bigint"), "ngrams")
        linked = connected_components(links.select("a", "b")).withColumnRenamed("node", "set_id")
        counts = links.groupBy(F.col("a").alias("set_id")).agg(F.sum("links").alias("n_links"))
        grouped = sets.join(linked, "set_id", "left").withColumn("root", F.coalesce("root", "set_id"))
        smallest = grouped.groupBy("root").agg(F.min("doc_id").alias("component_id"))
        answer = stored(grouped.join(smallest, "root").join(counts, "set_id", "left")
                        .select("set_id", "root", "component_id", "n_links"), "ngrams")
        return scratch.result(
            profile.join(answer, "set_id", "left")
            .select("doc_id", "text_hash", "n_shingles", "root", F.coalesce("component_id", "doc_id").alias("component_id"),
                    F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links")), "ngrams")


def ngram_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group ``docs`` (doc_id, text, any other columns) by links: an n-gram Jaccard similarity of
    at least ``percent`` / 100.

    Returns one row per input row: doc_id, n_shingles (size of its set), component_id (smallest
    doc_id that links reach, its own included) and n_links (number of different linked sets,
    copies not counted). A null text is empty, and an empty set links with nothing, so such a
    row is alone. A text whose rows all lack a doc_id links with equal texts only."""
    return _grouped(docs, width, percent).select("doc_id", "n_shingles", "component_id", "n_links")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-copies among all documents: 4-word n-grams, similarity 0.85 or more."""
    return ngram_groups(documents(spark, data_dir), width=4, percent=85)


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep, of each group of near-copies, the document with the smallest doc_id (null last).

    If rows with different texts share a doc_id, each text is judged on its own. Rows that repeat both doc_id and text
    are one document, and stay or go together. Texts without words are in no group and stay."""
    place = F.struct(F.col("doc_id").isNull().alias("null"), "doc_id", "text_hash")
    with Scratch() as scratch:
        rows = _grouped(docs, 5, 80).where("root is not null").withColumn("place", place)
        first = stored(rows.groupBy("root").agg(F.min("place").alias("first"), F.count("*").alias("rows")).where("rows > 1"), "ngrams")
        gone = rows.join(first, "root", "left").select("doc_id", "text_hash", F.coalesce(F.col("place") != F.col("first"), F.lit(False)).alias("gone"))
        ids = stored(gone.groupBy("doc_id").agg(F.min("gone").alias("all"), F.max("gone").alias("any")).where("any"), "ngrams")
        # Nearly always a doc_id has a single text, and then the ids alone tell what goes.
        whole = scratch.result(ids.where("all and doc_id is not null").select("doc_id"), "ngrams")
        texts = scratch.result(gone.where("gone").join(
            ids.where("not all or doc_id is null").select(F.col("doc_id").alias("id")), F.col("doc_id").eqNullSafe(F.col("id")), "left_semi")
            .select(F.col("doc_id").alias("id"), F.col("text_hash").alias("hash")).distinct(), "ngrams")
    kept = docs.join(whole, "doc_id", "left_anti").select(docs.columns)
    if texts.isEmpty():
        return kept
    return kept.join(texts, F.col("doc_id").eqNullSafe(F.col("id")) & (F.xxhash64(F.col("text").cast("binary")) == F.col("hash")), "left_anti")
