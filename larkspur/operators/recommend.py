"""Prediction of ratings, and the best unrated items of every user."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larkspur.operators.aggregates import global_position, rank_within
from larkspur.session import work_dir
from larkspur.sources.sinks import write_table

RANK, STEPS, PENALTY = 8, 8, 0.1  # of the factorisation
DOUBT = 5.0  # ratings at the mean that every item and user gets in addition to its own
BLOCK_ITEMS = 100_000  # whose factors one task holds at once
USERS, ITEMS = 256, 4096  # scored at once


def latest_ratings(ratings: DataFrame) -> DataFrame:
    """One rating per user and item: the latest, and of several at one time the highest."""
    return ratings.groupBy("user_id", "item_id").agg(F.max_by("rating", F.struct("rated_at", "rating")).alias("rating"))


def _numbered(ids: DataFrame, name: str) -> DataFrame:
    """``name`` with a number from 1, as the factorisation takes no large ids."""
    return write_table(global_position(ids.select(name).distinct(), [name], "number").select(
        name, F.col("number").cast("int").alias("number")), work_dir(ids.sparkSession, "recommend"))


class TasteModel:
    """A rating as the mean, plus what is usual for the item and for the user, plus the product of two short
    vectors (alternating least squares on what is left). Users and items without ratings get what is known of the other."""

    def __init__(self, ratings: DataFrame, seed: int = 1) -> None:
        spark = ratings.sparkSession
        rows = write_table(ratings.select("user_id", "item_id", "rating"), work_dir(spark, "recommend"))
        self.mean = rows.agg(F.avg("rating")).first()[0] or 0.0
        over = rows.withColumn("over", F.col("rating") - self.mean)
        items = over.groupBy("item_id").agg((F.sum("over") / (F.count("*") + DOUBT)).alias("item_over"))
        over = over.join(items, "item_id").withColumn("over", F.col("over") - F.col("item_over"))
        users = over.groupBy("user_id").agg((F.sum("over") / (F.count("*") + DOUBT)).alias("user_over"))
        users, items = (_numbered(rows, name).join(found, name) for name, found in (("user_id", users), ("item_id", items)))
        left = (rows.join(users.withColumnRenamed("number", "user"), "user_id").join(items.withColumnRenamed("number", "item"), "item_id")
                .select("user", "item", (F.col("rating") - self.mean - F.col("item_over") - F.col("user_over")).alias("over").cast("float")))
        if rows.isEmpty():
            none = F.array().cast("array<float>").alias("factors")
            self.users, self.items = users.select("user_id", "user_over", none), items.select("item_id", "item_over", none)
            return
        model = ALS(rank=RANK, maxIter=STEPS, regParam=PENALTY, userCol="user", itemCol="item", ratingCol="over", seed=seed).fit(left)
        self.users, self.items = (
            write_table(known.join(factors.select(F.col("id").alias("number"), F.col("features").alias("factors")), "number").drop("number"),
                        work_dir(spark, "recommend"))
            for known, factors in ((users, model.userFactors), (items, model.itemFactors)))

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add ``predicted`` to pairs (user_id, item_id, any other columns)."""
        user, item = self.users.withColumnRenamed("factors", "_user"), self.items.withColumnRenamed("factors", "_item")
        product = F.aggregate(F.zip_with("_user", "_item", lambda a, b: (a * b).cast("double")), F.lit(0.0), lambda total, x: total + x)
        predicted = self.mean + sum(F.coalesce(part, F.lit(0.0)) for part in (F.col("item_over"), F.col("user_over"), product))
        return (pairs.join(user, "user_id", "left").join(item, "item_id", "left").withColumn("predicted", predicted)
                .drop("user_over", "item_over", "_user", "_item"))

    def best_unrated(self, ratings: DataFrame, k: int) -> DataFrame:
        """(user_id, rank, item_id, predicted): for every user the ``k`` items of highest prediction among those not in
        ``ratings`` (user_id, item_id, one row each). Ties are in the order of item_id.

        Users are scored where they lie, against one block of items after another."""
        spark = ratings.sparkSession
        users = write_table(self.users.join(ratings.groupBy("user_id").agg(F.collect_list("item_id").alias("rated")), "user_id"),
                            work_dir(spark, "recommend"))
        found = spark.createDataFrame([], "user_id long, item_id long, predicted double")
        blocks = -(-self.items.count() // BLOCK_ITEMS)
        for block in range(blocks):
            rows = self.items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).orderBy("item_id").toArrow()
            if len(rows):
                items = spark.sparkContext.broadcast((
                    rows["item_id"].to_numpy(), rows["item_over"].to_numpy() + self.mean,
                    np.array(rows["factors"].to_pylist(), np.float64)))
                found = found.union(users.select("user_id", "user_over", "factors", "rated").mapInArrow(
                    _best(items, k), "user_id long, item_id long, predicted double"))
        return rank_within(found, ["user_id"], [F.desc("predicted"), F.asc("item_id")], k).select(
            "user_id", F.col("rank").cast("int"), "item_id", "predicted")


def _best(items, k: int):
    """Scores users against a few thousand items at a time, those that are usually rated highest first. It stops when no
    item that is left can reach the best ``k`` of any user, by the lengths of the vectors (Cauchy-Schwarz)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, base, factors = items.value
        order = np.argsort(-base, kind="stable")
        place_of = np.empty(len(ids), np.int64)
        place_of[order] = np.arange(len(ids))
        names, base, factors = ids[order], base[order], factors[order]
        longest = np.maximum.accumulate(np.sqrt((factors ** 2).sum(axis=1))[::-1])[::-1]  # from each place on
        for whole in batches:
            for batch in (whole.slice(at, USERS) for at in range(0, len(whole), USERS)):
                over, vectors = batch.column(1).to_numpy(), np.array(batch.column(2).to_pylist(), np.float64)
                lengths = np.sqrt((vectors ** 2).sum(axis=1))
                rated = batch.column(3)
                user, item = np.repeat(np.arange(len(batch)), np.diff(rated.offsets.to_numpy())), rated.flatten().to_numpy()
                place = np.minimum(np.searchsorted(ids, item), len(ids) - 1)
                here = ids[place] == item
                user, place = user[here], place_of[place[here]]
                top, found = np.full((len(batch), k), -np.inf), []
                for at in range(0, len(names), ITEMS):
                    # The margin is for rounding.
                    if np.all(base[at] + over + lengths * longest[at] + 1e-9 < top.min(axis=1)):
                        break
                    scores = vectors @ factors[at:at + ITEMS].T + base[at:at + ITEMS] + over[:, None]
                    inside = (place >= at) & (place < at + ITEMS)
                    scores[user[inside], place[inside] - at] = -np.inf
                    top = np.partition(np.hstack([top, scores]), -k, axis=1)[:, -k:]
                    row, column = np.nonzero((scores >= top.min(axis=1)[:, None]) & (scores > -np.inf))
                    found.append((row, names[at + column], scores[row, column]))
                row, item, score = (np.concatenate(column) for column in zip(*found))
                best = np.lexsort((item, -score, row))
                row, item, score = row[best], item[best], score[best]
                first = np.arange(len(row)) - np.searchsorted(row, row) < k
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(row[first])), pa.array(item[first]), pa.array(score[first])],
                    ["user_id", "item_id", "predicted"])
    return run


def held_out_error(ratings: DataFrame, share: float = 0.1) -> DataFrame:
    """One row: (ratings, model_error, mean_error), the root mean square errors on a share of the ``ratings`` (one per user
    and item) of a model that has not seen them, and of always predicting the mean of the others."""
    held = F.pmod(F.xxhash64("user_id", "item_id"), F.lit(1000)) < int(1000 * share)
    model = TasteModel(ratings.where(~held))
    tried = model.predict(ratings.where(held))

    def error(predicted):
        return F.sqrt(F.avg(F.pow(F.col("rating") - predicted, F.lit(2))))

    return tried.agg(F.count("*").alias("ratings"), error(F.col("predicted")).alias("model_error"),
                     error(F.lit(model.mean)).alias("mean_error"))
