"""Item-to-item cosine similarity over co-ratings.

For two items the score uses only users who rated both: sum(x*y) divided by the product of
the square roots of sum(x*x) and sum(y*y), with no mean-centring, and 0 when that product
is 0. Strength is the number of co-rating pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def co_rated_pairs(ratings: DataFrame) -> DataFrame:
    """Every pair of one user's rating rows for two different items, smaller item first:
    (user_id, item_a, item_b, rating_a, rating_b). Repeated rows are not removed.

    This is a self equi-join on ``user_id`` with the residual ``item_a < item_b``; its
    output is quadratic in a user's activity. AQE's skew-join handling splits the
    partition of a very active user across several tasks."""
    left = ratings.select("user_id", F.col("item_id").alias("item_a"),
                          F.col("rating").alias("rating_a"))
    right = ratings.select(F.col("user_id").alias("_u"), F.col("item_id").alias("item_b"),
                           F.col("rating").alias("rating_b"))
    return (left.join(right, (left["user_id"] == right["_u"]) & (left["item_a"] < right["item_b"]))
            .select("user_id", "item_a", "item_b", "rating_a", "rating_b"))


def cosine(sxy: Column, sxx: Column, syy: Column) -> Column:
    den = F.sqrt(sxx) * F.sqrt(syy)
    return F.when(den == 0, F.lit(0.0)).otherwise(sxy / den)


def score_pairs(pairs: DataFrame, keys: list[str], x: str, y: str) -> DataFrame:
    """Score and strength per key from co-rating pair rows; the three sums and the count
    are partial aggregates, so each task ships one row per pair key."""
    return (pairs.groupBy(*keys)
            .agg(F.sum(F.col(x) * F.col(y)).alias("_sxy"),
                 F.sum(F.col(x) * F.col(x)).alias("_sxx"),
                 F.sum(F.col(y) * F.col(y)).alias("_syy"),
                 F.count(F.lit(1)).alias("strength"))
            .select(*keys, cosine(F.col("_sxy"), F.col("_sxx"), F.col("_syy")).alias("score"),
                    F.col("strength").cast("bigint").alias("strength")))


def _moments() -> list[Column]:
    """Rows, sum of ratings and sum of squared ratings of a group."""
    return [F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s"),
            F.sum(F.col("rating") * F.col("rating")).alias("q")]


def _user_item_moments(ratings: DataFrame, block_items: int) -> DataFrame:
    """Moments per (user, item), with ``blocks``: into how many blocks of about ``block_items``
    the user's items are to be cut."""
    m = ratings.where("user_id is not null").groupBy("user_id", "item_id").agg(*_moments())
    busy = (m.groupBy(F.col("user_id").alias("_busy"))
            .agg(F.ceil(F.count(F.lit(1)) / block_items).alias("_blocks")).where("_blocks > 1"))
    return (m.join(busy, F.col("user_id") == F.col("_busy"), "left")
            .withColumn("blocks", F.coalesce("_blocks", F.lit(1))).drop("_busy", "_blocks"))


def _score_moment_pairs(pairs: DataFrame, keys: list[str]) -> DataFrame:
    """Score from paired moments. A user with m rows of one item and n of the other forms
    m*n pair rows, whose sums are s_a*s_b, n_b*q_a and n_a*q_b."""
    return (pairs.groupBy(*keys)
            .agg(F.sum(F.col("s_a") * F.col("s_b")).alias("_sxy"),
                 F.sum(F.col("n_b") * F.col("q_a")).alias("_sxx"),
                 F.sum(F.col("n_a") * F.col("q_b")).alias("_syy"),
                 F.sum(F.col("n_a") * F.col("n_b")).alias("strength"))
            .select(*keys, cosine(F.col("_sxy"), F.col("_sxx"), F.col("_syy")).alias("score"),
                    F.col("strength").cast("bigint").alias("strength")))


def item_similarities(ratings: DataFrame, block_items: int = 1000) -> DataFrame:
    """(item_a, item_b, score, strength) for every co-rated item pair.

    Repeated and re-rated rows of a user and item are first folded into their moments
    (count, sum, sum of squares), so the self-join pairs distinct (user, item) rows only;
    the result equals scoring every pair of raw rows. The items of a busy user are cut into
    blocks, each of which meets all items of that user in a join group of its own."""
    m = _user_item_moments(ratings, block_items)
    left = m.select("user_id", F.pmod(F.xxhash64("item_id"), "blocks").alias("block"),
                    F.col("item_id").alias("item_a"), F.col("n").alias("n_a"),
                    F.col("s").alias("s_a"), F.col("q").alias("q_a"))
    right = m.select(F.col("user_id").alias("_u"),
                     F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)).alias("_block"),
                     F.col("item_id").alias("item_b"), F.col("n").alias("n_b"),
                     F.col("s").alias("s_b"), F.col("q").alias("q_b"))
    pairs = left.join(right, (left["user_id"] == right["_u"]) & (left["block"] == right["_block"])
                      & (left["item_a"] < right["item_b"]))
    return _score_moment_pairs(pairs, ["item_a", "item_b"])


def similarities_to(ratings: DataFrame, item: int) -> DataFrame:
    """(item_id, score, strength) of every item co-rated with ``item``.

    Equal to filtering :func:`item_similarities` to pairs containing ``item``. Only the given
    item's ratings are folded per user; the others meet them as they are read, so they are not
    shuffled unless the item's raters are too many to send to all tasks."""
    mine = (ratings.where(F.col("item_id") == item).groupBy(F.col("user_id").alias("_u"))
            .agg(*_moments()).withColumnsRenamed({"n": "n_a", "s": "s_a", "q": "q_a"}))
    others = (ratings.where(F.col("item_id") != item)
              .select("user_id", "item_id", F.lit(1).alias("n_b"), F.col("rating").alias("s_b"),
                      (F.col("rating") * F.col("rating")).alias("q_b")))
    return _score_moment_pairs(others.join(mine, others["user_id"] == mine["_u"]), ["item_id"])
