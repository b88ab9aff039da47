"""Batch jobs over the social-post feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.functions.geo import haversine_m
from larkspur.functions.posts import post_digest, second_of
from larkspur.operators.aggregates import rank_within
from larkspur.operators.sketches import heavy_hitters
from larkspur.operators.sliding import sliding_counts, top_sliding
from larkspur.sources.tables import read_table

HOUR = 3600


def posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "posts")


def mentions(df: DataFrame) -> DataFrame:
    """One row per hashtag use: (post_id, received_at, tag)."""
    return df.select("post_id", "received_at", F.explode("hashtags").alias("tag"))


def tagged(df: DataFrame) -> DataFrame:
    return df.where(F.size("hashtags") > 0)


def digests(df: DataFrame, width: int = 16) -> DataFrame:
    """(batch_start, post_id, digest) of tagged posts, batches being arrival seconds."""
    return tagged(df).select(second_of(F.col("received_at")).alias("batch_start"), "post_id",
                             post_digest(F.col("text"), F.col("hashtags"), width).alias("digest"))


def within_radius(df: DataFrame, lat: float, lon: float, meters: float) -> DataFrame:
    """Rows whose location is within ``meters`` of (lat, lon), with the distance."""
    dist = haversine_m(F.col("geo.lat"), F.col("geo.lon"), lat, lon)
    return (df.where(F.col("geo").isNotNull())
            .withColumn("distance_m", dist)
            .where(F.col("distance_m") <= meters))


def tagged_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts carrying at least one hashtag entity."""
    return tagged(posts(spark, data_dir)).select("post_id", "text", "hashtags")


def hashtag_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every hashtag use, case and repeats kept."""
    return mentions(posts(spark, data_dir))


def posts_within_radius(spark: SparkSession, data_dir: str, lat: float, lon: float,
                        meters: float) -> DataFrame:
    """Located posts within ``meters`` of the centre."""
    return within_radius(posts(spark, data_dir), lat, lon, meters).select(
        "post_id", F.col("geo.lat").alias("lat"), F.col("geo.lon").alias("lon"), "distance_m")


def nearby_hashtag_counts(spark: SparkSession, data_dir: str, lat: float, lon: float,
                          meters: float) -> DataFrame:
    """Hashtag uses among posts within ``meters`` of the centre."""
    near = within_radius(posts(spark, data_dir), lat, lon, meters)
    return (near.select(F.explode("hashtags").alias("tag"))
            .groupBy("tag").agg(F.count(F.lit(1)).alias("n")))


def approx_top_hashtags_hourly(spark: SparkSession, data_dir: str, eps: float = 0.001
                               ) -> DataFrame:
    """Heavy-hitter hashtags per arrival hour, counts over-estimated by at most
    ``eps`` times the hour's mentions."""
    rows = mentions(posts(spark, data_dir)).select(
        F.timestamp_seconds(F.floor(F.unix_seconds("received_at") / HOUR) * HOUR)
        .alias("window_start"), "tag")
    return heavy_hitters(rows, "tag", eps, ["window_start"])


def hashtag_sliding_counts(spark: SparkSession, data_dir: str, length: int = 300,
                           slide: int = 1) -> DataFrame:
    """Uses per tag in every sliding window of arrival time (batch form)."""
    return (sliding_counts(mentions(posts(spark, data_dir)), "received_at", ["tag"], length,
                           slide)
            .select("window_end", "tag", "n"))


def top_hashtags_sliding(spark: SparkSession, data_dir: str, length: int = 300,
                         slide: int = 1, k: int = 10) -> DataFrame:
    """Top ``k`` tags of every sliding window (batch form)."""
    return (top_sliding(mentions(posts(spark, data_dir)), "received_at", ["tag"], k, length, slide)
            .select("window_end", "rank", "tag", "n"))


def running_post_length_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts, total code points and truncated mean length (batch form)."""
    return (posts(spark, data_dir)
            .agg(F.count(F.lit(1)).alias("posts"),
                 F.coalesce(F.sum(F.length("text")), F.lit(0)).cast("bigint").alias("chars"))
            .select("posts", "chars",
                    F.when(F.col("posts") > 0, F.expr("chars div posts")).cast("bigint")
                    .alias("mean")))
