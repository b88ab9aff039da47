"""Keyed aggregates, rankings and global positions.

The aggregates are partial before the shuffle, so a hot key costs one partial row per task
rather than one row per input record; the rankings keep at most k rows per task and group
before shuffling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larkspur.session import ensure_checkpoint_dir


def value_counts(df: DataFrame, col: str, count_col: str = "n") -> DataFrame:
    """Rows per distinct value of ``col`` (nulls form one group)."""
    return df.groupBy(col).agg(F.count(F.lit(1)).alias(count_col))


def truncated_mean_by(df: DataFrame, key: str, value: str, out: str = "avg_friends"
                      ) -> DataFrame:
    """Integer mean of ``value`` per ``key``: the sum divided by the row count with the
    fraction dropped (truncating toward zero). Rows with a null key or value are ignored."""
    return (df.where(F.col(key).isNotNull() & F.col(value).isNotNull())
            .groupBy(key)
            .agg(F.sum(value).alias("_s"), F.count(F.lit(1)).alias("_n"))
            .select(key, F.expr("_s div _n").cast("bigint").alias(out)))


def rank_within(df: DataFrame, partition_by: list[str], order_by: list, k: int | None,
                rank_col: str = "rank") -> DataFrame:
    """Keep the first ``k`` rows of each partition in the given order, numbered 1..k.
    Callers order by a unique key last so that ranks are deterministic. With ``k`` set,
    Spark inserts a per-task group limit before the shuffle."""
    w = Window.partitionBy(*partition_by).orderBy(*order_by)
    ranked = df.withColumn(rank_col, F.row_number().over(w))
    return ranked.where(F.col(rank_col) <= k) if k is not None else ranked


def top_k(df: DataFrame, order_by: list, k: int, rank_col: str = "rank") -> DataFrame:
    """Global top-k with a 1-based rank. Spark plans this as a per-task top-k followed by
    a merge of at most k rows per task (TakeOrderedAndProject), never a full sort."""
    rows = df.orderBy(*order_by).limit(k)
    # The limited input has at most k rows, so numbering it in one partition is cheap.
    return rows.withColumn(rank_col, F.row_number().over(Window.orderBy(*order_by)))


def global_position(df: DataFrame, order_by: list, position_col: str = "position") -> DataFrame:
    """Number every row 1..N in the given total order without pulling rows into one task.

    The rows are range-partitioned and sorted, materialised in the checkpoint folder so the
    partitioning is fixed, counted per partition, and each row's position is its
    partition's offset (a running sum over one row per partition) plus its index there."""
    ensure_checkpoint_dir(df.sparkSession)
    tagged = (df.orderBy(*order_by)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_mid", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    local_index = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    sizes = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_size"))
    # One row per partition, so ordering them globally is cheap.
    offsets = sizes.select("_pid", (F.sum("_size").over(
        Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"))
    return (tagged.join(F.broadcast(offsets), "_pid")
            .withColumn(position_col,
                        (F.coalesce(F.col("_off"), F.lit(0)) + local_index + 1).cast("bigint"))
            .drop("_pid", "_mid", "_off"))
