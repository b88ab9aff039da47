"""Sliding-window counts without copying every row into every window.

A window of ``length`` seconds sliding by ``slide`` seconds ends at every multiple ``e`` of
``slide`` and covers ``[e - length, e)``. Copying each row into its ``length / slide``
windows (what ``groupBy(window(ts, length, slide))`` does) multiplies the data by 300 for
five-minute windows sliding by a second. Instead:

1. rows are counted per key and per *pane* (a slide-long interval);
2. each pane contributes +n when it enters a window and -n when it leaves, so a running
   sum of those changes per key gives the count of every window end;
3. ends are grouped in time buckets of ``bucket_panes`` panes, and the running sum runs per
   (key, bucket). A pane is routed to the at most two buckets whose ends it touches, so no
   group ever holds more than ``2 * (bucket + length)`` rows, however hot the key;
4. the constant stretches between change points are expanded into their window ends. A
   ranking first leaves out the keys that cannot reach it anywhere in their bucket.

The work is proportional to the panes plus the rows of the output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larkspur.operators.aggregates import rank_within

DEFAULT_BUCKET_SECONDS = 3600


def pane_of(ts: Column, slide: int) -> Column:
    """Index of the slide-long pane holding ``ts`` (panes start at the epoch)."""
    return F.floor(F.unix_micros(ts) / F.lit(slide * 1_000_000)).cast("bigint")


def panes_per_window(length: int, slide: int) -> int:
    if slide <= 0 or length <= 0 or length % slide:
        raise ValueError("window length must be a positive multiple of the slide")
    return length // slide


def bucket_size(length: int, slide: int, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> int:
    return max(panes_per_window(length, slide), -(-bucket_seconds // slide))


def short_bucket(length: int, slide: int) -> int:
    """A fifth of a window, or a whole one if that is no whole number of panes. Counts change little within a short
    bucket, so that few keys remain for a ranking."""
    panes = panes_per_window(length, slide)
    return panes if panes % 5 else panes // 5


def pane_counts(df: DataFrame, ts_col: str, keys: list[str], slide: int,
                measures: dict[str, Column] | None = None) -> DataFrame:
    """Rows per (keys, pane), or the sums of the given 0/1 measure expressions."""
    measures = measures or {"n": F.lit(1)}
    return (df.select(*keys, pane_of(F.col(ts_col), slide).alias("pane"),
                      *[m.cast("bigint").alias(name) for name, m in measures.items()])
            .where(F.col("pane").isNotNull())
            .groupBy(*keys, "pane")
            .agg(*[F.sum(name).alias(name) for name in measures]))


def buckets_touched(pane: Column, length: int, slide: int, bucket: int) -> Column:
    """Array of the end-buckets whose window ends a pane contributes to."""
    lp = panes_per_window(length, slide)
    return F.sequence(F.floor((pane + 1) / bucket), F.floor((pane + lp) / bucket)).cast(
        "array<bigint>")


def route(panes: DataFrame, length: int, slide: int, bucket: int) -> DataFrame:
    """A copy of each pane for every bucket whose window ends it contributes to, as ``bucket``."""
    return panes.select("*", F.explode(buckets_touched(F.col("pane"), length, slide, bucket)).alias("bucket"))


def _constant_stretches(routed: DataFrame, keys: list[str], measures: list[str], lp: int, bucket: int) -> DataFrame:
    """Per key and bucket, the stretches ``pos`` to ``next_pos`` (exclusive) of window ends with the same counts."""
    start = F.col("bucket") * bucket
    stop = start + bucket
    enter = F.struct(F.greatest(F.col("pane") + 1, start).alias("pos"),
                     *[F.col(m).alias(m) for m in measures])
    leave = F.struct(F.when(F.col("pane") + lp + 1 < stop, F.col("pane") + lp + 1).alias("pos"),
                     *[(-F.col(m)).alias(m) for m in measures])
    # One exchange on (keys, bucket) serves both the merge of changes at the same position
    # and the running sum over each (key, bucket) group. It moves panes, as each makes two changes.
    changes = (routed.repartition(*keys, "bucket")
               .select(*keys, "bucket", F.explode(F.array(enter, leave)).alias("c"))
               .select(*keys, "bucket", "c.*")
               .where(F.col("pos").isNotNull())
               .groupBy(*keys, "bucket", "pos")
               .agg(*[F.sum(m).alias(m) for m in measures])
               .where(" OR ".join(f"{m} <> 0" for m in measures)))  # as many rows may leave as enter
    w = Window.partitionBy(*keys, "bucket").orderBy("pos")
    return changes.select(
        *keys, "bucket", "pos",
        F.coalesce(F.lead("pos").over(w), (F.col("bucket") + 1) * bucket).alias("next_pos"),
        *[F.sum(m).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias(m)
          for m in measures])


def _cut(stretches: DataFrame, bucket: int) -> DataFrame:
    """The stretches of long buckets, cut where a short one of ``bucket`` begins. The long one is kept as ``span``."""
    every = F.sequence(F.floor(F.col("pos") / bucket), F.floor((F.col("next_pos") - 1) / bucket))
    start = F.col("bucket") * bucket
    return (stretches.withColumnRenamed("bucket", "span").withColumn("bucket", F.explode(every))
            .withColumn("pos", F.greatest("pos", start)).withColumn("next_pos", F.least("next_pos", start + bucket)))


def _contenders(stretches: DataFrame, keys: list[str], n: str, k: int, bucket: int) -> DataFrame:
    """The stretches of keys that can be among the first ``k`` at some window end of their bucket.

    If ``k`` keys never have fewer than t rows in a bucket, a key that always has fewer is
    never among the first ``k`` there."""
    key = Window.partitionBy(*keys, "span", "bucket")
    always = F.sum(F.col("next_pos") - F.col("pos")).over(key) == bucket  # otherwise some windows have no row of the key
    first = F.col("pos") == F.col("bucket") * bucket  # a key counts once
    by_least = Window.partitionBy("bucket").orderBy(F.desc_nulls_last("least"))
    return (stretches.withColumn("most", F.max(n).over(key))
            .withColumn("least", F.when(always & first, F.min(n).over(key))).drop("span")
            .withColumn("bound", F.nth_value("least", k).over(by_least))  # null for the first k - 1 keys, which stay
            .where(F.col("bound").isNull() | (F.col("most") >= F.col("bound"))).drop("most", "least", "bound"))


def window_stretches(panes: DataFrame, keys: list[str], measures: list[str], length: int, slide: int, bucket: int,
                     first: int | None = None, stop: int | None = None, top: int | None = None) -> DataFrame:
    """Window counts from pane counts, as stretches of window ends with the same counts: ``keys``, ``pos``, ``next_pos``
    (exclusive), both in slides since the epoch, and the measures. Windows without a counted row are left out.

    Only window ends from ``first`` up to ``stop`` (exclusive) are returned. ``top`` leaves out keys that are not among
    the first so many anywhere in their bucket, cuts stretches at the ends of buckets and adds the column ``bucket``."""
    # Every bucket gets a copy of the panes that count in it, so a ranking's short ones are cut from the stretches of long ones.
    long = bucket if top is None else bucket_size(length, slide) // bucket * bucket
    routed = route(panes, length, slide, long)
    if first is not None:
        routed = routed.where(F.col("bucket") >= first // long)
    if stop is not None:
        routed = routed.where(F.col("bucket") <= (stop - 1) // long)
    stretches = _constant_stretches(routed, keys, measures, panes_per_window(length, slide), long)
    if first is not None:
        stretches = stretches.withColumn("pos", F.greatest("pos", F.lit(first)))
    if stop is not None:
        stretches = stretches.withColumn("next_pos", F.least("next_pos", F.lit(stop)))
    total = sum((F.col(m) for m in measures[1:]), F.col(measures[0]))
    stretches = stretches.where((F.col("pos") < F.col("next_pos")) & (total > 0))
    kept = list(keys)
    if top is not None:
        stretches = _contenders(_cut(stretches, bucket), keys, measures[0], top, bucket)
        kept.append("bucket")
    return stretches.select(*kept, "pos", "next_pos", *[F.col(m).cast("bigint").alias(m) for m in measures])


def window_ends(stretches: DataFrame, keys: list[str], measures: list[str], slide: int) -> DataFrame:
    """A row for every window end of :func:`window_stretches`, as the timestamp ``window_end``."""
    return (stretches.select(*keys, *measures, F.explode(F.sequence(F.col("pos"), F.col("next_pos") - 1)).alias("end"))
            .select(*keys, F.timestamp_seconds(F.col("end") * slide).alias("window_end"), *measures))


def first_of_window(windows: DataFrame, keys: list[str], measure: str, k: int) -> DataFrame:
    """The first ``k`` keys of every window end by a measure, then by key, numbered in ``rank``. All rows of a window end
    have the same ``bucket``, by which :func:`window_stretches` has dealt them out."""
    return (rank_within(windows, ["bucket", "window_end"], [F.desc(measure), *keys], k)
            .withColumn("rank", F.col("rank").cast("int")).drop("bucket"))


def sliding_counts(df: DataFrame, ts_col: str, keys: list[str], length: int = 300,
                   slide: int = 1, measures: dict[str, Column] | None = None) -> DataFrame:
    """Per key and window end: rows (or measure sums) in ``[end - length, end)``.
    No rows for windows or keys with nothing in them."""
    measures = measures or {"n": F.lit(1)}
    panes = pane_counts(df, ts_col, keys, slide, measures)
    stretches = window_stretches(panes, keys, list(measures), length, slide, bucket_size(length, slide))
    return window_ends(stretches, keys, list(measures), slide)


def top_sliding(df: DataFrame, ts_col: str, keys: list[str], k: int, length: int = 300, slide: int = 1) -> DataFrame:
    """The ``k`` keys with most rows in every window, as ``rank`` (ties by key), keys, ``window_end`` and ``n``."""
    panes = pane_counts(df, ts_col, keys, slide)
    stretches = window_stretches(panes, keys, ["n"], length, slide, short_bucket(length, slide), top=k)
    return first_of_window(window_ends(stretches, [*keys, "bucket"], ["n"], slide), keys, "n", k)


def consecutive_pairs(points: DataFrame, pos_col: str, bucket: int) -> DataFrame:
    """(prev, next) for every pair of consecutive distinct values of an integer column.

    Values are ordered inside fixed-size buckets in parallel; only one summary row per
    non-empty bucket (its minimum and maximum) is ordered globally to join buckets up."""
    pts = points.select(F.col(pos_col).alias("p")).where(F.col("p").isNotNull()).distinct()
    pts = pts.withColumn("b", F.floor(F.col("p") / bucket))
    w = Window.partitionBy("b").orderBy("p")
    inner = (pts.select(F.lag("p").over(w).alias("prev"), F.col("p").alias("next"))
             .where(F.col("prev").isNotNull()))
    ends = pts.groupBy("b").agg(F.min("p").alias("lo"), F.max("p").alias("hi"))
    # One row per non-empty bucket: ordering these globally is cheap.
    wb = Window.orderBy("b")
    across = (ends.select(F.lag("hi").over(wb).alias("prev"), F.col("lo").alias("next"))
              .where(F.col("prev").isNotNull()))
    return inner.unionByName(across)


def idle_gaps(active_panes: DataFrame, length: int, slide: int, max_idle: int,
              start: int | None = None, end: int | None = None) -> DataFrame:
    """Outages of a monitor watching sliding windows.

    ``active_panes`` has a column ``pane``: panes holding at least one counted request. A
    window end is active when its window holds such a pane. For consecutive active ends
    ``a < b`` with no active end between them, an outage is raised at the first window end
    more than ``max_idle`` seconds after ``a``, provided ``b`` comes later still. Returns
    (last_active, alarm_at).

    With ``start`` and ``end`` (epoch seconds) the monitor runs over ``(start, end]``:
    ``start`` counts as active and ``end + slide`` closes the range, so silence at either
    end is reported too.
    """
    lp = panes_per_window(length, slide)
    bucket = bucket_size(length, slide, 86_400)
    alarm_after = (max_idle // slide + 1)  # in panes

    pairs = consecutive_pairs(active_panes, "pane", bucket)
    gaps = (pairs.where(F.col("next") > F.col("prev") + lp)
            .select((F.col("prev") + lp).alias("a"), (F.col("next") + 1).alias("b")))
    if start is not None and end is not None:
        s, e = start // slide, end // slide
        bounds = active_panes.agg(F.min("pane").alias("lo"), F.max("pane").alias("hi"))
        lead_gap = bounds.select(F.lit(None).cast("bigint").alias("a"),
                                 F.coalesce(F.col("lo") + 1, F.lit(None)).alias("b"))
        tail_gap = bounds.select((F.col("hi") + lp).alias("a"),
                                 F.lit(None).cast("bigint").alias("b"))
        gaps = (gaps.unionByName(lead_gap).unionByName(tail_gap)
                .select(F.greatest(F.coalesce("a", F.lit(s)), F.lit(s)).alias("a"),
                        F.least(F.coalesce("b", F.lit(e + 1)), F.lit(e + 1)).alias("b"))
                .where((F.col("a") < F.col("b")) & (F.col("a") <= e))
                .distinct())
    return (gaps.where(F.col("b") > F.col("a") + alarm_after)
            .select(F.timestamp_seconds(F.col("a") * slide).alias("last_active"),
                    F.timestamp_seconds((F.col("a") + alarm_after) * slide).alias("alarm_at")))
