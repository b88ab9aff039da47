"""Streaming jobs over the social-post feed.

The source is a stream of post rows with the declared ``posts`` schema, in arrival order.
A "batch" in the archive jobs is one second of arrival time (``received_at`` truncated to
the second), independent of how the engine groups rows into micro-batches.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from larkspur.functions.posts import second_of
from larkspur.plans import posts as P
from larkspur.sources.sinks import file_store, overwrite_batch
from larkspur.sources.tables import stream_table
from larkspur.streaming.runner import (StopFlag, folder_names, read_or_empty, run_dirs, start_foreach,
                                       wait)
from larkspur.streaming.windows import SlidingWindows
from larkspur.streaming.weblogs import read_latest_epoch, run_windows

TS, LONG, STR = T.TimestampType(), T.LongType(), T.StringType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


TEXTS = _schema(("post_id", LONG), ("text", STR))
DIGESTS = _schema(("batch_start", TS), ("post_id", LONG), ("digest", STR))
TAG_COUNTS = _schema(("window_end", TS), ("tag", STR), ("n", LONG))
TOP_TAGS = _schema(("window_end", TS), ("rank", T.IntegerType()), ("tag", STR), ("n", LONG))
LENGTHS = _schema(("posts", LONG), ("chars", LONG), ("mean", LONG))


def stream_post_texts_job(posts: DataFrame, out: str, checkpoint: str,
                          trigger: dict | None = None) -> StreamingQuery:
    """Append (post_id, text) of every delivered post to a Parquet table; the file sink's
    commit log makes each micro-batch land exactly once."""
    return (posts.select("post_id", "text").writeStream.format("parquet")
            .option("path", out).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def _write_digest_folders(rows: DataFrame, out: str, batch_id: int) -> None:
    """Digests as JSON lines under ``out/second=S/batch_id=N``: one folder per arrival second,
    named by its epoch second. What each micro-batch adds to a second lies in a folder of its
    own, so a replayed micro-batch replaces its own rows and nothing else.

    Tasks write the files themselves. Most seconds have a post or two, and Spark's writers take about a hundred times
    as long to set up such a small file and move it to its folder."""
    (rows.select(F.unix_seconds("batch_start").alias("second"), F.to_json(F.struct("post_id", "digest")).alias("line"))
     .repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), "second").sortWithinPartitions("second")
     .mapInArrow(_folder_per_second(out, batch_id), "second long").write.format("noop").mode("overwrite").save())


def _folder_per_second(out: str, batch_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = file_store(out)
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        for second, lines in groupby(rows, key=itemgetter(0)):
            folder = f"{base}/second={second}/batch_id={batch_id}"
            store.create_dir(folder)
            with store.open_output_stream(f"{folder}/digests.json") as file:
                file.write("".join(f"{line}\n" for _, line in lines).encode())
            yield pa.RecordBatch.from_pydict({"second": [second]})
    return run


def _read_folders(out: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = file_store(out)
        for batch in batches:
            for name in batch.column(0).to_pylist():
                for found in store.get_file_info(fs.FileSelector(f"{base}/{name}", recursive=True)):
                    if found.is_file and found.extension == "json" and found.base_name[0] not in "._":
                        with store.open_input_stream(found.path) as file:
                            lines = file.read().decode().split("\n")[:-1]
                        yield pa.RecordBatch.from_pydict({"second": [int(name[7:])] * len(lines), "line": lines})
    return run


def read_digest_folders(spark: SparkSession, out: str) -> DataFrame:
    """The archived digests. Tasks look into the folders themselves, as Spark would start a task for every few of them."""
    names = [name for name in folder_names(spark, out) if name.startswith("second=")]
    folders = spark.createDataFrame(pa.table({"name": pa.array(names, pa.string())})).repartition(len(names) // 1000 + 1)
    return (folders.mapInArrow(_read_folders(out), "second long, line string")
            .select(F.timestamp_seconds("second").alias("batch_start"), F.from_json("line", "post_id long, digest string").alias("row"))
            .select("batch_start", "row.*"))


def tagged_post_digests_job(posts: DataFrame, out: str, checkpoint: str, width: int = 16,
                            trigger: dict | None = None) -> StreamingQuery:
    """Archive a digest of every tagged post; empty micro-batches write nothing."""
    def archive(batch, batch_id):
        rows = P.digests(batch, width)
        if rows.isEmpty():
            return
        _write_digest_folders(rows, out, batch_id)
    return start_foreach(posts, archive, checkpoint, trigger)


SAVED = _schema(("batch_start", TS), ("saved", LONG), ("batch_id", LONG))


class _CaptureUntil:
    """Save whole arrival seconds in order until more than ``limit`` rows are saved.

    What each micro-batch saves is recorded per second under its id, so a second that is spread
    over micro-batches is saved whole and a replayed micro-batch changes nothing. The capture
    stops once posts of a later second than the last saved one have arrived."""

    def __init__(self, out: str, limit: int, width: int, stop: StopFlag) -> None:
        self.out, self.limit, self.width, self.stop = out, limit, width, stop

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = P.digests(batch, self.width).persist()
        try:
            earlier = (read_or_empty(spark, f"{self.out}/progress", SAVED)
                       .where(F.col("batch_id") < batch_id).select("batch_start", "saved"))
            here = rows.groupBy("batch_start").agg(F.count(F.lit(1)).alias("saved"))
            # One row per arrival second.
            before = F.sum("saved").over(Window.orderBy("batch_start")
                                         .rowsBetween(Window.unboundedPreceding, -1))
            seconds = (earlier.union(here).groupBy("batch_start").agg(F.sum("saved").alias("saved"))
                       .withColumn("before", F.coalesce(before, F.lit(0)))
                       .where(F.col("before") <= self.limit).persist())
            kept = rows.join(seconds, "batch_start", "left_semi")
            if not kept.isEmpty():
                _write_digest_folders(kept, f"{self.out}/archive", batch_id)
            total, last = seconds.agg(F.sum("saved"), F.max("batch_start")).first()
            overwrite_batch(here.join(seconds, "batch_start", "left_semi"), f"{self.out}/progress",
                            batch_id)
            seconds.unpersist()
            if (total or 0) > self.limit and not batch.where(
                    second_of(F.col("received_at")) > F.lit(last)).isEmpty():
                self.stop.set()
        finally:
            rows.unpersist()


def capture_tagged_posts_until_job(posts: DataFrame, out: str, checkpoint: str,
                                   limit: int = 100, width: int = 16,
                                   trigger: dict | None = None) -> tuple[StreamingQuery, StopFlag]:
    """Start the capture; the caller stops the query once the returned flag is set
    (:func:`larkspur.streaming.runner.wait` with ``stop_when=flag``)."""
    flag = StopFlag()
    query = start_foreach(posts, _CaptureUntil(out, limit, width, flag), checkpoint, trigger)
    return query, flag


def running_post_length_job(posts: DataFrame, out: str, checkpoint: str,
                            trigger: dict | None = None) -> StreamingQuery:
    """Running post count, total code points and truncated mean, published as a new
    epoch after every non-empty micro-batch (complete mode)."""
    totals = (posts.agg(F.count(F.lit(1)).alias("posts"),
                        F.coalesce(F.sum(F.length("text")), F.lit(0)).cast("bigint")
                        .alias("chars"))
              .select("posts", "chars",
                      F.when(F.col("posts") > 0, F.expr("chars div posts")).cast("bigint")
                      .alias("mean")))

    def publish(batch, batch_id):
        overwrite_batch(batch, out, batch_id, column="epoch")
    return (totals.writeStream.outputMode("complete").foreachBatch(publish)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def tag_windows(length: int = 300, slide: int = 1) -> SlidingWindows:
    """Uses per tag in every sliding window of arrival time."""
    return SlidingWindows(P.mentions, ("tag",), {"n": F.lit(1)}, TAG_COUNTS, length, slide)


def top_tag_windows(length: int = 300, slide: int = 1, k: int = 10) -> SlidingWindows:
    """The ``k`` most used tags of every sliding window."""
    return SlidingWindows(P.mentions, ("tag",), {"n": F.lit(1)}, TOP_TAGS, length, slide, top=k)


# ------------------------------------------- registered runs over a table folder

def _run(spark, data_dir, job_name, start, read):
    out, checkpoint = run_dirs(spark, job_name)
    wait(start(stream_table(spark, data_dir, "posts"), out, checkpoint))
    return read(spark, out)


def stream_post_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run(spark, data_dir, "stream_post_texts", stream_post_texts_job,
                lambda s, o: read_or_empty(s, o, TEXTS).select("post_id", "text"))


def tagged_post_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run(spark, data_dir, "tagged_post_digests", tagged_post_digests_job,
                read_digest_folders)


def capture_tagged_posts_until(spark: SparkSession, data_dir: str, limit: int = 100
                               ) -> DataFrame:
    out, checkpoint = run_dirs(spark, "capture_tagged_posts_until")
    query, flag = capture_tagged_posts_until_job(stream_table(spark, data_dir, "posts"), out,
                                                 checkpoint, limit)
    wait(query, stop_when=flag)
    return read_digest_folders(spark, f"{out}/archive")


def running_post_length(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run(spark, data_dir, "running_post_length", running_post_length_job,
                lambda s, o: read_latest_epoch(s, o, LENGTHS))


def hashtag_sliding_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_windows(stream_table(spark, data_dir, "posts"), P.posts(spark, data_dir), "hashtag_sliding_counts",
                       tag_windows())


def top_hashtags_sliding(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_windows(stream_table(spark, data_dir, "posts"), P.posts(spark, data_dir), "top_hashtags_sliding",
                       top_tag_windows())
