"""Starting, waiting for and stopping streaming queries."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from larkspur.session import work_dir

# Process what is available, then stop: the way a replay or a scheduled run drives a job.
AVAILABLE_NOW = {"availableNow": True}


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streaming queries that are started in this block keep their state in RocksDB, so on local disks and not in the
    executors' heap, whatever the session's own setting is."""
    before = spark.conf.get(STATE_STORE, None)
    spark.conf.set(STATE_STORE, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(STATE_STORE)
        else:
            spark.conf.set(STATE_STORE, before)


def dealt_out(lines: DataFrame) -> DataFrame:
    """The rows of a stream, dealt to all tasks by their time of arrival. A file that Spark can't split is
    otherwise parsed by a single task, however large it is."""
    return lines.repartition("received_at")


def start_foreach(stream: DataFrame, handler: Callable[[DataFrame, int], None],
                  checkpoint: str, trigger: dict | None = None,
                  name: str | None = None, mode: str = "append") -> StreamingQuery:
    writer = (stream.writeStream.foreachBatch(handler).outputMode(mode)
              .option("checkpointLocation", checkpoint)
              .trigger(**(trigger or AVAILABLE_NOW)))
    if name:
        writer = writer.queryName(name)
    return writer.start()


def wait(query: StreamingQuery, stop_when: Callable[[], bool] | None = None,
         poll_seconds: float = 0.5) -> None:
    """Block until the query ends, stopping it from this thread once ``stop_when`` holds.
    Re-raises the query's failure, if any."""
    while query.isActive:
        if stop_when is not None and stop_when():
            query.stop()
            break
        query.awaitTermination(poll_seconds)
    error = query.exception()
    if error is not None:
        raise error


class StopFlag:
    """Set from inside a micro-batch handler, read by the controlling thread."""

    def __init__(self) -> None:
        self._event = threading.Event()

    def set(self) -> None:
        self._event.set()

    def __call__(self) -> bool:
        return self._event.is_set()


def run_dirs(spark: SparkSession, job: str) -> tuple[str, str]:
    """(output folder, checkpoint folder) of a fresh run of ``job``."""
    base = work_dir(spark, job)
    return f"{base}/out", f"{base}/checkpoint"


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders directly in ``path``; none if it does not exist."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [status.getPath().getName() for status in fs.listStatus(folder)] if fs.exists(folder) else []


def read_or_empty(spark: SparkSession, path: str, schema: StructType,
                  fmt: str = "parquet") -> DataFrame:
    """The table at ``path``, or an empty one when nothing has been written yet."""
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(jvm_path):
        return spark.createDataFrame([], schema)
    try:
        reader = spark.read if fmt == "parquet" else spark.read.schema(schema)
        return reader.format(fmt).load(path)
    except AnalysisException as error:
        # Nothing written yet: the folder is missing or holds no data files.
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return spark.createDataFrame([], schema)
        raise


