"""Writing results as tables.

Batch jobs that publish a table write Parquet and hand back a DataFrame over what was
written, so the caller's later actions read files instead of recomputing the plan.
Streaming sinks that must survive replays write one partition per micro-batch id and
overwrite only that partition, so a replayed batch leaves the table as it was.
"""

from __future__ import annotations

import re

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.session import work_dir


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                mode: str = "overwrite") -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return a DataFrame reading it back."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def file_store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path and the path in it, for tasks that write files of their own. Hadoop's names for S3 are
    those of another client."""
    return fs.FileSystem.from_uri(re.sub("^s3[an]://", "s3://", path))


def output_path(spark: SparkSession, job: str, path: str | None) -> str:
    """``path`` if given, else a fresh folder for ``job`` under the shared work folder."""
    return path or work_dir(spark, job)


def overwrite_batch(df: DataFrame, path: str, batch_id: int, column: str = "batch_id",
                    fmt: str = "parquet") -> None:
    """Replace the partition of one micro-batch (and only it) with ``df``."""
    (df.withColumn(column, F.lit(batch_id).cast("bigint"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(column).format(fmt).save(path))


class VersionedTable:
    """A table that is replaced as a whole, also by rows worked out from its present ones.

    Every version is a folder of its own, and the latest complete one counts: a failure while writing leaves the
    table as it was. A version that this object has written is removed when the second one after it is complete,
    so that readers have time to finish."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path, self.written = spark, path, []

    def _versions(self) -> list[int]:
        folder = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.path)
        store = folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        names = [status.getPath() for status in store.listStatus(folder)] if store.exists(folder) else []
        return sorted(int(name.getName()[8:]) for name in names
                      if name.getName().startswith("version=") and store.exists(name.suffix("/_SUCCESS")))

    def version(self) -> int | None:
        """Number of the latest complete version."""
        return max(self._versions(), default=None)

    def read(self, before: int | None = None) -> DataFrame | None:
        """The rows of the latest version, or of the latest one ``before`` a number; None if there is none yet."""
        latest = max((v for v in self._versions() if before is None or v < before), default=None)
        return None if latest is None else self.spark.read.parquet(f"{self.path}/version={latest}")

    def replace(self, rows: DataFrame, version: int | None = None) -> None:
        """Write the next version. Numbers only grow; a given one that exists is written again."""
        latest = self.version()
        version = version if version is not None else 0 if latest is None else latest + 1
        rows.write.mode("overwrite").parquet(f"{self.path}/version={version}")
        self.written = [v for v in self.written if v != version] + [version]
        for old in self.written[:-2]:
            folder = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.path}/version={old}")
            folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
        self.written = self.written[-2:]
