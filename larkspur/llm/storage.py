"""Reading the document tables and keeping intermediate tables."""

from __future__ import annotations

from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from larkspur.session import work_dir
from larkspur.sources.tables import read_table


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


_scratch: ContextVar[Scratch | None] = ContextVar("scratch", default=None)


class Scratch:
    """Tables that are stored inside a ``with`` block of this kind are removed at its end, but for ``result``s,
    which belong to the block around it."""

    def __enter__(self) -> Scratch:
        self.tables: list[tuple[SparkSession, str]] = []
        self.outer = _scratch.get()
        self.token = _scratch.set(self)
        return self

    def __exit__(self, *error) -> None:
        _scratch.reset(self.token)
        self.clear()

    def clear(self, but: int = 0) -> None:
        """Remove the tables stored so far, but for the latest ``but``."""
        old, self.tables = self.tables[:len(self.tables) - but], self.tables[len(self.tables) - but:]
        for spark, path in old:
            folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)

    def result(self, df: DataFrame, job: str) -> DataFrame:
        return _write(df, job, self.outer)


def _write(df: DataFrame, job: str, scratch: Scratch | None) -> DataFrame:
    path = work_dir(df.sparkSession, job)
    df.write.parquet(path)
    if scratch:
        scratch.tables.append((df.sparkSession, path))
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once as Parquet under the shared checkpoint folder and read back.

    This cuts the lineage with files that outlive any executor, and gives the planner the
    true size of the table, so that it broadcasts it only when it is small."""
    return _write(df, job, _scratch.get())
