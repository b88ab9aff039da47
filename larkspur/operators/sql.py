"""SQL over named DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def sql_over(spark: SparkSession, query: str, **tables: DataFrame) -> DataFrame:
    """Register each DataFrame as a temporary view under its keyword name and run ``query``
    against them. Catalyst plans the statement exactly as the equivalent DataFrame code."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(query)
