"""Jobs over order-export lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.operators.aggregates import global_position
from larkspur.sources.delimited import validate_purchase_lines
from larkspur.sources.sinks import output_path, write_table
from larkspur.sources.tables import read_table


# DuckDB statement over a view ``purchases`` of valid rows: the ranked spend report.
CUSTOMER_SPEND_RANKED_SQL = """
SELECT customer_id, total, row_number() OVER (ORDER BY total, customer_id) AS position
FROM (SELECT customer_id, CAST(sum(amount) AS DECIMAL(28,2)) AS total
      FROM purchases GROUP BY customer_id) t"""


def purchase_lines_validate(spark: SparkSession, data_dir: str, out: str | None = None
                            ) -> DataFrame:
    """Write valid purchases to ``out/valid`` and rejected lines with a reason to
    ``out/quarantine``; return the valid table."""
    base = output_path(spark, "purchase_lines_validate", out)
    valid, rejects = validate_purchase_lines(read_table(spark, data_dir, "purchase_lines"))
    write_table(rejects, f"{base}/quarantine")
    return write_table(valid, f"{base}/valid")


def customer_spend_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact decimal total per customer over all valid lines (refunds subtract)."""
    valid, _ = validate_purchase_lines(read_table(spark, data_dir, "purchase_lines"))
    return valid.groupBy("customer_id").agg(
        F.sum("amount").cast("decimal(28,2)").alias("total"))


def customer_spend_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers from lowest to highest total spend with their 1-based position (ties by
    customer id), numbered without moving all rows into one task."""
    return global_position(customer_spend_totals(spark, data_dir),
                           [F.col("total"), F.col("customer_id")])
