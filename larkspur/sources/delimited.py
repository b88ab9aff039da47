"""Validation of delimited text exports into typed rows plus a quarantine of bad lines.

Every job here returns two DataFrames from one scan expression: the valid typed rows and
the rejected lines with a reason. Nothing is fatal; a bad line only lands in quarantine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _first_failure(checks: list[tuple]) -> F.Column:
    expr = F.lit(None).cast("string")
    for cond_failed, reason in reversed(checks):
        expr = F.when(cond_failed, F.lit(reason)).otherwise(expr)
    return expr


def validate_weather_lines(lines: DataFrame, value_col: str = "value"
                           ) -> tuple[DataFrame, DataFrame]:
    """Daily weather observations ``station,yyyymmdd,type,value,...``.

    Valid: at least four comma-separated fields, field 2 an existing calendar date written
    yyyymmdd, field 4 an optional minus sign and digits. Valid rows are
    (line_no, station_id, obs_date, entry_type, tenths) with the type kept exactly as
    written and tenths null for the missing-value marker -9999. Rejects are
    (line_no, value, reason).
    """
    f = F.split(F.col(value_col), ",", -1)
    date_txt, value_txt = F.get(f, 1), F.get(f, 3)
    obs_date = F.when(date_txt.rlike(r"\A\d{8}\z"), F.try_to_date(date_txt, "yyyyMMdd"))
    tenths = value_txt.try_cast("int")
    reason = _first_failure([
        (F.size(f) < 4, "fewer than four fields"),
        (obs_date.isNull(), "bad date"),
        (~value_txt.rlike(r"\A-?\d+\z"), "value is not an integer"),
        (tenths.isNull(), "value out of range"),
    ])
    staged = lines.select("line_no", F.col(value_col).alias("value"), reason.alias("reason"),
                          F.get(f, 0).alias("station_id"), obs_date.alias("obs_date"),
                          F.get(f, 2).alias("entry_type"), tenths.alias("tenths"))
    valid = (staged.where(F.col("reason").isNull())
             .select("line_no", "station_id", "obs_date", "entry_type",
                     F.when(F.col("tenths") != -9999, F.col("tenths")).alias("tenths")))
    rejects = staged.where(F.col("reason").isNotNull()).select("line_no", "value", "reason")
    return valid, rejects


def validate_purchase_lines(lines: DataFrame, value_col: str = "value"
                            ) -> tuple[DataFrame, DataFrame]:
    """Order-export lines ``customer_id,item_id,amount``.

    Valid: at least three comma-separated fields, the first two integers written with
    digits only, the third (spaces around it ignored) an optional minus sign, digits and
    optionally a point with one or two digits. Amounts are exact decimals. Valid rows are
    (line_no, customer_id, item_id, amount); rejects are (line_no, value, reason).
    """
    f = F.split(F.col(value_col), ",", -1)
    cust_txt, item_txt = F.get(f, 0), F.get(f, 1)
    amount_txt = F.trim(F.get(f, 2))
    cust, item = cust_txt.try_cast("bigint"), item_txt.try_cast("bigint")
    amount = amount_txt.try_cast("decimal(18,2)")
    reason = _first_failure([
        (F.size(f) < 3, "fewer than three fields"),
        (~cust_txt.rlike(r"\A\d+\z") | cust.isNull(), "bad customer id"),
        (~item_txt.rlike(r"\A\d+\z") | item.isNull(), "bad item id"),
        (~amount_txt.rlike(r"\A-?\d+(\.\d{1,2})?\z") | amount.isNull(), "bad amount"),
    ])
    staged = lines.select("line_no", F.col(value_col).alias("value"), reason.alias("reason"),
                          cust.alias("customer_id"), item.alias("item_id"),
                          amount.alias("amount"))
    valid = (staged.where(F.col("reason").isNull())
             .select("line_no", "customer_id", "item_id", "amount"))
    rejects = staged.where(F.col("reason").isNotNull()).select("line_no", "value", "reason")
    return valid, rejects
