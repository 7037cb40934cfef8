"""Operational data-quality views: currency units per account, clean-table freshness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlake.functions import expressions as E
from spendlake.plans import aws_jobs
from spendlake.sources import landed


def aws_unit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Currency units of each account's current AWS spend.

    Amounts are never converted, so an account whose current rows carry more
    than one unit cannot be summed meaningfully; ``units`` > 1 flags it.
    One row per (account, unit) of the rows a full rebuild keeps.
    """
    win = aws_jobs.winners(aws_jobs.group_rows(spark, data_dir))
    per_unit = win.groupBy(F.col("source_system").alias("account"), "unit").agg(
        F.count(F.lit(1)).alias("rows"),
        E.exact_sum("amount").alias("amount"),
        F.min("start_date").alias("first_day"),
        F.max("start_date").alias("last_day"),
    )
    units = per_unit.groupBy("account").agg(F.count(F.lit(1)).alias("units"))
    return per_unit.join(units, "account")


def clean_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source: rows, usage days covered, and when the clean rows were last written."""
    clean = landed.spend_current(spark, data_dir)
    last = clean.groupBy("source_system").agg(F.max("updated_at").alias("last_updated_at"))
    stats = clean.groupBy("source_system").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("start_date").alias("first_day"),
        F.max("start_date").alias("last_day"),
        F.count(F.when(F.col("amount").isNull(), 1)).alias("null_amounts"),
    )
    touched = clean.join(last, "source_system").where(
        F.col("updated_at") == F.col("last_updated_at")
    ).groupBy("source_system").agg(F.count(F.lit(1)).alias("rows_in_last_write"))
    return stats.join(last, "source_system").join(touched, "source_system")
