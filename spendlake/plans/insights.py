"""Analytical views on top of the loads: spend anomalies and month-end forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendlake.functions import expressions as E
from spendlake.functions import schemas as S
from spendlake.operators import gcp
from spendlake.plans import aws_jobs, gcp_jobs
from spendlake.sources import landed

# Days of history that form the normal pattern of a day's spend.
BASELINE_DAYS = 28
# Minimum number of earlier days with spend before a day can be judged.
MIN_OBSERVATIONS = 7
# Distance from the baseline mean, in standard deviations, that is flagged.
Z_THRESHOLD = 3.0
# Recent days whose average drives the short-term run rate of a forecast.
RECENT_DAYS = 7


def _flag(daily: DataFrame, entity: list[str]) -> DataFrame:
    """Score each day against the previous ``BASELINE_DAYS`` calendar days of its entity.

    The window is partitioned by entity (one source, or one source and
    service) and ordered by day, so a partition holds one row per day.
    """
    day_no = F.unix_date("start_date")
    w = (Window.partitionBy(*entity).orderBy(day_no)
         .rangeBetween(-BASELINE_DAYS, -1))
    scored = daily.select(
        "*",
        F.avg("amount").over(w).alias("baseline_mean"),
        F.stddev_samp("amount").over(w).alias("baseline_std"),
        F.count("amount").over(w).alias("observations"),
    )
    z = (F.col("amount") - F.col("baseline_mean")) / F.col("baseline_std")
    return scored.withColumn("z_score", z).where(
        (F.col("observations") >= MIN_OBSERVATIONS)
        & (F.col("baseline_std") > 0)
        & (F.abs(F.col("z_score")) >= Z_THRESHOLD)
    ).withColumn(
        "direction", F.when(F.col("z_score") > 0, F.lit("spike")).otherwise(F.lit("drop"))
    )


def daily_spend_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days whose spend per source, or per source and service, departs from normal.

    Daily spend comes from the clean table.  ``versions`` counts the conform
    versions behind that day's keys, so a flagged day can be told apart
    from one that is still being restated.
    """
    clean = landed.spend_current(spark, data_dir)
    by_source = clean.groupBy("source_system", "start_date").agg(
        E.exact_sum("amount").cast("double").alias("amount")
    ).where(F.col("amount").isNotNull())
    by_service = clean.groupBy("source_system", "resource_group", "start_date").agg(
        E.exact_sum("amount").cast("double").alias("amount")
    ).where(F.col("amount").isNotNull())
    source_flags = _flag(by_source, ["source_system"]).select(
        F.lit("source").alias("level"), "source_system",
        F.lit(None).cast("string").alias("resource_group"), "start_date", "amount",
        "baseline_mean", "baseline_std", "observations", "z_score", "direction",
    )
    service_flags = _flag(by_service, ["source_system", "resource_group"]).select(
        F.lit("service").alias("level"), "source_system", "resource_group", "start_date",
        "amount", "baseline_mean", "baseline_std", "observations", "z_score", "direction",
    )
    versions = landed.spend_versions(spark, data_dir).groupBy(
        "source_system", "start_date"
    ).agg(F.count(F.lit(1)).alias("versions"))
    return source_flags.unionByName(service_flags).join(
        versions, ["source_system", "start_date"], "left"
    ).withColumn("versions", F.coalesce("versions", F.lit(0)).cast("bigint"))


def account_daily_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current daily spend per account and currency from the landed data of both providers."""
    aws_rows = aws_jobs.winners(aws_jobs.group_rows(spark, data_dir)).select(
        F.col("source_system").alias("account"), F.col("unit").alias("currency"), "start_date", "amount")
    totals = gcp.newest_key_totals(gcp_jobs.candidate_lines(spark, data_dir), ("currency",))
    gcp_rows = totals.where(gcp.passes_widths() & F.col("usage_start").isNotNull()).select(
        F.lit(gcp.SOURCE_SYSTEM).alias("account"), "currency",
        F.to_date("usage_start").alias("start_date"), F.col("cost").alias("amount"))
    return aws_rows.unionByName(gcp_rows).groupBy("account", "currency", "start_date").agg(
        E.exact_sum("amount").alias("daily"))


def month_end_spend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-end spend per account, currency and month from the month-to-date daily totals.

    ``forecast`` extends the average daily spend of the month so far (days
    1 to the last reported day) to the whole month; ``forecast_recent``
    adds the remaining days at the average of the last ``RECENT_DAYS``
    reported days.  An account billed in several currencies has a row for each.
    """
    daily = account_daily_spend(spark, data_dir).withColumn(
        "month", E.month_start("start_date")
    )
    w = Window.partitionBy("account", "currency", "month").orderBy(F.col("start_date").desc())
    ranked = daily.withColumn("_recent", F.row_number().over(w) <= RECENT_DAYS)
    per_month = ranked.groupBy("account", "currency", "month").agg(
        F.max("start_date").alias("last_day"),
        F.count(F.lit(1)).alias("days_reported"),
        F.coalesce(F.sum("daily"), F.lit(0)).cast(S.SUM_TYPE).alias("month_to_date"),
        F.avg(F.when(F.col("_recent"), F.col("daily").cast("double"))).alias("recent_rate"),
    )
    elapsed = F.dayofmonth("last_day")
    days_in_month = F.dayofmonth(F.last_day("month"))
    mtd = F.col("month_to_date").cast("double")
    return per_month.select(
        "account", "currency", "month", "last_day", "days_reported", "month_to_date",
        (mtd / elapsed).alias("daily_run_rate"),
        (mtd / elapsed * days_in_month).alias("forecast"),
        (mtd + F.coalesce(F.col("recent_rate"), F.lit(0.0)) * (days_in_month - elapsed))
        .alias("forecast_recent"),
    )


def service_movers(spark: SparkSession, data_dir: str, last_day: str | None = None,
                   days: int = 31) -> DataFrame:
    """Services by how much their spend changed between two periods of ``days`` days.

    The current period ends on ``last_day``, by default the latest day of the clean
    table, and the previous one ends just before it.  Services are ranked within
    their source by the size of the change; equal changes share a rank.
    """
    rows = landed.spend_current(spark, data_dir)
    if last_day is None:
        last_day = rows.agg(F.max("start_date")).first()[0]
    last = E.lit_date(last_day)
    current = F.col("start_date") > F.date_sub(last, days)

    def total(within: F.Column) -> F.Column:
        return F.coalesce(F.sum(F.when(within, F.col("amount"))), F.lit(0)).cast(S.SUM_TYPE)

    totals = rows.where((F.col("start_date") > F.date_sub(last, 2 * days)) & (F.col("start_date") <= last)) \
        .groupBy("source_system", "resource_group") \
        .agg(total(current).alias("current_amount"), total(~current).alias("previous_amount")) \
        .withColumn("change", E.exact_diff("current_amount", "previous_amount"))
    by_size = Window.partitionBy("source_system").orderBy(F.abs("change").desc())
    return totals.withColumn("rank", F.rank().over(by_size))
