"""Reports over GCP export lines: file inventory, data quality, lateness, lag."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlake.functions import expressions as E
from spendlake.functions import schemas as S
from spendlake.operators import gcp, stats
from spendlake.plans import defaults as D
from spendlake.plans import gcp_jobs
from spendlake.sources import landed


def export_files_for_run(spark: SparkSession, data_dir: str,
                         run_date: str = D.RUN_DATE) -> DataFrame:
    """Every shard named for the day before ``run_date``, with line counts."""
    lines = gcp.select_export_files(landed.gcp_export_lines(spark, data_dir), run_date)
    flags = lines.select("file_path", "line_no", "landed_at", E.is_blank("line").alias("blank"))
    return gcp.unique_lines(flags).groupBy("file_path").agg(
        F.min("landed_at").alias("landed_at"),
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("blank"), 1)).alias("blank"),
    )


def file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed file: day, shard, landing time, line counts, usage days covered."""
    lines = landed.gcp_export_lines(spark, data_dir)
    rows = lines.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("rows"), F.min("landed_at").alias("landed_at")
    )
    c = gcp.unique_lines(gcp.project_usage_all(gcp.classify_lines(lines)))
    export_date = E.export_date_of("file_path")
    day = F.to_date("usage_start")
    valid = F.col("line_state") == "valid"
    per_file = c.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("line_state") == gcp.BLANK, 1)).alias("blank"),
        F.count(F.when(F.col("line_state") == gcp.INVALID_JSON, 1)).alias("invalid"),
        F.min(F.when(valid, day)).alias("first_usage_date"),
        F.max(F.when(valid, day)).alias("last_usage_date"),
        F.count(F.when(valid & (day < F.date_sub(export_date, 1)), 1)).alias("late_lines"),
    )
    return rows.join(per_file, "file_path").select(
        "file_path", export_date.alias("export_date"),
        E.export_shard_of("file_path").alias("shard"), "landed_at", "rows", "lines",
        "blank", "invalid", "first_usage_date", "last_usage_date", "late_lines",
    )


def invalid_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blank, invalid and over-wide lines per file and reason."""
    c = gcp.unique_lines(
        gcp.project_usage_all(gcp.classify_lines(landed.gcp_export_lines(spark, data_dir)))
    )
    width = F.filter(
        F.array(*[F.when(cond, F.lit(r)) for r, cond in gcp.width_problems()]),
        lambda x: x.isNotNull(),
    )
    reasons = (
        F.when(F.col("line_state") == gcp.BLANK, F.array(F.lit(gcp.BLANK)))
        .when(F.col("line_state") == gcp.INVALID_JSON, F.array(F.lit(gcp.INVALID_JSON)))
        .otherwise(width)
    )
    return c.select("file_path", F.explode(reasons).alias("reason")) \
        .groupBy("file_path", "reason").agg(F.count(F.lit(1)).alias("lines"))


def duplicate_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-blank texts that occur more than once within one file.

    Candidates are found on narrow rows (file, 64-bit hash of the text), so
    only lines whose hash repeats are shuffled with their text; the final
    grouping is on the exact text, so a hash collision cannot merge
    different lines.
    """
    lines = landed.gcp_export_lines(spark, data_dir).where(~E.is_blank("line")) \
        .withColumn("_h", F.xxhash64("line"))
    candidates = lines.groupBy("file_path", "_h").agg(F.count(F.lit(1)).alias("_n")) \
        .where("_n > 1").select("file_path", "_h")
    repeated = lines.join(candidates, ["file_path", "_h"], "left_semi")
    return repeated.groupBy("file_path", "line").agg(
        F.sort_array(F.collect_set("line_no")).alias("line_nos"),
        F.count(F.lit(1)).alias("rows"),
    ).where("rows > 1")


def correction_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usage keys exported in more than one file, with first and final cost."""
    usage = gcp_jobs.usage_lines(spark, data_dir)
    per_file = usage.groupBy(*gcp.USAGE_KEY, "landed_at").agg(F.sum("cost").alias("cost"))
    out = per_file.groupBy(*gcp.USAGE_KEY).agg(
        F.count(F.lit(1)).alias("files"),
        F.min_by(F.struct("cost"), "landed_at")["cost"].cast(S.SUM_TYPE).alias("first_cost"),
        F.max_by(F.struct("cost"), "landed_at")["cost"].cast(S.SUM_TYPE).alias("final_cost"),
    ).where("files > 1")
    return out.select(
        *gcp.USAGE_KEY, "files", "first_cost", "final_cost",
        E.exact_diff("final_cost", "first_cost").alias("delta"),
    )


def late_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per usage day: lines, lines exported two or more days late, and their cost."""
    usage = gcp_jobs.usage_lines(spark, data_dir)
    day = F.to_date("usage_start")
    lag = F.datediff(E.export_date_of("file_path"), day)
    late = lag >= 2
    return usage.where(day.isNotNull()).groupBy(day.alias("usage_day")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(late, 1)).alias("late_lines"),
        F.max(lag).cast("int").alias("max_lag_days"),
        F.coalesce(F.sum(F.when(late, F.col("cost"))), F.lit(0)).cast(S.SUM_TYPE)
        .alias("late_cost"),
    )


def lag_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay between usage end (offset applied) and landing, in whole seconds."""
    usage = gcp.unique_lines(
        gcp.project_usage(gcp.classify_lines(landed.gcp_export_lines(spark, data_dir)))
    )
    end = E.instant("usage_end_text")
    micros = F.unix_micros("landed_at") - F.unix_micros(end)
    lag = F.floor(micros / F.lit(1_000_000)).cast("bigint")
    return usage.where(F.col("service").isNotNull() & F.col("usage_end").isNotNull()) \
        .select("service", lag.alias("lag")).where(F.col("lag").isNotNull())


def export_lag_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact p50/p90/p99 and max of the export lag per service."""
    return stats.exact_percentiles(lag_seconds(spark, data_dir), "service", "lag",
                                   {"p50": 50, "p90": 90, "p99": 99})


def hourly_usage_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cost and lines by service and hour of day of the written usage start."""
    totals = gcp.newest_key_totals(gcp_jobs.candidate_lines(spark, data_dir)) \
        .where(F.col("usage_start").isNotNull())
    return totals.groupBy("service", F.hour("usage_start").alias("hour")).agg(
        F.sum("lines").alias("lines"),
        E.exact_sum("cost").alias("amount"),
    ).withColumn("avg_cost", F.col("amount").cast("double") / F.col("lines"))


def spend_by_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly spend per project and currency (never converted)."""
    totals = gcp.newest_key_totals(gcp_jobs.candidate_lines(spark, data_dir), ("currency",))
    return totals.groupBy(
        "project", E.month_start(F.to_date("usage_start")).alias("month"), "currency"
    ).agg(
        E.exact_sum("cost").alias("amount"),
        F.sum("lines").alias("lines"),
        F.count_distinct("sku").alias("skus"),
    )


def lossless_reference_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, the cost the reference grain drops compared with the lossless grain."""
    ref = gcp_jobs.full_rebuild_reference(spark, data_dir).groupBy("start_date").agg(
        E.exact_sum("amount").alias("reference_amount"),
        F.count(F.lit(1)).alias("reference_rows"),
    )
    loss = gcp_jobs.full_rebuild_lossless(spark, data_dir).groupBy("start_date").agg(
        E.exact_sum("amount").alias("lossless_amount"),
        F.count(F.lit(1)).alias("lossless_rows"),
    )
    zero = F.lit(0).cast(S.SUM_TYPE)
    j = ref.join(loss, "start_date", "full_outer")
    r = F.coalesce("reference_amount", zero)
    lo = F.coalesce("lossless_amount", zero)
    return j.select(
        "start_date", r.alias("reference_amount"), lo.alias("lossless_amount"),
        E.exact_diff(lo, r).alias("gap"),
        F.coalesce("reference_rows", F.lit(0)).cast("bigint").alias("reference_rows"),
        F.coalesce("lossless_rows", F.lit(0)).cast("bigint").alias("lossless_rows"),
    )
