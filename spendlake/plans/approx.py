"""Approximate GCP reports: single-pass sketches with stated error bounds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlake.operators import sketches
from spendlake.plans import gcp_jobs, gcp_reports

# Projects with at least this share of lines must be reported ...
TOP_PROJECT_SHARE = 0.05
# ... and an item's count may be under-estimated by at most this share of n.
TOP_PROJECT_SLACK = 0.001


def distinct_skus_per_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per project: exact line count, estimated distinct SKUs and usage hours."""
    usage = gcp_jobs.usage_lines(spark, data_dir)
    return usage.groupBy("project").agg(
        F.count(F.lit(1)).alias("lines"),
        sketches.distinct_estimate("sku").alias("skus_est"),
        sketches.distinct_estimate("usage_start").alias("hours_est"),
    )


def export_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per service: approximate p50/p90/p99 of the export lag, exact count and max."""
    return sketches.approx_percentiles(
        gcp_reports.lag_seconds(spark, data_dir), "service", "lag",
        {"p50": 50, "p90": 90, "p99": 99},
    )


def top_projects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Projects carrying a large share of export lines, found in one pass."""
    usage = gcp_jobs.usage_lines(spark, data_dir)
    return sketches.heavy_hitters(usage, "project", TOP_PROJECT_SHARE, TOP_PROJECT_SLACK)
