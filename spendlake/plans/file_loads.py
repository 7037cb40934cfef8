"""Loads that start from landed files or from payloads stored whole."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlake.operators import gcp
from spendlake.plans import aws_jobs, gcp_jobs
from spendlake.plans import defaults as D
from spendlake.sources import landed
from spendlake.sources.zones import ZoneStore, batch_key, run_folder


def _load(zones: ZoneStore, responses: DataFrame, lines: DataFrame, batch_ts: str,
          lossless: bool) -> DataFrame:
    b = batch_key(batch_ts)
    aws_jobs.load_responses(responses, batch_ts, zones=zones, batch=f"aws_{b}")
    gcp_jobs.load_days(lines, lines, batch_ts, lossless=lossless, zones=zones, batch=f"gcp_{b}")
    return zones.clean()


def load_landed_files(spark: SparkSession, responses: str, exports: str, root: str | None = None,
                      batch_ts: str = D.BATCH_TS) -> DataFrame:
    """Load folders of fetched cost responses and export files; returns the clean zone.

    Dates in the paths order snapshots and corrections, so a copied folder loads alike.
    """
    zones = ZoneStore(spark, root or run_folder(spark, "files"))
    return _load(zones, landed.read_aws_response_files(spark, responses),
                 landed.read_gcp_export_files(spark, exports), batch_ts, lossless=True)


def migrate_payloads(payloads: DataFrame, root: str | None = None,
                     batch_ts: str = D.BATCH_TS) -> DataFrame:
    """Load a table of payloads (id, updated_at, raw_data, source_system); returns the clean zone.

    Each AWS payload is one response, each GCP payload one array of export lines.
    A GCP payload that is no JSON array or object is quarantined.
    """
    spark = payloads.sparkSession
    zones = ZoneStore(spark, root or run_folder(spark, "migration"))
    exported = F.col("source_system") == F.lit(gcp.SOURCE_SYSTEM)
    responses = payloads.where(~exported).select(
        F.col("id").alias("response_id"), F.col("source_system").alias("account"),
        F.lit(None).cast("date").alias("run_date"), F.col("updated_at").alias("fetched_at"),
        F.col("id").cast("string").alias("object_key"), F.col("raw_data").alias("body"))
    files = payloads.where(exported).select(
        F.col("id").cast("string").alias("file_path"), F.col("updated_at").alias("landed_at"), "raw_data")
    # Each array is taken apart once; its lines are then dealt over tasks whatever file they are from.
    parts = zones.staged(gcp.lines_from_arrays(files), "payload_lines")
    zones.write_quarantine(parts.where("line_no is null").select(
        "file_path", "landed_at", F.col("line").alias("raw_data")), "gcp_payloads", batch_key(batch_ts))
    lines = parts.where("line_no is not null").select("file_path", "line_no", "landed_at", "line")
    return _load(zones, responses, lines, batch_ts, lossless=False)
