"""Streaming jobs over the landed billing tables."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlake.functions import expressions as E
from spendlake.functions import schemas as S
from spendlake.operators import aws, gcp
from spendlake.plans import aws_jobs, gcp_jobs
from spendlake.sources import landed
from spendlake.sources.zones import (
    ZoneStore,
    ensure_checkpoint_dir,
    in_partitions,
    persisted,
    rebalanced,
    run_folder,
)

AWS_GROUPS_DDL = (
    "response_id bigint, source_system string, fetched_at timestamp, start_date date, "
    "end_date date, resource_group string, region string, amount decimal(28,10), "
    "unit string, estimated boolean, day_no int, group_no int"
)
LINE_STATE_DDL = "file_path string, line_no bigint, landed_at timestamp, line_state string"


def read_stream(spark: SparkSession, data_dir: str, table: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A landed table as a file stream (new files are picked up in modification order)."""
    reader = spark.readStream.schema(S.ddl(landed.TABLE_DDL[table]))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = landed.table_path(data_dir, table)
    if os.path.isdir(path) or "://" in path:
        return reader.parquet(path)
    return reader.option("pathGlobFilter", os.path.basename(path)) \
        .parquet(os.path.dirname(path) or ".")


def run_available(stream: DataFrame, handler, checkpoint: str) -> None:
    """Process everything available now through ``handler`` and stop."""
    q = (stream.writeStream.foreachBatch(handler)
         .option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def batch_time(spark: SparkSession) -> str:
    """Load time stamped on rows written by one micro-batch."""
    return dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%S.%fZ")


# --- AWS --------------------------------------------------------------------

class AwsBatchLoader:
    """Loads one micro-batch of landed AWS responses.

    Group rows are kept in the ``aws_groups`` history zone.  The clean keys
    the batch touches are re-decided from every stored group row of those
    keys, so a late-landed response wins exactly as in a full rebuild.
    """

    def __init__(self, zones: ZoneStore, write_raw: bool = True, protect_seed: bool = False):
        self.zones = zones
        self.write_raw = write_raw
        self.protect_seed = protect_seed

    def history(self) -> DataFrame:
        """Stored group rows of all batches, partitioned by batch, source and month."""
        return self.zones.read_or_empty(self.zones.path("aws_groups"),
                                        AWS_GROUPS_DDL + ", batch string, month date")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        ts = batch_time(spark)
        b = f"aws_{batch_id}"
        with persisted(aws.parse_responses(aws.unique_responses(batch))) as parsed:
            checked = aws.checked_groups(aws.response_days(parsed))
            if self.write_raw:
                self.zones.append_raw(aws_jobs.raw_rows(batch, parsed))
            (aws.group_rows(checked, "day_no", "group_no").withColumn("month", E.month_start("start_date"))
             .write.mode("overwrite").partitionBy("source_system", "month")
             .parquet(self.zones.path("aws_groups", f"batch={b}")))
            self.zones.write_quarantine(aws.rejected_groups(checked), "aws_groups", b)
            self.zones.write_quarantine(aws.invalid_responses(parsed), "aws_responses", b)
        rows = spark.read.schema(S.ddl(AWS_GROUPS_DDL + ", month date")) \
            .parquet(self.zones.path("aws_groups", f"batch={b}"))
        self.zones.write_conform(aws_jobs.as_conform(rows.drop("month"), ts), b)
        touched = aws_jobs.keyed(rows).select(*aws_jobs.AWS_KEY, "month").distinct()
        # History is partitioned by (source, month), so other months are not read.
        history = self.history().where(in_partitions(touched, "source_system", "month"))
        rows_of_keys = aws_jobs.keyed(history.drop("batch", "month")).join(
            touched.drop("month"), aws_jobs.AWS_KEY, "left_semi")
        updates = aws_jobs.as_spend(aws_jobs.winners(rows_of_keys))
        self.zones.merge_clean(updates, ts, self.protect_seed)


# --- GCP --------------------------------------------------------------------

class GcpBatchLoader:
    """Loads one micro-batch of landed export lines at the lossless grain.

    Usage lines are kept in the ``gcp_usage`` history zone.  Every usage day
    the batch touches is recomputed from all stored lines of that day, so a
    late line adds to the day's total instead of replacing it.  With
    ``daily_rollup`` the result is kept as the per-(day, service, region)
    rollup table instead of being merged into the clean zone.
    """

    def __init__(self, zones: ZoneStore, write_raw: bool = True, daily_rollup: bool = False,
                 protect_seed: bool = False):
        self.zones = zones
        self.write_raw = write_raw
        self.daily_rollup = daily_rollup
        self.protect_seed = protect_seed

    def history(self) -> DataFrame:
        """Stored usage lines of all batches, partitioned by batch and usage day."""
        return self.zones.read_or_empty(self.zones.path("gcp_usage"),
                                        S.USAGE_DDL + ", batch string, usage_day date")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        ts = batch_time(spark)
        b = f"gcp_{batch_id}"
        with persisted(gcp.classify_lines(batch)) as classified:
            usage = gcp.unique_lines(gcp.project_usage(classified).drop("usage_end_text"))
            if self.write_raw:
                gcp_jobs.append_raw(classified, self.zones)
            (usage.withColumn("usage_day", F.to_date("usage_start"))
             .write.mode("overwrite").partitionBy("usage_day")
             .parquet(self.zones.path("gcp_usage", f"batch={b}")))
            self.zones.write_quarantine(gcp.invalid_lines(classified), "gcp_lines", b)
        stored = spark.read.schema(S.ddl(S.USAGE_DDL + ", usage_day date")) \
            .parquet(self.zones.path("gcp_usage", f"batch={b}")).drop("usage_day")
        gcp_jobs.set_lines_aside(stored, self.zones, b)
        days = gcp_jobs.touched_days(stored)
        # History is partitioned by usage day, so other days are not read.  Copies
        # of one line can arrive in different batches: keep one per
        # (file_path, line_no) across the history.
        history = self.history().where(in_partitions(days.select(F.col("day").alias("usage_day")), "usage_day"))
        lines = gcp.unique_lines(history.drop("batch", "usage_day"))
        if self.daily_rollup:
            rollup = gcp.daily_rollup_lossless(gcp.newest_key_totals(lines))
            self.write_rollup(rollup)
            return
        ensure_checkpoint_dir(spark)
        updates = gcp_jobs.lossless_clean(lines).checkpoint(eager=True)
        self.zones.write_conform(gcp_jobs.as_conform(updates, ts), b)
        self.zones.merge_clean(updates, ts, self.protect_seed)

    def write_rollup(self, rollup: DataFrame) -> None:
        ensure_checkpoint_dir(rollup.sparkSession)
        (rebalanced(rollup.checkpoint(eager=True), "start_date")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("start_date").parquet(self.zones.path("gcp_daily")))

    def rollup(self) -> DataFrame:
        ddl = ("end_date date, resource_group string, amount decimal(28,10), "
               "source_system string, tags string, region string, start_date date")
        return self.zones.read_or_empty(self.zones.path("gcp_daily"), ddl).select(*S.SPEND_COLUMNS)


class FileMonitor:
    """Keeps per-file line counts; touched files are recounted from stored lines."""

    def __init__(self, zones: ZoneStore):
        self.zones = zones

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        b = f"files_{batch_id}"
        states = gcp.classify_lines(batch).select(
            "file_path", "line_no", "landed_at", "line_state",
            E.export_date_of("file_path").alias("export_date"),
        )
        states.write.mode("overwrite").parquet(self.zones.path("gcp_line_states", f"batch={b}"))
        touched = spark.read.parquet(self.zones.path("gcp_line_states", f"batch={b}")) \
            .select(F.col("export_date").alias("touched_date")).distinct()
        history = self.zones.read_or_empty(
            self.zones.path("gcp_line_states"), LINE_STATE_DDL + ", export_date date, batch string"
        ).join(touched, F.col("export_date").eqNullSafe(F.col("touched_date")), "left_semi")
        uniq = history.dropDuplicates(["file_path", "line_no"])
        counts = history.groupBy("file_path").agg(
            F.count(F.lit(1)).alias("rows"), F.min("landed_at").alias("landed_at"),
            F.any_value("export_date").alias("export_date"),
        ).join(uniq.groupBy("file_path").agg(
            F.count(F.lit(1)).alias("lines"),
            F.count(F.when(F.col("line_state") == gcp.BLANK, 1)).alias("blank"),
            F.count(F.when(F.col("line_state") == gcp.INVALID_JSON, 1)).alias("invalid"),
        ), "file_path")
        ensure_checkpoint_dir(spark)
        (rebalanced(counts.checkpoint(eager=True), "export_date")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("export_date").parquet(self.zones.path("gcp_file_monitor")))

    def result(self) -> DataFrame:
        ddl = ("file_path string, rows bigint, landed_at timestamp, lines bigint, "
               "blank bigint, invalid bigint, export_date date")
        return self.zones.read_or_empty(self.zones.path("gcp_file_monitor"), ddl).select(
            "file_path", "landed_at", "rows", "lines", "blank", "invalid"
        )


def _zones(spark: SparkSession, root: str) -> ZoneStore:
    return ZoneStore(spark, root)


def _root(spark: SparkSession, root: str | None, name: str) -> str:
    """The given zone root, else a fresh folder under ``spark.checkpoint.dir``."""
    return root or run_folder(spark, name)


def raw_ingest(spark: SparkSession, data_dir: str, root: str | None = None,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream both landed tables into the raw zone; returns the raw zone."""
    root = _root(spark, root, "stream")
    zones = _zones(spark, root)
    aws_stream = read_stream(spark, data_dir, landed.AWS_RESPONSES, max_files_per_trigger)
    gcp_stream = read_stream(spark, data_dir, landed.GCP_EXPORT_LINES, max_files_per_trigger)

    def append(rows: DataFrame) -> None:
        with persisted(rows) as rows:
            zones.append_raw(rows)

    run_available(aws_stream, lambda df, _: append(aws_jobs.raw_rows(df)),
                  os.path.join(root, "_checkpoints", "raw_aws"))
    run_available(gcp_stream, lambda df, _: append(gcp_jobs.raw_rows(df)),
                  os.path.join(root, "_checkpoints", "raw_gcp"))
    return zones.raw().drop("load_date")


def aws_latest_spend(spark: SparkSession, data_dir: str, root: str | None = None,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream AWS responses and keep the newest amount per clean key."""
    root = _root(spark, root, "stream")
    zones = _zones(spark, root)
    run_available(read_stream(spark, data_dir, landed.AWS_RESPONSES, max_files_per_trigger),
                  AwsBatchLoader(zones, write_raw=False, protect_seed=True),
                  os.path.join(root, "_checkpoints", "aws_latest"))
    return zones.clean().select(*S.SPEND_COLUMNS)


def gcp_daily_spend(spark: SparkSession, data_dir: str, root: str | None = None,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream export lines and keep lossless daily spend per service and region."""
    root = _root(spark, root, "stream")
    zones = _zones(spark, root)
    loader = GcpBatchLoader(zones, write_raw=False, daily_rollup=True)
    run_available(read_stream(spark, data_dir, landed.GCP_EXPORT_LINES, max_files_per_trigger),
                  loader, os.path.join(root, "_checkpoints", "gcp_daily"))
    return loader.rollup()


def export_file_monitor(spark: SparkSession, data_dir: str, root: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream export lines and keep per-file row, line, blank and invalid counts."""
    root = _root(spark, root, "stream")
    zones = _zones(spark, root)
    monitor = FileMonitor(zones)
    run_available(read_stream(spark, data_dir, landed.GCP_EXPORT_LINES, max_files_per_trigger),
                  monitor, os.path.join(root, "_checkpoints", "file_monitor"))
    return monitor.result()


def incremental_load(spark: SparkSession, data_dir: str, root: str | None = None,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream both landed tables through raw, conform and clean.

    The clean zone is seeded from ``spend_current`` on the first run.  Keys
    of that seed keep their id, created_at, end_date and tags and take new
    amounts; keys the stream inserts itself are refreshed whole as more of
    their lines arrive, so the end state does not depend on batch
    boundaries.  The AWS and GCP streams write disjoint clean partitions.
    """
    root = _root(spark, root, "stream")
    zones = _zones(spark, root)
    if not zones.seeded():
        zones.write_seed(landed.spend_current(spark, data_dir))
    run_available(read_stream(spark, data_dir, landed.AWS_RESPONSES, max_files_per_trigger),
                  AwsBatchLoader(zones, protect_seed=True),
                  os.path.join(root, "_checkpoints", "load_aws"))
    run_available(read_stream(spark, data_dir, landed.GCP_EXPORT_LINES, max_files_per_trigger),
                  GcpBatchLoader(zones, protect_seed=True),
                  os.path.join(root, "_checkpoints", "load_gcp"))
    return zones.clean()
