"""Readers for the landed billing tables and landed files.

A landed table is a folder (or file) of Parquet.  Readers pin the schema,
so a scan never infers and only the requested columns reach the reader
(Parquet column pruning); filters applied afterwards are pushed to the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendlake.functions import schemas as S

AWS_RESPONSES = "aws_cost_responses"
GCP_EXPORT_LINES = "gcp_export_lines"
GCP_CREDIT_LINES = "gcp_credit_lines"
SPEND_VERSIONS = "spend_versions"
SPEND_CURRENT = "spend_current"

TABLE_DDL = {
    AWS_RESPONSES: S.AWS_RESPONSES_DDL,
    GCP_EXPORT_LINES: S.GCP_EXPORT_LINES_DDL,
    GCP_CREDIT_LINES: S.GCP_EXPORT_LINES_DDL,
    SPEND_VERSIONS: S.CONFORM_DDL,
    SPEND_CURRENT: S.CLEAN_DDL,
}


def table_path(data_dir: str, name: str) -> str:
    """Path of a named table inside a data folder (``<dir>/<name>.parquet``)."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the billing tables with its fixed schema."""
    return spark.read.schema(S.ddl(TABLE_DDL[name])).parquet(table_path(data_dir, name))


def aws_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed AWS cost responses: one row per landing (copies share response_id)."""
    return read_table(spark, data_dir, AWS_RESPONSES)


def gcp_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed GCP export lines: one row per line (copies share file_path, line_no)."""
    return read_table(spark, data_dir, GCP_EXPORT_LINES)


def gcp_credit_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed export lines of the billing account that receives credits."""
    return read_table(spark, data_dir, GCP_CREDIT_LINES)


def spend_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The conform zone: every flattened spend row ever appended."""
    return read_table(spark, data_dir, SPEND_VERSIONS)


def spend_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean zone: current spend per key."""
    return read_table(spark, data_dir, SPEND_CURRENT)


def read_aws_response_files(spark: SparkSession, path: str,
                            account: str | None = None) -> DataFrame:
    """Landed Cost Explorer response files, one whole JSON document per file.

    Returns the landed-table shape.  Paths end in ``ACCOUNT/yyyy/MM/dd/NAME``:
    ``account`` is taken from there unless given, ``response_id`` is the number
    that ends the name (a hash of the path if there is none), and the day is both
    ``run_date`` and ``fetched_at``.  Copying files or changing their times thus
    changes no row; only a path without a day falls back to the modification time.
    """
    df = spark.read.option("recursiveFileLookup", "true").text(path, wholetext=True).select(
        F.col("value").alias("body"),
        F.col("_metadata.file_path").alias("object_key"),
        F.col("_metadata.file_modification_time").alias("modified"),
    )

    def part(pattern: str) -> F.Column:
        return F.nullif(F.regexp_extract("object_key", pattern, 1), F.lit(""))

    run_date = F.try_to_date(part(r"/(\d{4}/\d{2}/\d{2})/[^/]*$"), "yyyy/MM/dd")
    return df.select(
        F.coalesce(part(r"(\d+)(?:\.[^/.]*)?$").try_cast("bigint"),
                   F.xxhash64("object_key")).alias("response_id"),
        (part(r"/([^/]+)/\d{4}/\d{2}/\d{2}/[^/]*$") if account is None else F.lit(account))
        .alias("account"),
        run_date.alias("run_date"),
        F.coalesce(run_date.cast("timestamp"), "modified").alias("fetched_at"),
        "object_key",
        "body",
    )


def read_gcp_export_files(spark: SparkSession, path: str) -> DataFrame:
    """Landed NDJSON billing-export files, one row per line with its number in the file.

    ``landed_at`` is the day that starts the file's name, or the modification time
    if there is none.  Large files are read in splits: lines are numbered within
    their split, and the lines of the file's earlier splits are added, so no file
    has to fit in a task.
    """
    lines = spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n").text(path).select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_modification_time").alias("modified"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("place"),
    )
    earlier = Window.partitionBy("file_path").orderBy("split").rowsBetween(
        Window.unboundedPreceding, -1)
    splits = lines.groupBy("file_path", "split").agg(
        F.min("place").alias("first"), F.count(F.lit(1)).alias("lines")
    ).select("file_path", "split", "first",
             F.coalesce(F.sum("lines").over(earlier), F.lit(0)).alias("before"))
    day = F.nullif(F.regexp_extract("file_path", r"/(\d{8})[^/]*$", 1), F.lit(""))
    return lines.join(splits, ["file_path", "split"]).select(
        "file_path",
        (F.col("before") + F.col("place") - F.col("first") + 1).alias("line_no"),
        F.coalesce(F.try_to_date(day, "yyyyMMdd").cast("timestamp"), "modified").alias("landed_at"),
        "line",
    )
