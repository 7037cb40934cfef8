"""Fewer, larger files for clean partitions that many small merges have split."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendlake.functions import expressions as E
from spendlake.functions import schemas as S
from spendlake.sources.zones import ZoneStore, ensure_checkpoint_dir

PARTITION = ["source_system", "month"]
FILE_BYTES = 128 << 20


def _sums() -> list[F.Column]:
    """What a partition's rows add up to, in any order and any number of files."""
    return [F.count(F.lit(1)).alias("row_count"), E.exact_sum("amount").alias("amount"),
            F.sum(E.key_hash(*S.CLEAN_COLUMNS).cast("decimal(20,0)")).alias("check")]


def partition_files(zones: ZoneStore, rows: DataFrame | None = None) -> DataFrame:
    """Per clean partition its data files, their bytes and what its rows add up to."""
    rows = (zones.clean_by_month() if rows is None else rows).select(
        "*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_size").alias("_size"))
    per_file = rows.groupBy(*PARTITION, "_file").agg(F.first("_size").alias("size"), *_sums())
    return per_file.groupBy(*PARTITION).agg(
        F.count(F.lit(1)).alias("files"), F.sum("size").alias("bytes"),
        F.sum("row_count").alias("row_count"), E.exact_sum("amount").alias("amount"),
        F.sum("check").alias("check"))


def compact_clean(zones: ZoneStore, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Rewrite split clean partitions into one file per ``file_bytes``; returns a report.

    The new files' rows are checked against the stored ones before they become part
    of the table.  Partitions with no more files than they need are left alone.
    """
    ensure_checkpoint_dir(zones.spark)
    needed = F.greatest(F.lit(1), F.ceil(F.col("bytes") / file_bytes)).cast("int")
    before = partition_files(zones).withColumn("needed", needed).checkpoint()
    split = before.where("files > needed")
    # One row per partition folder, so their new files can be numbered in one task.
    earlier = Window.orderBy(*PARTITION).rowsBetween(Window.unboundedPreceding, -1)
    numbered = split.select(*PARTITION, "needed",
                            F.coalesce(F.sum("needed").over(earlier), F.lit(0)).alias("first"))
    files = split.agg(F.sum("needed")).first()[0]
    if files:
        place = F.col("first") + F.pmod(F.xxhash64(*S.CLEAN_KEY), F.col("needed"))
        rows = zones.clean_by_month().join(numbered, PARTITION).repartitionById(files, place.cast("int"))
        new = zones.clean_table.write(rows)
        written = partition_files(zones, zones.clean_by_month(zones.clean_table.files(new.write)))
        if _differences(split, written).limit(1).count():
            raise ValueError("rows differ after compaction; the table stays as it was")
        zones.clean_table.publish(new)
    after = partition_files(zones).checkpoint()
    if _differences(before, after).limit(1).count():
        raise ValueError("stored rows differ from those before compaction")
    return before.select(*PARTITION, F.col("files").alias("files_before")).join(after, PARTITION).select(
        *PARTITION, "files_before", F.col("files").alias("files_after"), "row_count", "amount")


def _differences(old: DataFrame, new: DataFrame) -> DataFrame:
    """Partitions of either side that the other lacks or has with other rows."""
    columns = [*PARTITION, "row_count", "check"]
    return old.select(*columns).exceptAll(new.select(*columns)).unionAll(
        new.select(*columns).exceptAll(old.select(*columns)))
