"""Jobs that combine both providers: union, currency report, raw landing, replay."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlake.functions import expressions as E
from spendlake.functions import schemas as S
from spendlake.operators import aws, gcp, merge, spend
from spendlake.plans import aws_jobs, gcp_jobs
from spendlake.plans import defaults as D
from spendlake.sources import landed
from spendlake.sources.zones import ZoneStore

CONFORM_UNION_COLUMNS = [*S.SPEND_COLUMNS, "snapshot_ts"]


def provider_spend_union(spark: SparkSession, data_dir: str,
                         batch_ts: str = D.BATCH_TS) -> DataFrame:
    """AWS group rows and GCP reference-grain rollups as one conform row set."""
    aws_rows = aws_jobs.group_rows(spark, data_dir).select(
        "start_date", "end_date", "resource_group", "amount", "source_system",
        F.lit(None).cast("string").alias("tags"), "region",
        F.col("fetched_at").alias("snapshot_ts"),
    )
    gcp_rows = gcp_jobs.daily_rollup_reference(spark, data_dir).withColumn(
        "snapshot_ts", E.lit_timestamp(batch_ts)
    )
    return spend.union_providers(aws_rows, gcp_rows).select(*CONFORM_UNION_COLUMNS)


def spend_by_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current spend per source, month and currency; currencies never mixed."""
    aws_win = aws_jobs.winners(aws_jobs.group_rows(spark, data_dir)).select(
        "source_system", "start_date", F.col("unit").alias("currency"), "amount"
    )
    aws_rows = aws_win.withColumn("rows", F.lit(1).cast("bigint"))
    totals = gcp.newest_key_totals(gcp_jobs.candidate_lines(spark, data_dir), ("currency",))
    gcp_rows = totals.select(
        F.lit(gcp.SOURCE_SYSTEM).alias("source_system"),
        F.to_date("usage_start").alias("start_date"), "currency",
        F.col("cost").alias("amount"), F.col("lines").alias("rows"),
    )
    return aws_rows.unionByName(gcp_rows).groupBy(
        "source_system", E.month_start("start_date").alias("month"), "currency"
    ).agg(E.exact_sum("amount").alias("amount"), F.sum("rows").alias("rows"))


def raw_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed response and non-blank export line in the raw-zone shape."""
    return aws_jobs.raw_rows(landed.aws_responses(spark, data_dir)).unionByName(
        gcp_jobs.raw_rows(landed.gcp_export_lines(spark, data_dir))
    )


def raw_landing_to_zone(spark: SparkSession, data_dir: str, zones: ZoneStore) -> DataFrame:
    """Append the raw rows to the raw zone (a replay adds nothing) and read it back."""
    zones.append_raw(raw_landing(spark, data_dir))
    return zones.raw().drop("load_date")


def load_everything(spark: SparkSession, data_dir: str, batch_ts: str) -> DataFrame:
    """``spend_current`` after the AWS load of every response and the lossless GCP load."""
    current = landed.spend_current(spark, data_dir)
    aws_rows = aws.aws_group_rows(landed.aws_responses(spark, data_dir))
    aws_updates = aws_jobs.as_spend(aws_jobs.winners(aws_rows))
    gcp_updates = gcp_jobs.lossless_clean(gcp_jobs.usage_lines(spark, data_dir))
    return merge.upsert_touched(current, aws_updates.unionByName(gcp_updates), batch_ts)


REPLAY_COLUMNS = ["id", "created_at", "end_date", "amount", "tags"]


def replay_idempotence(spark: SparkSession, data_dir: str, batch_ts: str = D.BATCH_TS,
                       replay_ts: str = "2024-04-03T02:00:00Z") -> DataFrame:
    """Keys whose clean row differs after loading everything a second time.

    The first result is materialised (checkpointed) and the second load is
    merged into it, exactly as a replay would be merged into the stored
    table.  An empty result means the loads are idempotent.
    """
    from spendlake.sources.zones import ensure_checkpoint_dir

    ensure_checkpoint_dir(spark)
    first = load_everything(spark, data_dir, batch_ts).checkpoint(eager=True)
    aws_rows = aws.aws_group_rows(landed.aws_responses(spark, data_dir))
    updates = aws_jobs.as_spend(aws_jobs.winners(aws_rows)).unionByName(
        gcp_jobs.lossless_clean(gcp_jobs.usage_lines(spark, data_dir))
    )
    second = merge.upsert_touched(first, updates, replay_ts)
    a = first.select(*S.CLEAN_KEY, F.struct(*REPLAY_COLUMNS).alias("a"))
    b = second.select(*S.CLEAN_KEY, F.struct(*REPLAY_COLUMNS).alias("b"))
    j = a.join(b, S.CLEAN_KEY, "full_outer")
    column = F.when(F.col("a").isNull() | F.col("b").isNull(), F.lit("presence"))
    for c in REPLAY_COLUMNS:
        column = column.when(~F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")), F.lit(c))
    return j.select(*S.CLEAN_KEY, column.alias("column")).where(F.col("column").isNotNull())
