"""Jobs that put right what earlier loads left in, or kept out of, the clean zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlake.functions import expressions as E
from spendlake.functions import schemas as S
from spendlake.operators import aws, credits, gcp, spend
from spendlake.plans import aws_jobs, gcp_jobs
from spendlake.plans import defaults as D
from spendlake.plans.zone_jobs import seeded_store
from spendlake.sources import landed
from spendlake.sources.zones import ZoneStore, batch_key, run_folder

#: Column widths after they were raised.
WIDENED = dict.fromkeys(S.WIDTH_LIMITS, 100)


def remove_vanished_spend(spark: SparkSession, data_dir: str, root: str | None = None,
                          batch_ts: str = D.BATCH_TS) -> DataFrame:
    """Rebuild AWS spend without groups that newer responses stopped reporting; returns those.

    An upsert never deletes, so spend that a provider has withdrawn or moved to
    another region would otherwise stay in the clean zone for ever.
    """
    zones = ZoneStore(spark, root or run_folder(spark, "vanished"))
    responses = aws.unique_responses(landed.aws_responses(spark, data_dir))
    days = zones.staged(aws.response_days(aws.parse_responses(responses)), "aws_days")
    current = aws_jobs.winners(aws.group_rows(aws.checked_groups(days))).where("start_date is not null")
    vanished = zones.staged(aws_jobs.vanished_spend(days, current), "vanished")
    kept = aws_jobs.as_spend(current).join(vanished, S.CLEAN_KEY, "left_anti")
    zones.write_clean(spend.to_clean_rows(kept, batch_ts), replace_all=True)
    return vanished


def replay_widened(spark: SparkSession, data_dir: str, root: str | None = None,
                   limits: dict[str, int] = WIDENED, batch_ts: str = D.BATCH_TS) -> DataFrame:
    """Load spend that was too long for the old column widths; returns the clean zone.

    The keys of rows that break an old limit but none of ``limits`` are computed
    anew from everything landed, so their totals include what always fitted.
    """
    zones = seeded_store(spark, data_dir, root, "widened")
    b = batch_key(batch_ts)

    responses = aws.unique_responses(landed.aws_responses(spark, data_dir))
    groups = zones.staged(aws.checked_groups(
        aws.response_days(aws.parse_responses(responses)), limits), "aws_groups")
    zones.write_quarantine(aws.rejected_groups(groups), "aws_groups", b)
    rows = aws_jobs.keyed(aws.group_rows(groups, "day_no", "group_no"))
    freed = rows.where(" or ".join(
        f"char_length({c}) > {S.WIDTH_LIMITS[c]}" for c in ("resource_group", "source_system", "region")))
    rows = rows.join(freed.select(*S.CLEAN_KEY).distinct(), S.CLEAN_KEY, "left_semi")

    lines = gcp.classify_lines(landed.gcp_export_lines(spark, data_dir))
    usage = zones.staged(gcp.unique_lines(gcp.project_usage(lines)), "gcp_usage")
    zones.write_quarantine(
        gcp.with_problems(usage, limits).where(F.size("problems") > 0)
        .select("file_path", "line_no", "service", "project", "region",
                F.explode("problems").alias("reason")), "gcp_widths", b)
    fits = gcp.passes_widths(limits) & F.col("usage_start").isNotNull()
    freed = usage.where(fits & ~gcp.passes_widths()).select(
        F.to_date("usage_start").alias("start_date"), F.col("service").alias("resource_group"),
        F.lit(gcp.SOURCE_SYSTEM).alias("source_system"), E.default_region("region").alias("region"))
    totals = gcp_jobs.lossless_clean(usage, limits).join(freed.distinct(), S.CLEAN_KEY, "left_semi")

    zones.write_conform(spend.union_providers(
        aws_jobs.as_conform(rows, batch_ts), gcp_jobs.as_conform(totals, batch_ts)), b)
    zones.merge_clean(spend.union_providers(
        aws_jobs.as_spend(aws_jobs.winners(rows)), totals.select(*S.SPEND_COLUMNS)), batch_ts)
    return zones.clean()


def credit_summary(spark: SparkSession, data_dir: str, root: str | None = None,
                   batch_ts: str = D.BATCH_TS) -> DataFrame:
    """Credits and adjustments per project and month; invalid lines go to quarantine."""
    zones = ZoneStore(spark, root or run_folder(spark, "credits"))
    lines = zones.staged(credits.credit_lines(landed.gcp_credit_lines(spark, data_dir)), "credits")
    zones.write_quarantine(gcp.invalid_lines(lines), "gcp_credit_lines", batch_key(batch_ts))
    return credits.credit_summary(lines)
