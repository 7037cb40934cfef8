"""Credits and adjustments of billing-export lines, kept apart from usage cost."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendlake.functions import expressions as E
from spendlake.functions.schemas import GCP_CREDIT_LINE_DDL, SUM_TYPE
from spendlake.operators import gcp

ADJUSTMENT = "adjustment"
#: A correction replaces the lines of its key; an adjustment is a charge beside them.
CREDIT_KEY = [*gcp.USAGE_KEY, "cost_type"]


def credit_lines(lines: DataFrame) -> DataFrame:
    """Usage fields of every line with ``cost_type``, ``credits`` (sum) and ``credit_count``.

    ``line_state`` tells valid lines from blank and invalid ones; the text of an
    invalid line is kept in ``line``.
    """
    # One digit less than a sum may have: adding to a full 38 digits would cut decimals.
    credits = F.aggregate(
        "doc.credits.amount", F.lit(0).cast(SUM_TYPE),
        lambda total, amount: (total.cast("decimal(37,10)") + F.coalesce(amount, F.lit(0).cast("decimal(28,10)")))
        .cast(SUM_TYPE))
    return gcp.project_usage_all(
        gcp.classify_lines(lines, GCP_CREDIT_LINE_DDL),
        F.col("doc.cost_type").alias("cost_type"),
        F.coalesce(credits, F.lit(0).cast(SUM_TYPE)).alias("credits"),
        F.coalesce(F.array_size("doc.credits"), F.lit(0)).alias("credit_count"),
        F.when(F.col("line_state") == gcp.INVALID_JSON, F.col("line")).alias("line"),
    )


def credit_summary(lines: DataFrame) -> DataFrame:
    """Per project, month and currency: usage cost, adjustments and credits.

    ``lines`` come from `credit_lines`.  Of each usage key and cost type only the
    newest file's lines count, all of them.  They are summed per file first, so a
    key with many lines is merged before the shuffle.
    """
    valid = gcp.unique_lines(lines.where(F.col("line_state") == "valid"))
    per_landing = valid.groupBy(*CREDIT_KEY, "landed_at", "currency").agg(
        F.sum("cost").alias("cost"), F.sum("credits").alias("credits"),
        F.sum("credit_count").alias("credit_count"))
    newest = Window.partitionBy(*CREDIT_KEY).orderBy(F.col("landed_at").desc())
    counted = per_landing.withColumn("_rank", F.rank().over(newest)).where("_rank = 1")
    adjusted = F.col("cost_type").eqNullSafe(F.lit(ADJUSTMENT))

    def total(amount: F.Column) -> F.Column:
        return F.coalesce(F.sum(amount), F.lit(0)).cast(SUM_TYPE)

    return counted.groupBy(
        "project", E.month_start(F.to_date("usage_start")).alias("month"), "currency"
    ).agg(
        total(F.when(~adjusted, F.col("cost"))).alias("usage_cost"),
        total(F.when(adjusted, F.col("cost"))).alias("adjustments"),
        total(F.col("credits")).alias("credits"),
        F.sum("credit_count").alias("credit_count"),
    )
