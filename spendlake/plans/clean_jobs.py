"""Jobs over the conform history and the clean table: dedup, merge, checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendlake.functions import expressions as E
from spendlake.functions import schemas as S
from spendlake.operators import merge, spend
from spendlake.plans import defaults as D
from spendlake.sources import landed


def latest_spend_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest conform version of every clean key across all sources."""
    return spend.latest_spend(landed.spend_versions(spark, data_dir))


def latest_spend_for_account(spark: SparkSession, data_dir: str,
                             account: str = D.ACCOUNT) -> DataFrame:
    """Newest conform version of every clean key of one account."""
    return spend.latest_spend(landed.spend_versions(spark, data_dir), sources=[account])


def rebuild_from_conform(spark: SparkSession, data_dir: str,
                         batch_ts: str = D.BATCH_TS) -> DataFrame:
    """The clean table recomputed from the whole conform history."""
    latest = spend.latest_spend(landed.spend_versions(spark, data_dir))
    return spend.to_clean_rows(latest, batch_ts)


def upsert_latest(spark: SparkSession, data_dir: str, batch_ts: str = D.BATCH_TS) -> DataFrame:
    """``spend_current`` after merging the newest conform version of every key."""
    updates = spend.latest_spend(landed.spend_versions(spark, data_dir))
    return merge.upsert_touched(landed.spend_current(spark, data_dir), updates, batch_ts)


def restatement_merge(spark: SparkSession, data_dir: str, batch_ts: str = D.BATCH_TS) -> DataFrame:
    """Merge the newest AWS versions (every source but ``gcloud``) into the clean table."""
    versions = landed.spend_versions(spark, data_dir).where(
        F.col("source_system") != F.lit("gcloud")
    )
    updates = spend.latest_spend(versions)
    return merge.upsert_touched(landed.spend_current(spark, data_dir), updates, batch_ts)


def key_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every key of the newest versions and the clean table, classified."""
    updates = spend.latest_spend(landed.spend_versions(spark, data_dir))
    return merge.match_keys(landed.spend_current(spark, data_dir), updates)


def key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the clean table whose key is null or repeated."""
    return spend.key_check(landed.spend_current(spark, data_dir))


def surrogate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key columns of every clean row with its key-derived 64-bit id."""
    return landed.spend_current(spark, data_dir).select(
        *S.CLEAN_KEY, spend.surrogate_id(*S.CLEAN_KEY).alias("surrogate_id")
    )


def as_of(spark: SparkSession, data_dir: str, instant: str = D.AS_OF) -> DataFrame:
    """Current spend per key as it stood at a past load time."""
    versions = landed.spend_versions(spark, data_dir).where(
        F.col("updated_at") <= E.lit_timestamp(instant)
    )
    return spend.latest_spend(versions)


def validity_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The conform history as validity periods, to look up spend at any past moment."""
    return spend.validity_periods(landed.spend_versions(spark, data_dir))


def region_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys where a null region and the literal placeholder both occur."""
    versions = landed.spend_versions(spark, data_dir).where(spend.key_present())
    key = ["start_date", "resource_group", "source_system"]
    counts = versions.groupBy(*key).agg(
        F.count(F.when(F.col("region").isNull(), 1)).alias("null_rows"),
        F.count(F.when(F.col("region") == F.lit(S.DEFAULT_REGION), 1)).alias("literal_rows"),
    ).where("null_rows > 0 and literal_rows > 0")
    latest = spend.latest_spend(versions).where(F.col("region") == F.lit(S.DEFAULT_REGION))
    return counts.join(latest.select(*key, F.col("amount").alias("latest_amount")), key, "left") \
        .select(*key, "null_rows", "literal_rows", "latest_amount")


def tie_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys whose newest versions share a load time but disagree on amount."""
    versions = spend.with_default_region(landed.spend_versions(spark, data_dir)) \
        .where(spend.key_present())
    newest = versions.groupBy(*S.CLEAN_KEY).agg(F.max("updated_at").alias("updated_at"))
    top = versions.join(newest, [*S.CLEAN_KEY, "updated_at"])
    tied = top.groupBy(*S.CLEAN_KEY, "updated_at").agg(
        F.count(F.lit(1)).alias("tied"),
        (F.count_distinct("amount") + F.max(F.col("amount").isNull().cast("int")))
        .alias("distinct_amounts"),
    ).where("tied >= 2 and distinct_amounts >= 2")
    chosen = spend.latest_spend(versions).select(*S.CLEAN_KEY, F.col("amount").alias("chosen_amount"))
    return tied.join(chosen, S.CLEAN_KEY).select(
        *S.CLEAN_KEY, "updated_at", "tied", "distinct_amounts", "chosen_amount"
    )


def width_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conform row and text column that exceeds its width."""
    return spend.width_violations(landed.spend_versions(spark, data_dir))


def consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys where the clean table disagrees with the newest conform version."""
    m = key_match(spark, data_dir)
    status = (
        F.when(F.col("action") == merge.INSERT, F.lit("missing_in_clean"))
        .when(F.col("action") == merge.UNTOUCHED, F.lit("only_in_clean"))
        .when(F.col("amount_changed"), F.lit("amount_differs"))
    )
    return m.select(
        *S.CLEAN_KEY, status.alias("status"),
        F.col("old_amount").alias("clean_amount"), F.col("new_amount").alias("conform_amount"),
    ).where(F.col("status").isNotNull())


def redundant_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per key, versions that repeat the previous version and could be compacted.

    ``lag`` runs over one key's versions (partitioned by the clean key), so a
    window partition is one key's history.
    """
    versions = spend.with_default_region(landed.spend_versions(spark, data_dir)) \
        .where(spend.key_present())
    w = Window.partitionBy(*S.CLEAN_KEY).orderBy(
        F.col("updated_at").asc_nulls_first(), F.col("snapshot_ts").asc_nulls_first(), "id"
    )
    prev = F.lag(F.struct("end_date", "amount", "tags")).over(w)
    same = prev.isNotNull() & prev.eqNullSafe(F.struct("end_date", "amount", "tags"))
    flagged = versions.withColumn("_redundant", same.cast("int"))
    return flagged.groupBy(*S.CLEAN_KEY).agg(
        F.count(F.lit(1)).alias("versions"), F.sum("_redundant").cast("bigint").alias("redundant")
    ).where("redundant > 0")
