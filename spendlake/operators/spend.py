"""Operators on provider-neutral spend rows (conform and clean zones)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendlake.functions import expressions as E
from spendlake.functions import schemas as S

NULL_KEY = "null_key"
DUPLICATE_KEY = "duplicate_key"

# Order that decides the newest version of a clean key: latest load, then
# latest payload, then earliest end day, smallest project, largest amount.
def newest_first() -> list[F.Column]:
    return [
        F.col("updated_at").desc_nulls_last(),
        F.col("snapshot_ts").desc_nulls_last(),
        F.col("end_date").asc_nulls_last(),
        F.col("tags").asc_nulls_last(),
        F.col("amount").desc_nulls_last(),
    ]


def with_default_region(rows: DataFrame) -> DataFrame:
    """Replace a null region by the placeholder ``region`` (part of the key)."""
    return rows.withColumn("region", E.default_region("region"))


def key_present() -> F.Column:
    return (
        F.col("start_date").isNotNull()
        & F.col("resource_group").isNotNull()
        & F.col("source_system").isNotNull()
    )


def filter_sources(rows: DataFrame, sources: list[str] | None) -> DataFrame:
    """Keep rows of the given source systems (all when ``None``)."""
    return rows if sources is None else rows.where(F.col("source_system").isin(*sources))


def latest_spend(conform: DataFrame, sources: list[str] | None = None,
                 order: list[F.Column] | None = None) -> DataFrame:
    """Newest conform version of every clean key.

    The region is defaulted before ranking, so a null region and the literal
    placeholder are one key.  Rows with a null key column are dropped (the
    loads quarantine them first).  ``row_number() == 1`` lets Spark insert a
    map-side ``WindowGroupLimit``, so a key with many versions is reduced to
    one row per partition before the shuffle.
    """
    rows = with_default_region(filter_sources(conform, sources)).where(key_present())
    w = Window.partitionBy(*S.CLEAN_KEY).orderBy(*(order or newest_first()))
    ranked = rows.withColumn("_rn", F.row_number().over(w)).where("_rn = 1")
    return ranked.select(*S.SPEND_COLUMNS)


def validity_periods(conform: DataFrame) -> DataFrame:
    """Periods in which a key's end_date, amount and tags stayed the same.

    At each load time a key has the state that `latest_spend` picks from the
    versions up to then; ``valid_to`` is null for the last period.  Versions
    without a load time belong to no period.  The versions of one load are
    reduced to one row before a key's history is put in order.
    """
    rows = with_default_region(conform).where(key_present() & F.col("updated_at").isNotNull())
    load = Window.partitionBy(*S.CLEAN_KEY, "updated_at").orderBy(*newest_first())
    states = rows.withColumn("_rn", F.row_number().over(load)).where("_rn = 1")
    history = Window.partitionBy(*S.CLEAN_KEY).orderBy("updated_at")
    state = F.struct("end_date", "amount", "tags")
    begun = states.withColumn("_begins", ~F.lag(state).over(history).eqNullSafe(state)).where("_begins")
    return begun.select(
        *S.CLEAN_KEY, "end_date", "amount", "tags", F.col("updated_at").alias("valid_from"),
        F.lead("updated_at").over(history).alias("valid_to"))


def null_key_rows(conform: DataFrame) -> DataFrame:
    """Rows that cannot enter the clean zone because a key column is null."""
    return conform.where(~key_present())


def stamp_audit(rows: DataFrame, batch_ts: str | dt.datetime) -> DataFrame:
    """Set ``created_at`` and ``updated_at`` to the batch time."""
    ts = E.lit_timestamp(batch_ts)
    return rows.withColumn("created_at", ts).withColumn("updated_at", ts)


def surrogate_id(*key: str) -> F.Column:
    """64-bit id that depends only on the key values (nulls included)."""
    return E.key_hash(*(key or S.CLEAN_KEY))


def assign_id(rows: DataFrame, key: list[str] | None = None) -> DataFrame:
    """Give each row the surrogate id of its key; stable across runs and updates."""
    return rows.withColumn("id", surrogate_id(*(key or S.CLEAN_KEY)))


def to_clean_rows(spend: DataFrame, batch_ts: str | dt.datetime) -> DataFrame:
    """Spend rows of unique keys as clean rows inserted by one batch."""
    return assign_id(stamp_audit(spend, batch_ts)).select(*S.CLEAN_COLUMNS)


def width_violations(rows: DataFrame, id_col: str = "id") -> DataFrame:
    """One row per row and text column over its width: (id, column_name, value, length)."""
    parts = [
        rows.where(E.too_long(c, limit)).select(
            F.col(id_col).alias("id"),
            F.lit(c).alias("column_name"),
            F.col(c).alias("value"),
            E.char_length(c).alias("length"),
        )
        for c, limit in S.WIDTH_LIMITS.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def within_widths(rows: DataFrame) -> DataFrame:
    """Rows whose text values all fit their column widths."""
    cond = F.lit(True)
    for c, limit in S.WIDTH_LIMITS.items():
        cond = cond & ~E.too_long(c, limit)
    return rows.where(cond)


def key_check(clean: DataFrame) -> DataFrame:
    """Rows whose key is null or shared: (id, key..., problem, occurrences).

    Key occurrences are counted with a grouped aggregate (partial counts
    before the shuffle) and joined back only for keys seen more than once.
    """
    null_rows = clean.where(
        F.greatest(*[F.col(k).isNull() for k in S.CLEAN_KEY])
    ).select("id", *S.CLEAN_KEY, F.lit(NULL_KEY).alias("problem"),
             F.lit(1).cast("bigint").alias("occurrences"))
    keyed = clean.where(~F.greatest(*[F.col(k).isNull() for k in S.CLEAN_KEY]))
    dup_keys = (
        keyed.groupBy(*S.CLEAN_KEY).agg(F.count(F.lit(1)).alias("occurrences"))
        .where("occurrences > 1")
    )
    dups = keyed.join(dup_keys, S.CLEAN_KEY, "inner").select(
        "id", *S.CLEAN_KEY, F.lit(DUPLICATE_KEY).alias("problem"), "occurrences"
    )
    return null_rows.unionByName(dups)


def union_providers(*spend: DataFrame) -> DataFrame:
    """Append spend row sets of different providers, matching columns by name."""
    out = spend[0]
    for s in spend[1:]:
        out = out.unionByName(s, allowMissingColumns=True)
    return out
