"""Merge of newest spend versions into the clean table (an upsert).

Semantics: a key present on both sides keeps its id, created_at, end_date and
tags and takes the update's amount, even a null one, with updated_at set to
the batch time; a key only in the updates is inserted with created_at =
updated_at = batch time and its surrogate id; a key only in the clean table
is left unchanged.  Nothing is deleted.

The merge is one full outer equi-join on the clean key.  Callers restrict the
clean side to the partitions the updates touch (source and month), so the
join reads and rewrites only those.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlake.functions import expressions as E
from spendlake.functions import schemas as S
from spendlake.operators.spend import surrogate_id

INSERT = "insert"
UPDATE = "update"
UNTOUCHED = "untouched"


def _sides(clean: DataFrame, updates: DataFrame) -> DataFrame:
    old = clean.select(
        *S.CLEAN_KEY,
        F.struct(*[F.col(c) for c in S.CLEAN_COLUMNS if c not in S.CLEAN_KEY]).alias("o"),
        F.lit(True).alias("_in_old"),
    )
    new = updates.select(
        *S.CLEAN_KEY,
        F.struct("end_date", "amount", "tags").alias("n"),
        F.lit(True).alias("_in_new"),
    )
    return old.join(new, S.CLEAN_KEY, "full_outer")


def match_keys(clean: DataFrame, updates: DataFrame) -> DataFrame:
    """Classify every key of either side as inserted, updated or untouched."""
    j = _sides(clean, updates)
    in_old = F.col("_in_old").isNotNull()
    in_new = F.col("_in_new").isNotNull()
    old_amount = F.col("o.amount")
    new_amount = F.col("n.amount")
    return j.select(
        *S.CLEAN_KEY,
        F.when(in_old & in_new, F.lit(UPDATE)).when(in_new, F.lit(INSERT))
        .otherwise(F.lit(UNTOUCHED)).alias("action"),
        old_amount.alias("old_amount"),
        new_amount.alias("new_amount"),
        (in_old & in_new & ~old_amount.eqNullSafe(new_amount)).alias("amount_changed"),
    )


def upsert(clean: DataFrame, updates: DataFrame, batch_ts: str | dt.datetime,
           protected: DataFrame | None = None) -> DataFrame:
    """Clean table after merging ``updates`` (unique spend rows) at ``batch_ts``.

    Presence flags, not ``coalesce``, decide which side wins, so a null
    amount in an update replaces the old amount as it should.

    ``protected`` optionally lists the keys whose insert-time values
    (end_date, tags) are frozen.  Without it every existing key is frozen;
    with it, other existing keys - rows that an incremental load inserted
    itself from partial data - are refreshed whole, so the end state does
    not depend on how the input was split into batches.
    """
    ts = E.lit_timestamp(batch_ts)
    j = _sides(clean, updates)
    in_old = F.col("_in_old").isNotNull()
    in_new = F.col("_in_new").isNotNull()
    frozen = in_old
    if protected is not None:
        keys = protected.select(*S.CLEAN_KEY).withColumn("_frozen", F.lit(True))
        j = j.join(keys, S.CLEAN_KEY, "left")
        frozen = in_old & (F.col("_frozen").isNotNull() | ~in_new)

    def pick(old: str, new: F.Column, keep: F.Column = in_old) -> F.Column:
        return F.when(keep, F.col(f"o.{old}")).otherwise(new)

    return j.select(
        pick("id", surrogate_id(*S.CLEAN_KEY)).alias("id"),
        pick("created_at", ts).alias("created_at"),
        F.when(in_new, ts).otherwise(F.col("o.updated_at")).alias("updated_at"),
        "start_date",
        pick("end_date", F.col("n.end_date"), frozen).alias("end_date"),
        "resource_group",
        F.when(in_new, F.col("n.amount")).otherwise(F.col("o.amount")).alias("amount"),
        "source_system",
        pick("tags", F.col("n.tags"), frozen).alias("tags"),
        "region",
    )


def touched_partitions(updates: DataFrame) -> DataFrame:
    """Distinct (source_system, month) pairs that an update set writes to."""
    return updates.select(
        "source_system", E.month_start("start_date").alias("month")
    ).distinct()


def upsert_touched(clean: DataFrame, updates: DataFrame,
                   batch_ts: str | dt.datetime) -> DataFrame:
    """Upsert that joins only the clean rows of touched (source, month) partitions.

    Rows of untouched partitions are passed through without entering the
    join's shuffle.  The partition list is the distinct (source, month)
    pairs of the updates and is joined with a semi join, which Spark
    broadcasts only when its measured size is small.  The updates are
    read three times (partition list, split, merge), so they are first
    materialised with ``checkpoint()`` in the session's checkpoint folder.
    """
    from spendlake.sources.zones import ensure_checkpoint_dir

    ensure_checkpoint_dir(updates.sparkSession)
    updates = updates.checkpoint(eager=True)
    parts = touched_partitions(updates)
    keyed = clean.withColumn("month", E.month_start("start_date"))
    touched = keyed.join(parts, ["source_system", "month"], "left_semi").drop("month")
    kept = keyed.join(parts, ["source_system", "month"], "left_anti").drop("month")
    return kept.select(*S.CLEAN_COLUMNS).unionByName(
        upsert(touched, updates, batch_ts).select(*S.CLEAN_COLUMNS)
    )
