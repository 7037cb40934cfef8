"""AWS jobs: flatten cost responses, rebuild or load current spend, and reports.

Winner rule of a clean key: the row of the response with the latest
``fetched_at``, ties broken by the larger ``response_id``.  A response that
lands late therefore wins even when it is an older snapshot (reported by
``aws_stale_snapshot_wins``).
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendlake.functions import expressions as E
from spendlake.operators import aws, merge, spend
from spendlake.plans import defaults as D
from spendlake.sources import landed
from spendlake.sources.zones import ZoneStore, batch_key, persisted

AWS_KEY = ["source_system", "start_date", "resource_group", "region"]

def latest_response_first() -> list[F.Column]:
    return [
        F.col("fetched_at").desc_nulls_last(),
        F.col("response_id").desc_nulls_last(),
        # Two groups of one response with the same key: keep a fixed one.
        F.col("amount").desc_nulls_last(),
        F.col("end_date").asc_nulls_last(),
    ]


def group_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One spend row per day and group of every valid landed response."""
    return aws.aws_group_rows(landed.aws_responses(spark, data_dir))


def response_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days each valid response reports, with estimated flag and group count."""
    parsed = aws.parse_responses(aws.unique_responses(landed.aws_responses(spark, data_dir)))
    return aws.response_days(parsed).select(
        "response_id",
        F.col("account").alias("source_system"),
        "run_date",
        "start_date",
        "end_date",
        "estimated",
        F.coalesce(F.size("groups"), F.lit(0)).cast("int").alias("groups"),
    )


def invalid_payload_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the AWS load quarantines, per response and reason."""
    return aws.invalid_payload_report(landed.aws_responses(spark, data_dir))


def keyed(rows: DataFrame) -> DataFrame:
    """Group rows with the region defaulted, as they enter the clean key."""
    return rows.withColumn("region", E.default_region("region"))


def winners(rows: DataFrame) -> DataFrame:
    """Per clean key, the row of the latest (fetched_at, response_id)."""
    w = Window.partitionBy(*AWS_KEY).orderBy(*latest_response_first())
    return keyed(rows).withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def as_spend(rows: DataFrame) -> DataFrame:
    return rows.select(
        "start_date", "end_date", "resource_group", "amount", "source_system",
        F.lit(None).cast("string").alias("tags"), "region",
    )


def as_conform(rows: DataFrame, batch_ts) -> DataFrame:
    """Group rows as conform rows: stamped with the batch, ``snapshot_ts`` = fetched_at.

    Ids come from a group's place in its response, so identical groups differ.
    """
    ts = E.lit_timestamp(batch_ts)
    return rows.select(
        E.key_hash("source_system", "response_id", "day_no", "group_no").alias("id"),
        ts.alias("created_at"), ts.alias("updated_at"),
        "start_date", "end_date", "resource_group", "amount", "source_system",
        F.lit(None).cast("string").alias("tags"), "region",
        F.col("fetched_at").alias("snapshot_ts"),
    )


def raw_rows(responses: DataFrame, parsed: DataFrame | None = None) -> DataFrame:
    """Responses in the raw-zone shape (one row per response)."""
    if parsed is None:
        parsed = aws.parse_responses(aws.unique_responses(responses))
    return parsed.select(
        E.key_hash("object_key", F.lit(None).cast("bigint")).alias("id"),
        F.col("fetched_at").alias("created_at"),
        F.col("fetched_at").alias("updated_at"),
        F.col("body").alias("raw_data"),
        F.col("account").alias("source_system"),
        F.col("object_key").alias("origin"),
        F.lit(None).cast("bigint").alias("line_no"),
        E.is_json(F.col("body"), F.col("body_problem").isNull()).alias("valid_json"),
    )


def load_responses(responses: DataFrame, batch_ts, zones: ZoneStore | None = None,
                   clean: DataFrame | None = None, batch: str | None = None) -> DataFrame:
    """Load a set of landed responses through raw, conform and clean.

    Returns the clean updates (one row per key).  With a zone store, raw,
    conform and quarantine rows are written and the updates are merged into
    the clean zone's touched partitions; the parsed responses are cached for
    the duration, so each body is parsed once.  With ``clean`` instead, the
    returned frame is that table after the upsert.  ``batch`` names the batch's
    folders (by default after its time).
    """
    if zones is None:
        rows = aws.aws_group_rows(responses)
        updates = as_spend(winners(rows))
        if clean is not None:
            return merge.upsert_touched(clean, updates, batch_ts)
        return updates
    b = batch or batch_key(batch_ts)
    with persisted(aws.parse_responses(aws.unique_responses(responses))) as parsed:
        checked = aws.checked_groups(aws.response_days(parsed))
        rows = aws.group_rows(checked, "day_no", "group_no")
        zones.append_raw(raw_rows(responses, parsed))
        zones.write_conform(as_conform(rows, batch_ts), b)
        zones.write_quarantine(aws.rejected_groups(checked), "aws_groups", b)
        zones.write_quarantine(aws.invalid_responses(parsed), "aws_responses", b)
        updates = as_spend(winners(rows))
        zones.merge_clean(updates, batch_ts)
    return updates


def full_rebuild(spark: SparkSession, data_dir: str, batch_ts: str = D.BATCH_TS) -> DataFrame:
    """Current AWS spend of every account, as loaded into an empty clean table."""
    rows = aws.aws_group_rows(landed.aws_responses(spark, data_dir))
    return spend.to_clean_rows(as_spend(winners(rows)), batch_ts)


def full_rebuild_to_zones(spark: SparkSession, data_dir: str, zones: ZoneStore,
                          batch_ts: str = D.BATCH_TS) -> DataFrame:
    """Full AWS rebuild that writes conform, quarantine and the clean zone."""
    responses = landed.aws_responses(spark, data_dir)
    load_responses(responses, batch_ts, zones=zones)
    return zones.clean()


def account_daily_load(spark: SparkSession, data_dir: str, account: str = D.ACCOUNT,
                       run_date: str = D.RUN_DATE, batch_ts: str = D.BATCH_TS,
                       zones: ZoneStore | None = None) -> DataFrame:
    """Load one account's responses for one run date into the clean table.

    Without a zone store the result is ``spend_current`` after the upsert.
    With one, the clean zone is first seeded from ``spend_current`` (when
    empty), the load writes raw/conform/quarantine and merges into the
    account's partitions only, and the clean zone is returned.
    """
    responses = landed.aws_responses(spark, data_dir).where(
        (F.col("account") == F.lit(account)) & (F.col("run_date") == E.lit_date(run_date))
    )
    current = landed.spend_current(spark, data_dir)
    if zones is None:
        return load_responses(responses, batch_ts, clean=current)
    zones.start_clean(current)
    load_responses(responses, batch_ts, zones=zones)
    return zones.clean()


def restated_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys whose amount changed between snapshots, with first and last amount.

    One grouped aggregate: ``min_by``/``max_by`` over a (fetched_at,
    response_id) struct pick the first and last amounts with partial
    aggregation, so a key reported by many snapshots is never gathered in
    one place.
    """
    rows = keyed(group_rows(spark, data_dir))
    order = F.struct("fetched_at", "response_id")
    out = rows.groupBy(*AWS_KEY).agg(
        F.count_distinct("response_id").alias("snapshots"),
        (F.count_distinct("amount") + F.max(F.col("amount").isNull().cast("int")))
        .alias("distinct_amounts"),
        F.min_by(F.struct("amount"), order)["amount"].alias("first_amount"),
        F.max_by(F.struct("amount"), order)["amount"].alias("last_amount"),
    )
    return out.where("distinct_amounts > 1").select(
        *AWS_KEY, "snapshots", "distinct_amounts", "first_amount", "last_amount",
        (F.col("last_amount") - F.col("first_amount")).cast("decimal(29,10)").alias("delta"),
    )


def snapshot_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-to-date total of each response and its change from the previous one.

    Totals are one row per response, so the ``lag`` window per (account,
    month) holds one row per snapshot, not per spend row.
    """
    rows = group_rows(spark, data_dir)
    responses = landed.aws_responses(spark, data_dir).select("response_id", "run_date") \
        .dropDuplicates(["response_id"])
    totals = rows.groupBy("response_id").agg(
        F.any_value("source_system").alias("account"),
        F.any_value("fetched_at").alias("fetched_at"),
        E.exact_sum("amount").alias("total"),
    ).join(responses, "response_id")
    totals = totals.withColumn("month", E.month_start("run_date"))
    w = Window.partitionBy("account", "month").orderBy("fetched_at", "response_id")
    prev = F.lag("total").over(w)
    return totals.select(
        "response_id", "account", "run_date", "fetched_at", "month", "total",
        prev.alias("previous_total"),
        E.exact_diff(F.col("total"), prev).alias("change"),
    )


def estimated_vs_final_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account and day, last estimated total against last final total."""
    rows = group_rows(spark, data_dir)
    per_resp = rows.where(F.col("estimated").isNotNull()).groupBy(
        F.col("source_system").alias("account"), "start_date", "estimated",
        "response_id", "fetched_at",
    ).agg(E.exact_sum("amount").alias("total"))
    last = per_resp.groupBy("account", "start_date", "estimated").agg(
        F.max_by("total", F.struct("fetched_at", "response_id")).alias("total")
    )
    est = last.where("estimated").select("account", "start_date",
                                         F.col("total").alias("estimated_total"))
    fin = last.where("not estimated").select("account", "start_date",
                                             F.col("total").alias("final_total"))
    return est.join(fin, ["account", "start_date"]).select(
        "account", "start_date", "estimated_total", "final_total",
        E.exact_diff("final_total", "estimated_total").alias("gap"),
    )


def stale_snapshot_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys where a late-landed older snapshot beats a newer run date's amount."""
    rows = keyed(group_rows(spark, data_dir)).join(
        landed.aws_responses(spark, data_dir).select("response_id", "run_date")
        .dropDuplicates(["response_id"]),
        "response_id",
    )
    order = F.struct("fetched_at", "response_id", "amount")
    per_key = rows.groupBy(*AWS_KEY).agg(
        F.max_by(F.struct("run_date", "amount"), order).alias("winner"),
        F.max("run_date").alias("newest_run_date"),
    )
    newest = rows.join(per_key.select(*AWS_KEY, "newest_run_date"), AWS_KEY) \
        .where(F.col("run_date") == F.col("newest_run_date")) \
        .groupBy(*AWS_KEY).agg(F.max_by("amount", order).alias("newest_amount"))
    return per_key.where(F.col("newest_run_date") > F.col("winner.run_date")).join(
        newest, AWS_KEY
    ).select(
        *AWS_KEY,
        F.col("winner.run_date").alias("winner_run_date"),
        F.col("winner.amount").alias("winner_amount"),
        "newest_run_date", "newest_amount",
    )


def vanished_spend(days: DataFrame, current: DataFrame) -> DataFrame:
    """Current spend whose group the newest response for its day no longer has.

    ``days`` are the days of all valid responses and ``current`` the `winners` of
    their groups.  A group that the newest response has, but that was quarantined,
    has not vanished.
    """
    response = F.struct("fetched_at", "response_id")
    days = days.withColumnRenamed("account", "source_system")
    newest = days.groupBy("source_system", "start_date").agg(F.max(response).alias("newest"))
    reported = days.select("source_system", "start_date", "fetched_at", "response_id", F.explode("groups.Keys").alias("k")) \
        .groupBy("source_system", "start_date", F.get("k", F.lit(0)).alias("resource_group"),
                 E.default_region(F.get("k", F.lit(1))).alias("region")) \
        .agg(F.max(response).alias("reported"))
    return current.join(reported, AWS_KEY).join(newest, ["source_system", "start_date"]) \
        .where(F.col("reported") < F.col("newest")).select(
            "start_date", "resource_group", "source_system", "region", "amount",
            F.col("fetched_at").alias("last_reported_at"),
            F.col("newest.response_id").alias("newest_response_id"))


def duplicate_landing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Responses landed more than once, under the same or a new landing id.

    Bodies compare byte for byte and null bodies are equal.  Candidate groups
    are found on (account, run date, 64-bit hash of the body) first, so only
    repeated bodies are shuffled whole; the final grouping is on the body
    itself.
    """
    r = landed.aws_responses(spark, data_dir).withColumn("_h", F.xxhash64("body"))
    keys = ["account", "run_date", "_h"]
    candidates = r.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")) \
        .where("_n > 1").select(*keys)
    cond = [r[k].eqNullSafe(candidates[k]) for k in keys]
    repeated = r.join(candidates, cond, "left_semi")
    return repeated.groupBy("account", "run_date", "body").agg(
        F.min("response_id").alias("first_response_id"),
        F.sort_array(F.collect_set("response_id")).alias("ids"),
        F.count(F.lit(1)).alias("rows"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
    ).where("rows > 1").select(
        "account", "run_date", "first_response_id", "ids", "rows",
        "first_fetched_at", "last_fetched_at",
    )


def missing_days_report(spark: SparkSession, data_dir: str,
                        start: str = D.CALENDAR_FROM, end: str = D.CALENDAR_TO) -> DataFrame:
    """Days an account has no spend: never requested ('not_covered') or 'empty'."""
    responses = landed.aws_responses(spark, data_dir)
    parsed = aws.parse_responses(aws.unique_responses(responses))
    days = aws.response_days(parsed).groupBy(F.col("account"), "start_date").agg(
        F.max(F.coalesce(F.size("groups"), F.lit(0))).alias("max_groups")
    )
    accounts = responses.select("account").distinct()
    calendar = accounts.select(
        "account",
        F.explode(F.sequence(E.lit_date(start), E.lit_date(end))).alias("day"),
    )
    j = calendar.join(days.withColumnRenamed("start_date", "day"), ["account", "day"], "left")
    reason = F.when(F.col("max_groups").isNull(), F.lit("not_covered")) \
        .when(F.col("max_groups") == 0, F.lit("empty"))
    return j.select("account", "day", reason.alias("reason")).where(F.col("reason").isNotNull())
