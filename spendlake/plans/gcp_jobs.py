"""GCP jobs: export-line validation, deduplication, rollups, loads and reports.

Two grains are offered.  The *reference* grain is that of the classic daily billing load:
one line per (usage hour, service, project), rolled up by day, end day,
service, project and region, then one conform row per clean key - which can
drop cost.  The *lossless* grain keeps every line of each (hour, service,
project, SKU, region) key's newest file and sums all of them per clean key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendlake.functions import expressions as E
from spendlake.functions import schemas as S
from spendlake.operators import gcp, merge, spend
from spendlake.plans import defaults as D
from spendlake.sources import landed
from spendlake.sources.zones import (
    ZoneStore,
    batch_key,
    ensure_checkpoint_dir,
    in_partitions,
    persisted,
    rebalanced,
)

NO_USAGE_START = "no_usage_start"


def classified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed line parsed once and classified (landing copies still present)."""
    return gcp.classify_lines(landed.gcp_export_lines(spark, data_dir))


def valid_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-blank lines that parse as one JSON object, text unchanged."""
    return gcp.valid_lines(classified(spark, data_dir))


def usage_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid lines projected to the usage fields, times as written, one per line."""
    return gcp.unique_lines(gcp.project_usage(classified(spark, data_dir))).drop("usage_end_text")


def candidate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usage fields of valid lines, landing copies not yet removed.

    The deduplications remove copies themselves (a copy never changes which
    line is newest), which saves a shuffle before them.
    """
    return gcp.project_usage(classified(spark, data_dir)).drop("usage_end_text")


def latest_lines_reference(spark: SparkSession, data_dir: str) -> DataFrame:
    return gcp.latest_lines_reference(candidate_lines(spark, data_dir)).select(*gcp.LINE_COLUMNS)


def latest_lines_lossless(spark: SparkSession, data_dir: str) -> DataFrame:
    return gcp.latest_lines_lossless(candidate_lines(spark, data_dir)).select(*gcp.LINE_COLUMNS)


def daily_rollup_reference(spark: SparkSession, data_dir: str) -> DataFrame:
    return gcp.daily_rollup_reference(gcp.latest_lines_reference(candidate_lines(spark, data_dir)))


def daily_rollup_lossless(spark: SparkSession, data_dir: str) -> DataFrame:
    return gcp.daily_rollup_lossless(gcp.newest_key_totals(candidate_lines(spark, data_dir)))


# --- clean rows at each grain -------------------------------------------------

def reference_conform(usage: DataFrame) -> DataFrame:
    """Conform rows at the reference grain, before width checks."""
    return gcp.daily_rollup_reference(gcp.latest_lines_reference(usage))


def reference_clean(conform: DataFrame) -> DataFrame:
    """One conform row per clean key: earliest end day, smallest project, largest amount."""
    ok = conform.where(gcp.passes_widths_spend() & F.col("start_date").isNotNull())
    keyed = ok.withColumn("region", E.default_region("region"))
    w = Window.partitionBy(*S.CLEAN_KEY).orderBy(
        F.col("end_date").asc_nulls_last(),
        F.col("tags").asc_nulls_last(),
        F.col("amount").desc_nulls_last(),
    )
    return keyed.withColumn("_rn", F.row_number().over(w)).where("_rn = 1") \
        .select(*S.SPEND_COLUMNS)


def lossless_clean(usage: DataFrame, limits: dict[str, int] = S.WIDTH_LIMITS) -> DataFrame:
    """One spend row per clean key summing every surviving line (no cost lost)."""
    totals = gcp.newest_key_totals(usage).where(
        gcp.passes_widths(limits) & F.col("usage_start").isNotNull())
    return gcp.daily_rollup_lossless(totals, region=E.default_region("region"))


def full_rebuild_reference(spark: SparkSession, data_dir: str,
                           batch_ts: str = D.BATCH_TS) -> DataFrame:
    """Current GCP spend from all lines at the reference grain (can drop cost)."""
    conform = reference_conform(candidate_lines(spark, data_dir))
    return spend.to_clean_rows(reference_clean(conform), batch_ts)


def full_rebuild_lossless(spark: SparkSession, data_dir: str,
                          batch_ts: str = D.BATCH_TS) -> DataFrame:
    """Current GCP spend from all lines, keeping every line's cost."""
    return spend.to_clean_rows(lossless_clean(candidate_lines(spark, data_dir)), batch_ts)


# --- loads into the clean table ---------------------------------------------

def raw_rows(lines: DataFrame) -> DataFrame:
    """Non-blank export lines in the raw-zone shape."""
    return _raw_rows(gcp.classify_lines(lines)).dropDuplicates(["origin", "line_no"])


def append_raw(classified: DataFrame, zones: ZoneStore) -> None:
    """Append non-blank lines to the raw zone; ``classified`` should be kept, as it is read several times."""
    zones.append_raw(zones.without_copies(_raw_rows(classified), "origin", "line_no"))


def _raw_rows(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("line_state") != gcp.BLANK).select(
        E.key_hash("file_path", "line_no").alias("id"),
        F.col("landed_at").alias("created_at"),
        F.col("landed_at").alias("updated_at"),
        F.col("line").alias("raw_data"),
        F.lit(gcp.SOURCE_SYSTEM).alias("source_system"),
        F.col("file_path").alias("origin"),
        "line_no",
        E.is_json(F.col("line"), F.col("line_state") == "valid").alias("valid_json"),
    )


def as_conform(rows: DataFrame, batch_ts) -> DataFrame:
    ts = E.lit_timestamp(batch_ts)
    return rows.select(
        E.key_hash("start_date", "end_date", "resource_group", "tags", "region",
                   F.lit(batch_key(batch_ts))).alias("id"),
        ts.alias("created_at"), ts.alias("updated_at"),
        *S.SPEND_COLUMNS, ts.alias("snapshot_ts"),
    )


def touched_days(usage: DataFrame) -> DataFrame:
    """Distinct usage start days of a set of lines; lines without one share the day null."""
    return usage.select(F.to_date("usage_start").alias("day")).distinct()


def lines_of_days(usage: DataFrame, days: DataFrame) -> DataFrame:
    """Lines whose usage day is one of ``days`` (a semi join on the day)."""
    return usage.join(days, F.to_date(usage["usage_start"]).eqNullSafe(days["day"]), "left_semi")


def day_usage(all_lines: DataFrame, new_lines: DataFrame,
              new_classified: DataFrame | None = None) -> DataFrame:
    """Usage lines of every day that the new lines touch, from all lines.

    The upsert replaces amounts, so a day is always recomputed whole: a late
    line then adds to the day's total instead of replacing it.  Every valid
    JSON line touches its day, also one that is quarantined for its widths.
    When the new lines are all lines (a full rebuild) no day filter is needed.
    """
    if new_classified is None:
        new_classified = gcp.classify_lines(new_lines)
    if all_lines is new_lines:
        return gcp.project_usage(new_classified)
    days = touched_days(gcp.project_usage(new_classified))
    usage = gcp.project_usage(gcp.classify_lines(all_lines))
    return lines_of_days(usage, days)


def clean_rows(usage: DataFrame, lossless: bool) -> DataFrame:
    if lossless:
        return lossless_clean(usage)
    return reference_clean(reference_conform(usage))


def load_days(all_lines: DataFrame, new_lines: DataFrame, batch_ts, lossless: bool,
              zones: ZoneStore | None = None, clean: DataFrame | None = None,
              batch: str | None = None, visible: F.Column | None = None) -> DataFrame:
    """Recompute the touched days and upsert them; returns updates or merged clean.

    With a zone store the new lines are classified once and cached while raw,
    quarantine, conform and clean are written from them.  Other lines are only
    parsed if the store has not kept them from an earlier load; ``visible`` leaves out
    kept lines that do not belong to ``all_lines``.
    """
    if zones is None:
        updates = clean_rows(day_usage(all_lines, new_lines), lossless)
        if clean is not None:
            return merge.upsert_touched(clean, updates, batch_ts)
        return updates
    b = batch or batch_key(batch_ts)
    with persisted(gcp.classify_lines(new_lines)) as classified:
        append_raw(classified, zones)
        zones.write_quarantine(gcp.invalid_lines(classified), "gcp_lines", b)
        usage = gcp.project_usage(classified).drop("usage_end_text")
        set_lines_aside(usage, zones, b)
        if all_lines is not new_lines:
            keep_lines(classified, zones, parsed=True)
            keep_lines(all_lines, zones)
            usage = kept_lines(zones, touched_days(usage))
            usage = usage if visible is None else usage.where(visible)
        return write_days(usage, batch_ts, lossless, zones, b)


def set_lines_aside(usage: DataFrame, zones: ZoneStore, batch: str) -> None:
    """Quarantine valid lines that no load can use: too wide, without a service or undated."""
    zones.write_quarantine(
        gcp.with_problems(gcp.unique_lines(usage)).where(F.size("problems") > 0)
        .select("file_path", "line_no", "service", "project", "region",
                F.explode("problems").alias("reason")), "gcp_widths", batch)
    zones.write_quarantine(undated_lines(usage), "gcp_undated", batch)


def undated_lines(usage: DataFrame) -> DataFrame:
    return gcp.unique_lines(usage.where("usage_start is null")).select(
        "file_path", "line_no", F.lit(NO_USAGE_START).alias("reason"))


def keep_lines(lines: DataFrame, zones: ZoneStore, parsed: bool = False) -> None:
    """Keep the usage fields of landed lines by usage day, so later loads need not parse them.

    Only export days are parsed of which the store has not seen the same lines
    before.  That shows in their number and last landing, for which two narrow
    columns are read.  A day that has grown is kept anew; readers drop the copies.
    """
    day = F.coalesce(E.export_date_of("file_path").cast("string"), F.lit(""))
    days = lines.groupBy(day.alias("day")).agg(F.concat_ws(
        " ", F.first(day), F.count(F.lit(1)), F.unix_micros(F.max("landed_at"))).alias("note")).collect()
    known = set(zones.gcp_lines.current().notes)
    new = [row for row in days if row["note"] not in known]
    if new:
        lines = lines.where(day.isin([row["day"] for row in new]))
        usage = gcp.project_usage(lines if parsed else gcp.classify_lines(lines))
        files = zones.gcp_lines.write(rebalanced(
            usage.withColumn("usage_day", F.to_date("usage_start")), "usage_day"))
        zones.gcp_lines.publish(files, "all", [row["note"] for row in new])


def kept_lines(zones: ZoneStore, days: DataFrame) -> DataFrame:
    """Usage fields of all kept lines of some usage days; files of other days are not read."""
    days = days.select(F.col("day").alias("usage_day"))
    return zones.gcp_lines.read().where(in_partitions(days, "usage_day")).drop("usage_day")


def write_days(usage: DataFrame, batch_ts, lossless: bool, zones: ZoneStore, batch: str) -> DataFrame:
    """Write the spend of whole usage days to conform and clean; returns the clean updates."""
    ensure_checkpoint_dir(usage.sparkSession)
    # At the lossless grain conform rows are the clean updates, at the reference
    # grain the updates are picked from them.
    conform = lossless_clean(usage) if lossless else reference_conform(usage)
    conform = conform.checkpoint(eager=True)
    fits = gcp.passes_widths_spend() & F.col("start_date").isNotNull()
    zones.write_conform(as_conform(conform.where(fits), batch_ts), batch)
    zones.write_quarantine(as_conform(conform.where(~fits), batch_ts), "gcp_spend", batch)
    updates = conform if lossless else reference_clean(conform)
    zones.merge_clean(updates, batch_ts)
    return updates


def daily_export_load(spark: SparkSession, data_dir: str, run_date: str = D.RUN_DATE,
                      batch_ts: str = D.BATCH_TS, zones: ZoneStore | None = None) -> DataFrame:
    """Load the shards named for the day before ``run_date``, reference grain.

    Only lines of files named on or before that day are visible to the run.
    """
    lines = landed.gcp_export_lines(spark, data_dir)
    visible = E.export_date_of("file_path") <= F.date_sub(E.lit_date(run_date), 1)
    new = gcp.select_export_files(lines, run_date)
    current = landed.spend_current(spark, data_dir)
    if zones is None:
        return load_days(lines.where(visible), new, batch_ts, lossless=False, clean=current)
    zones.start_clean(current)
    load_days(lines.where(visible), new, batch_ts, lossless=False, zones=zones, visible=visible)
    return zones.clean()


def late_day_recompute(spark: SparkSession, data_dir: str, cutoff: str = D.LATE_CUTOFF,
                       batch_ts: str = D.BATCH_TS, zones: ZoneStore | None = None) -> DataFrame:
    """Upsert whole usage days touched by lines landed after ``cutoff`` (lossless).

    With a zone store, late lines are found among its kept lines as well, so each
    landed line is parsed once, by whichever load sees it first.
    """
    lines = landed.gcp_export_lines(spark, data_dir)
    late = F.col("landed_at") > E.lit_timestamp(cutoff)
    current = landed.spend_current(spark, data_dir)
    if zones is None:
        return load_days(lines, lines.where(late), batch_ts, lossless=True, clean=current)
    zones.start_clean(current)
    keep_lines(lines, zones)
    days = touched_days(zones.gcp_lines.read().where(late))
    write_days(kept_lines(zones, days), batch_ts, True, zones, f"late_{batch_key(batch_ts)}")
    return zones.clean()


def month_to_date_costs(spark: SparkSession, data_dir: str,
                        run_date: str = D.RUN_DATE) -> DataFrame:
    """Daily cost by service and region for the month to date before ``run_date``."""
    lines = gcp.month_to_date(gcp.newest_key_totals(candidate_lines(spark, data_dir)), run_date)
    return lines.groupBy(
        F.to_date("usage_start").alias("start_date"),
        F.col("service").alias("resource_group"), "region",
    ).agg(F.sum("cost").cast(S.AMOUNT_TYPE).alias("amount")).select(
        F.lit(gcp.SOURCE_SYSTEM).alias("source_system"),
        "start_date", F.date_add("start_date", 1).alias("end_date"),
        "resource_group", "region", "amount",
    )


def sequential_daily_replay(spark: SparkSession, data_dir: str,
                            zones: ZoneStore | None = None) -> DataFrame:
    """Daily reference-grain loads replayed in export-day order into an empty table.

    Each export day D is one load with run date D + 1 and batch time
    (D + 1) 02:00Z.  The history dependence comes only from the fact that
    a key, once written, is never deleted and keeps its id, created_at,
    end_date and tags, while its amount and updated_at follow the last load
    that touched it.  So instead of looping over days, the spend rows of all
    daily loads are computed at once, each with the loads that write it, and
    folded per key with grouped aggregates: the first load that wrote a key
    fixes its insert values and the last one its amount.  With a zone store,
    each step's raw lines, quarantined lines and conform rows are written too,
    partitioned by step.
    """
    lines = landed.gcp_export_lines(spark, data_dir)
    if zones is None:
        return _fold_loads(_spend_of_loads(gcp.project_usage(gcp.classify_lines(lines))))
    with persisted(gcp.classify_lines(lines)) as classified:
        append_raw(classified, zones)
        (rebalanced(gcp.invalid_lines(classified)
                    .withColumn("step", E.export_date_of("file_path")), "step")
         .write.mode("overwrite").partitionBy("step")
         .parquet(zones.path("quarantine", "gcp_lines_by_step")))
        usage = gcp.project_usage(classified)
        (undated_lines(usage).withColumn("step", E.export_date_of("file_path"))
         .write.mode("overwrite").partitionBy("step")
         .parquet(zones.path("quarantine", "gcp_undated_by_step")))
        conform = zones.staged(_spend_of_loads(usage), "replay")
    fits = gcp.passes_widths_spend() & F.col("start_date").isNotNull()
    _write_by_step(conform.where(fits), zones.path("conform_by_step"))
    _write_by_step(conform.where(~fits), zones.path("quarantine", "gcp_spend_by_step"))
    return _fold_loads(conform)


def _write_by_step(conform: DataFrame, path: str) -> None:
    """Write the spend rows of all loads as conform rows, partitioned by load."""
    batch = _load_batch_ts("step")
    rows = rebalanced(conform.select(
        F.explode("loads").alias("step"), "start_date", "end_date", "resource_group", "amount", "tags", "region"),
        "step")
    (rows.select(
        E.key_hash("step", "start_date", "end_date", "resource_group", "tags", "region")
        .alias("id"), batch.alias("created_at"), batch.alias("updated_at"),
        "start_date", "end_date", "resource_group", "amount",
        F.lit(gcp.SOURCE_SYSTEM).alias("source_system"), "tags", "region",
        batch.alias("snapshot_ts"), "step")
     .write.mode("overwrite").partitionBy("step").parquet(path))


def _load_batch_ts(load: str | F.Column) -> F.Column:
    """Batch time of the load for an export day: the next day at 02:00 UTC."""
    return F.timestamp_seconds(F.unix_date(F.date_add(load, 1)) * 86400 + 7200)


def _spend_of_loads(usage: DataFrame) -> DataFrame:
    """Conform rows (reference grain) of every daily load, each with the ``loads`` that write it.

    Each load D sees the lines of files named on or before D, for the usage
    days that D's own files touch.  A line counts from the load that brings it
    until a later one brings a newer line of its hour, service and project.
    Sums thus follow from the lines that come and go, and no line is repeated
    for the loads that see it.
    """
    lines = usage.select(
        *gcp.REFERENCE_KEY, "region", "sku", "usage_end", "cost", "landed_at", "file_path", "line_no",
        F.to_date("usage_start").alias("day"), E.export_date_of("file_path").alias("load"),
    ).where("day is not null and load is not null")
    # As few rows as there are days, each with the export days that touch it.
    days = lines.groupBy("day").agg(F.array_sort(F.collect_set("load")).alias("day_loads"))

    of_load = Window.partitionBy("load", *gcp.REFERENCE_KEY).orderBy(*gcp.newest_line_first())
    newest = lines.withColumn("_rn", F.row_number().over(of_load)).where("_rn = 1")
    # One line an hour and load is left, so a day of a service and project is small.
    newest = newest.repartition("day", "service", "project")
    hour = Window.partitionBy("day", "service", "project", "usage_start")
    counted = (
        newest.withColumn("_place", F.row_number().over(hour.orderBy(*gcp.newest_line_first())))
        .withColumn("_first", F.min("_place").over(hour.orderBy("load"))).where("_place = _first")
        .withColumn("until", F.lead("load").over(hour.orderBy("load")))
    )
    row = ["day", "end_date", "service", "project", "region"]
    comes = F.struct("load", F.lit(1).alias("lines"), "cost")
    goes = F.struct(F.col("until").alias("load"), F.lit(-1).alias("lines"), (-F.col("cost")).alias("cost"))
    changes = (
        counted.withColumn("end_date", F.to_date("usage_end"))
        .select(*row, F.explode(F.array(comes, goes)).alias("_c")).where("_c.load is not null")
        .groupBy(*row, F.col("_c.load").alias("load"))
        .agg(F.sum("_c.lines").alias("lines"), F.sum("_c.cost").alias("cost"),
             F.sum(F.when(F.col("_c.cost").isNotNull(), F.col("_c.lines"))).alias("priced"))
    )
    so_far = Window.partitionBy(*row).orderBy("load")
    sums = changes.select(
        *row, "load", F.lead("load").over(so_far).alias("until"),
        *[F.sum(c).over(so_far).alias(c) for c in ("lines", "cost", "priced")],
    ).where("lines > 0")
    return sums.join(F.broadcast(days), "day").select(
        F.filter("day_loads", lambda d: (d >= F.col("load")) & (F.col("until").isNull() | (d < F.col("until"))))
        .alias("loads"),
        F.col("day").alias("start_date"), "end_date", F.col("service").alias("resource_group"),
        F.col("project").alias("tags"), "region",
        F.when(F.col("priced") > 0, F.col("cost")).cast(S.AMOUNT_TYPE).alias("amount"),
    )


def _fold_loads(conform: DataFrame) -> DataFrame:
    """Final clean table after applying every load's clean rows in load order."""
    valid = conform.where(gcp.passes_widths_spend()) \
        .withColumn("region", E.default_region("region")) \
        .withColumn("source_system", F.lit(gcp.SOURCE_SYSTEM))
    # Within a load the earliest end day, smallest project and largest amount count, nulls last.
    order = [c for name in ("end_date", "tags") for c in (F.col(name).isNull(), F.col(name))]
    order += [F.col("amount").isNull(), -F.col("amount")]
    first, last = F.element_at("loads", 1), F.element_at("loads", -1)
    folded = valid.groupBy(*S.CLEAN_KEY).agg(
        F.min_by(F.struct("end_date", "tags", first.alias("load")), F.struct(first, *order)).alias("first"),
        F.min_by(F.struct("amount", last.alias("load")), F.struct(-F.unix_date(last), *order)).alias("last"),
    )
    return folded.select(
        spend.surrogate_id(*S.CLEAN_KEY).alias("id"),
        _load_batch_ts(F.col("first.load")).alias("created_at"),
        _load_batch_ts(F.col("last.load")).alias("updated_at"),
        "start_date",
        F.col("first.end_date").alias("end_date"),
        "resource_group",
        F.col("last.amount").alias("amount"),
        "source_system",
        F.col("first.tags").alias("tags"),
        "region",
    )
