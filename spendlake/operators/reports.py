"""Reports over the clean spend table: dashboard panels and trend views.

Sums are exact (decimal) and cast to double only at the end.  Limits are
applied after a total order on the group keys, so a limited report is
deterministic.  Top-k uses ``orderBy().limit()``, which Spark plans as
``TakeOrderedAndProject`` (a per-partition top-k then a merge), never a
full sort.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendlake.functions import expressions as E
from spendlake.functions import schemas as S

PAIR = ["resource_group", "source_system"]


def filter_dates(rows: DataFrame, start: str | dt.date, end: str | dt.date) -> DataFrame:
    """Rows whose ``start_date`` lies within [start, end], both inclusive."""
    return rows.where(F.col("start_date").between(E.lit_date(start), E.lit_date(end)))


def limit_rows(rows: DataFrame, keys: list[str], n: int | None) -> DataFrame:
    """The first ``n`` rows in the order of ``keys`` (all rows when ``n`` is None).

    Ordering by the group keys first makes a limited report deterministic.
    """
    return rows if n is None else rows.orderBy(*keys).limit(n)


def newest_first(series: DataFrame, labels: tuple[str, ...] = ("source_system", "region")
                 ) -> DataFrame:
    """Order a long time series by date descending, then by its labels."""
    return series.orderBy(F.col("time").desc(), *labels)


def spend_by_region(clean: DataFrame, limit: int | None = 50) -> DataFrame:
    """Daily total per source and region: (value, source_system, region, time)."""
    out = (
        clean.groupBy("source_system", "region", "start_date")
        .agg(E.exact_sum("amount").cast("double").alias("value"))
        .select("value", "source_system", "region", F.col("start_date").alias("time"))
    )
    return limit_rows(out, ["source_system", "region", "time"], limit)


def spend_by_source(clean: DataFrame, limit: int | None = 50) -> DataFrame:
    """All-time total per source: (sum, source_system)."""
    out = clean.groupBy("source_system").agg(
        E.exact_sum("amount").cast("double").alias("sum")
    ).select("sum", "source_system")
    return limit_rows(out, ["source_system"], limit)


def spend_total(clean: DataFrame) -> DataFrame:
    """Grand total over all rows, one row: (sum)."""
    return clean.agg(E.exact_sum("amount").cast("double").alias("sum"))


def service_totals(rows: DataFrame) -> DataFrame:
    """Total per (service, source): (resource_group, source_system, amount_sum)."""
    return rows.groupBy(*PAIR).agg(E.exact_sum("amount").alias("amount_sum"))


def top_services(totals: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` largest (service, source) totals over all sources, with rank.

    A null total ranks first, as a descending sort does in the dashboard's
    database; ties are broken by service then source ascending.
    """
    top = totals.orderBy(
        F.col("amount_sum").desc_nulls_first(),
        F.col("resource_group").asc_nulls_last(),
        F.col("source_system").asc_nulls_last(),
    ).limit(k)
    w = Window.orderBy(
        F.col("amount_sum").desc_nulls_first(),
        F.col("resource_group").asc_nulls_last(),
        F.col("source_system").asc_nulls_last(),
    )
    # The window has no partition key, but its input is at most k rows.
    return top.withColumn("rank", F.row_number().over(w))


def top_pairs_in_range(clean: DataFrame, start, end, k: int = 5) -> DataFrame:
    return top_services(service_totals(filter_dates(clean, start, end)), k)


def keep_top_services(clean: DataFrame, top: DataFrame) -> DataFrame:
    """Clean rows of the chosen (service, source) pairs, on any date.

    ``top`` holds at most k rows (a limit), so it is broadcast for a
    semi join: its size is bounded by construction, not by the data.
    """
    kept = clean.join(F.broadcast(top.select(*PAIR)), PAIR, "left_semi")
    return kept.select(*clean.columns)


def service_daily(rows: DataFrame) -> DataFrame:
    """Daily total per source and service, the service labelled ``region``."""
    return (
        rows.groupBy("source_system", "resource_group", "start_date")
        .agg(E.exact_sum("amount").cast("double").alias("value"))
        .select(
            "value", "source_system", F.col("resource_group").alias("region"),
            F.col("start_date").alias("time"),
        )
    )


def top_service_trend(clean: DataFrame, start, end, k: int = 5) -> DataFrame:
    """Whole daily history of the top ``k`` services of a date range, newest first."""
    top = top_pairs_in_range(clean, start, end, k)
    return newest_first(service_daily(keep_top_services(clean, top)))


def split_series(rows: DataFrame, by: list[str] | None = None) -> DataFrame:
    """One time series per group: ``points`` sorted by time, and ``days``.

    Each series holds one point per day of one (source, region), so its size
    is bounded by the calendar, not by the number of input rows.
    """
    by = by or ["source_system", "region"]
    daily = rows.groupBy(*by, F.col("start_date").alias("time")).agg(
        E.exact_sum("amount").cast("double").alias("value")
    )
    return daily.groupBy(*by).agg(
        F.sort_array(F.collect_list(F.struct("time", "value"))).alias("points"),
        F.count(F.lit(1)).cast("int").alias("days"),
    )


def daily_source_totals(clean: DataFrame) -> DataFrame:
    return clean.groupBy("source_system", "start_date").agg(
        E.exact_sum("amount").alias("total")
    )


def daily_change(clean: DataFrame) -> DataFrame:
    """Day-over-day change of each source's daily total.

    The previous calendar day is found by an equi-join on (source, day - 1),
    not by ``lag``, so a missing day gives null and no window needs a
    whole source in one task.
    """
    daily = daily_source_totals(clean)
    prev = daily.select(
        "source_system",
        F.date_add("start_date", 1).alias("start_date"),
        F.col("total").alias("previous_total"),
    )
    return daily.join(prev, ["source_system", "start_date"], "left").select(
        "source_system", "start_date", "total", "previous_total",
        E.exact_diff("total", "previous_total").alias("change"),
    )


def running_month_to_date(clean: DataFrame) -> DataFrame:
    """Cumulative spend per source from the first of the month to each day.

    The window is partitioned by (source, month), so each partition holds at
    most 31 daily rows.
    """
    daily = clean.groupBy("source_system", "start_date").agg(
        F.coalesce(E.exact_sum("amount"), F.lit(0).cast(S.SUM_TYPE)).alias("daily")
    )
    w = (
        Window.partitionBy("source_system", E.month_start("start_date"))
        .orderBy("start_date")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return daily.select(
        "source_system", "start_date", "daily",
        F.sum("daily").over(w).cast(S.SUM_TYPE).alias("mtd"),
    )


def service_rank(clean: DataFrame) -> DataFrame:
    """Rank services by total within each source (ties share a rank, nulls last)."""
    totals = clean.groupBy("source_system", "resource_group").agg(
        E.exact_sum("amount").alias("total")
    )
    w = Window.partitionBy("source_system").orderBy(F.col("total").desc_nulls_last())
    return totals.withColumn("rank", F.rank().over(w).cast("int"))


def monthly_service_share(clean: DataFrame) -> DataFrame:
    """Monthly spend per source and service with its share of the source's month.

    The month total is a window sum over the grouped rows of one (source,
    month), which holds one row per service.
    """
    monthly = clean.groupBy(
        "source_system", E.month_start("start_date").alias("month"), "resource_group"
    ).agg(E.exact_sum("amount").alias("amount"))
    month_total = F.sum("amount").over(Window.partitionBy("source_system", "month"))
    share = F.when(month_total.isNull() | (month_total == 0), F.lit(None)) \
        .otherwise(F.col("amount").cast("double") / month_total.cast("double"))
    return monthly.select(
        "source_system", "month", "resource_group",
        F.col("amount").cast("double").alias("amount"), share.alias("share"),
    )
