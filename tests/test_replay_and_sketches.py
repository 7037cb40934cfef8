"""The fold-based daily replay against a day-by-day loop, and sketch error bounds."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

from pyspark.sql import functions as F

from spendlake.functions import expressions as E
from spendlake.operators import merge
from spendlake.plans import approx, gcp_jobs, gcp_reports
from spendlake.sources import landed
from spendlake.sources.zones import ZoneStore
from spendlake.functions import schemas as S


def brute_force_replay(spark, d):
    """Apply the daily reference-grain load for each export day, one after another."""
    lines = landed.gcp_export_lines(spark, d)
    days = sorted(r[0] for r in lines.select(E.export_date_of("file_path")).distinct().collect()
                  if r[0] is not None)
    clean = spark.createDataFrame([], S.ddl(S.CLEAN_DDL))
    for day in days:
        visible = lines.where(E.export_date_of("file_path") <= F.lit(day))
        new = lines.where(E.export_date_of("file_path") == F.lit(day))
        ts = f"{day + dt.timedelta(days=1)}T02:00:00Z"
        updates = gcp_jobs.clean_rows(gcp_jobs.day_usage(visible, new), lossless=False)
        # The test data is tiny; materialise each step to keep the plan short.
        clean = spark.createDataFrame(merge.upsert(clean, updates, ts).collect(),
                                      S.ddl(S.CLEAN_DDL))
    return clean


def test_sequential_replay_matches_day_by_day_loop(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    got = gcp_jobs.sequential_daily_replay(spark, d)
    want = brute_force_replay(spark, d)
    cols = S.CLEAN_COLUMNS
    fmt = lambda df: sorted(tuple(str(v) for v in r) for r in df.select(*cols).collect())
    assert fmt(got) == fmt(want)


def test_replay_sums_a_line_once_for_all_loads_that_see_it(spark):
    # Made-up usage lines: late ones, replaced ones, one that changes its region and one without a cost.
    def line(load, hour, cost, service="disk", region=None, day=1, end=None):
        at = dt.datetime(2024, 3, day, hour)
        return (f"folder1/202403{load:02}000000000000.json", hour, dt.datetime(2024, 3, load + 1), at,
                end or at + dt.timedelta(hours=1), service, "p", region, "s", None if cost is None else Decimal(cost), "USD", None)

    lines = [line(1, 1, 5), line(1, 2, 7), line(3, 2, 9), line(5, 2, 9, region="eu"), line(1, 23, 1), line(4, 3, None, "net"),
             line(6, 3, 2, "net"), line(2, 1, 1, day=2), line(1, 1, 5), line(1, 4, 4, "db")]
    usage = spark.createDataFrame(lines, S.USAGE_DDL.replace("timestamp_ntz", "timestamp")).withColumns(
        {c: F.col(c).cast("timestamp_ntz") for c in ("usage_start", "usage_end")})
    got = gcp_jobs._spend_of_loads(usage)
    row = ["start_date", "end_date", "resource_group", "tags", "region", "amount"]
    found = sorted(map(str, got.select(F.explode("loads").alias("load"), *row).collect()))
    load, want = E.export_date_of("file_path"), []
    for day in range(1, 7):
        now = F.lit(dt.date(2024, 3, day))
        seen = gcp_jobs.lines_of_days(usage.where(load <= now), gcp_jobs.touched_days(usage.where(load == now)))
        want += map(str, gcp_jobs.reference_conform(seen).select(now.alias("load"), *row).collect())
    assert found == sorted(want)
    assert [len(r["loads"]) for r in got.where("resource_group = 'db'").collect()] == [5]


def test_raw_lines_are_stored_once(spark, scratch):
    # Made-up export lines, some of them landed several times.
    at = dt.datetime(2024, 3, 2)
    lines = spark.createDataFrame([("f", i % 7, at, "{}") for i in range(10)] + [(None, 1, at, "x")] * 3,
                                  S.GCP_EXPORT_LINES_DDL)
    zones = ZoneStore(spark, scratch)
    for _ in range(2):
        gcp_jobs.append_raw(gcp_jobs.gcp.classify_lines(lines), zones)
        assert sorted((r.origin or "", r.line_no) for r in zones.raw().collect()) == [
            ("", 1), *[("f", i) for i in range(7)]]


def test_distinct_estimates_within_bounds(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    usage = gcp_jobs.usage_lines(spark, d)
    exact = usage.groupBy("project").agg(
        F.count_distinct("sku").alias("skus"), F.count_distinct("usage_start").alias("hours"))
    est = approx.distinct_skus_per_project(spark, d)
    joined = est.alias("e").join(exact.alias("x"), F.col("e.project").eqNullSafe(F.col("x.project")),
                                 "full_outer")
    assert joined.where(F.col("skus_est").isNull() | F.col("skus").isNull()).count() == 0
    for r in joined.collect():
        for e, x in ((r.skus_est, r.skus), (r.hours_est, r.hours)):
            if x < 100:
                assert e == x
            else:
                assert abs(e - x) <= 0.05 * x


def test_approx_quantiles_within_rank_error(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    lags = {}
    for r in gcp_reports.lag_seconds(spark, d).collect():
        lags.setdefault(r.service, []).append(r.lag)
    for r in approx.export_lag_quantiles(spark, d).collect():
        values = sorted(lags[r.service])
        n = len(values)
        assert r.lines == n and r.max_lag == values[-1]
        for pct, got in ((50, r.p50), (90, r.p90), (99, r.p99)):
            lo = math.floor(n * (pct - 1) / 100)
            hi = math.ceil(n * (pct + 1) / 100)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and any(lo <= k <= hi for k in ranks)


def test_top_projects_report_heavy_hitters(spark, data_root):
    d = os.path.join(data_root, "odd")
    usage = gcp_jobs.usage_lines(spark, d)
    n = usage.count()
    exact = {r.project: r["count"] for r in usage.groupBy("project").count().collect()}
    got = {r.project: r.lines_est for r in approx.top_projects(spark, d).collect()}
    for p, c in exact.items():
        if c >= 0.05 * n:
            assert p in got
        if c < 0.04 * n:
            assert p not in got
    for p, e in got.items():
        assert abs(e - exact[p]) <= 0.005 * n


def test_exact_percentiles_match_definition(spark, data_root):
    d = os.path.join(data_root, "odd")
    lags = {}
    for r in gcp_reports.lag_seconds(spark, d).collect():
        lags.setdefault(r.service, []).append(r.lag)
    for r in gcp_reports.export_lag_percentiles(spark, d).collect():
        values = sorted(lags[r.service])
        n = len(values)
        for pct, got in ((50, r.p50), (90, r.p90), (99, r.p99)):
            want = next(v for i, v in enumerate(values) if (i + 1) * 100 >= pct * n)
            assert got == want
