"""Streaming loads: many micro-batches, a stop and restart, and a rerun."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from spendlake.plans import combined, gcp_reports
from spendlake.plans import sql as refsql
from spendlake.sources import landed
from spendlake.streaming import loads
from tests.compare import assert_same

AUDIT = ("id", "created_at", "updated_at")


def land_in_parts(spark, src_dir, dst_dir, parts=4, upto=None):
    """Copy the landed tables into folders of several files, in landing order.

    Files are written one after another, so their modification times follow
    landing time and a file stream picks them up in that order.  ``upto``
    writes only the first parts (the rest land later).
    """
    specs = [
        (landed.AWS_RESPONSES, landed.aws_responses(spark, src_dir), "fetched_at"),
        (landed.GCP_EXPORT_LINES, landed.gcp_export_lines(spark, src_dir), "landed_at"),
    ]
    for name, df, ts in specs:
        bounds = [r[0] for r in df.select(
            F.percentile_approx(F.unix_micros(ts), [i / parts for i in range(1, parts)])
        ).collect()][0]
        edges = [None, *bounds, None]
        for i in range(upto if upto is not None else parts):
            lo, hi = edges[i], edges[i + 1]
            cond = F.lit(True)
            if lo is not None:
                cond = cond & (F.unix_micros(ts) > lo)
            if hi is not None:
                cond = cond & (F.unix_micros(ts) <= hi)
            df.where(cond).coalesce(1).write.mode("append").parquet(
                os.path.join(dst_dir, f"{name}.parquet"))
    current = os.path.join(dst_dir, f"{landed.SPEND_CURRENT}.parquet")
    if not os.path.exists(current):
        landed.spend_current(spark, src_dir).coalesce(1).write.parquet(current)


@pytest.fixture()
def sf(data_root):
    return os.path.join(data_root, "sf0.01")


def test_gcp_daily_spend_streams_to_the_batch_rollup(spark, sf, scratch):
    landing, root = scratch + "/landing", scratch + "/zones"
    land_in_parts(spark, sf, landing, parts=5, upto=2)
    partial = loads.gcp_daily_spend(spark, landing, root, max_files_per_trigger=1)
    # After the batches read so far, the state equals the rollup of those lines.
    assert_same(partial, landing, refsql.load("gcp_daily_rollup_lossless"), ())
    land_in_parts(spark, sf, landing, parts=5, upto=5)
    out = loads.gcp_daily_spend(spark, landing, root, max_files_per_trigger=2)
    assert_same(out, sf, refsql.load("gcp_daily_rollup_lossless"), ())


def test_file_monitor_matches_inventory(spark, sf, scratch):
    landing, root = scratch + "/landing", scratch + "/zones"
    land_in_parts(spark, sf, landing, parts=3)
    out = loads.export_file_monitor(spark, landing, root, max_files_per_trigger=1)
    cols = ["file_path", "landed_at", "rows", "lines", "blank", "invalid"]
    inv = gcp_reports.file_inventory(spark, sf).select(*cols)
    assert sorted(map(tuple, out.select(*cols).collect())) == sorted(map(tuple, inv.collect()))


def test_raw_ingest_restart_adds_nothing(spark, sf, scratch):
    landing, root = scratch + "/landing", scratch + "/zones"
    land_in_parts(spark, sf, landing, parts=3, upto=1)
    loads.raw_ingest(spark, landing, root, max_files_per_trigger=1)
    land_in_parts(spark, sf, landing, parts=3)
    out = loads.raw_ingest(spark, landing, root, max_files_per_trigger=1)
    expected = combined.raw_landing(spark, sf)
    cols = ["origin", "line_no", "source_system", "valid_json", "raw_data", "created_at"]
    assert sorted(map(tuple, out.select(*cols).collect())) == \
        sorted(map(tuple, expected.select(*cols).collect()))


def test_incremental_load_equals_full_load(spark, sf, scratch):
    landing, root = scratch + "/landing", scratch + "/zones"
    land_in_parts(spark, sf, landing, parts=3, upto=2)
    loads.incremental_load(spark, landing, root, max_files_per_trigger=1)
    land_in_parts(spark, sf, landing, parts=3)
    out = loads.incremental_load(spark, landing, root, max_files_per_trigger=1)
    full = combined.load_everything(spark, sf, "2024-04-02T02:00:00Z")
    cols = ["start_date", "resource_group", "source_system", "region", "end_date", "amount", "tags"]
    got = sorted(tuple(str(v) for v in r) for r in out.select(*cols).collect())
    want = sorted(tuple(str(v) for v in r) for r in full.select(*cols).collect())
    assert got == want
