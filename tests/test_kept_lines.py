"""Loads parse each export line once, read only the days they touch, and lose no line.

All lines are made up for the tests; some are broken on purpose.
"""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from spendlake.functions import schemas as S
from spendlake.operators import gcp
from spendlake.plans import gcp_jobs
from spendlake.sources import landed
from spendlake.sources.versions import VersionedTable
from spendlake.sources.zones import ZoneStore
from spendlake.streaming import loads
from tests.test_bad_inputs import line

KEYS = "file_path string, line_no bigint"


def export(spark, day: int, texts: list[str | None]):
    landing = dt.datetime(2024, 3, day, 6)
    return spark.createDataFrame(
        [(f"billing-export/folder1/202403{day:02}000000000000.json", i, landing, t) for i, t in enumerate(texts)],
        S.GCP_EXPORT_LINES_DDL)


@pytest.fixture()
def folder(spark, scratch) -> str:
    """Four days of exports, each with a late line for the first of March."""
    days = [export(spark, d, [line(start=f"2024-03-{d:02}T10:00:00Z"), line(start=f"2024-03-01T{d:02}:00:00Z")])
            for d in range(2, 6)]
    for frame in days:
        frame.write.mode("append").parquet(landed.table_path(scratch, landed.GCP_EXPORT_LINES))
    spark.createDataFrame([], S.CLEAN_DDL).write.parquet(landed.table_path(scratch, landed.SPEND_CURRENT))
    return scratch


def spend(frame) -> dict:
    return {(r["start_date"].day, r["resource_group"]): r["amount"] for r in frame.collect()}


def test_only_files_of_touched_days_are_read(spark, folder, capsys):
    zones = ZoneStore(spark, folder + "/zones")
    gcp_jobs.keep_lines(landed.gcp_export_lines(spark, folder), zones)
    day = spark.createDataFrame([(dt.date(2024, 3, 4),)], "day date")
    kept = gcp_jobs.kept_lines(zones, day)
    assert {r["usage_start"].day for r in kept.collect()} == {4}
    kept.explain("formatted")
    assert re.search(r"PartitionFilters: .*usage_day#\d+ = 2024-03-04", capsys.readouterr().out)


def test_stored_raw_keys_are_read_for_the_written_days_only(spark, scratch, capsys):
    zones = ZoneStore(spark, scratch)
    for day in (2, 3):
        zones.append_raw(gcp_jobs.raw_rows(export(spark, day, [line()])))
    again = gcp_jobs.raw_rows(export(spark, 3, [line(), line()]))
    new = zones.not_stored(again.withColumn("load_date", F.to_date("created_at")))
    assert [r["line_no"] for r in new.collect()] == [1]
    new.explain("formatted")
    assert re.search(r"PartitionFilters: .*load_date#\d+ = 2024-03-03", capsys.readouterr().out)


def test_a_stream_puts_every_line_into_clean_or_quarantine(spark, scratch):
    texts = [line(), line(start=None), line(start="soon"), line(service="x" * 41), line(location={"region": "y" * 21}),
             line(project={"id": "z" * 21}), line(service=None), line()[:-9], "[]", " ", None,
             line(service="Büro", project=None)]
    zones = ZoneStore(spark, scratch)
    loader = loads.GcpBatchLoader(zones)
    loader(export(spark, 2, texts), 0)
    loader(export(spark, 3, texts[:4]), 1)
    aside = zones.quarantine("gcp_lines", KEYS + ", reason string").unionByName(
        zones.quarantine("gcp_widths", KEYS + ", reason string")).unionByName(
        zones.quarantine("gcp_undated", KEYS + ", reason string"))
    reasons = {}
    for r in aside.collect():
        reasons.setdefault((r["batch"], r["line_no"]), set()).add(r["reason"])
    first = {1: gcp_jobs.NO_USAGE_START, 2: gcp_jobs.NO_USAGE_START, 3: gcp.SERVICE_TOO_LONG, 4: gcp.REGION_TOO_LONG,
             5: gcp.PROJECT_TOO_LONG, 6: gcp.NULL_SERVICE, 7: gcp.INVALID_JSON, 8: gcp.INVALID_JSON}
    assert reasons == {**{("gcp_0", i): {r} for i, r in first.items()},
                       **{("gcp_1", i): {first[i]} for i in range(1, 4)}}
    assert {r["resource_group"] for r in zones.clean().collect()} == {"Storage", "Büro"}


def test_versions_tell_odd_partition_names_apart(spark, scratch):
    table = VersionedTable(spark, scratch + "/table", "n int, label string, day date", ["label", "day"])
    labels = ["a", "A", "a b", "a/b", "x=1", "50%", "%2F", "é", "[*]{?}", "", None, "a:b#c"]
    day = dt.date(2024, 3, 1)
    rows = spark.createDataFrame([(i, label, day) for i, label in enumerate(labels)], "n int, label string, day date")
    assert table.read().count() == 0
    table.publish(table.write(rows))
    before = table.read()
    for i, label in enumerate(labels[:9]):
        table.publish(table.write(rows.where(F.col("n") == i).withColumn("n", F.lit(100 + i))))
    assert sorted(r["n"] for r in table.read().collect()) == [9, 10, 11, *range(100, 109)]
    assert sorted(r["n"] for r in before.collect()) == [*range(12)]
    table.publish(table.write(rows.limit(0)), "none")
    assert table.read().count() == 0 and table.current().number == 11
