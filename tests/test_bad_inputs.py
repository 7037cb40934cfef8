"""Bad lines and rows are set aside without stopping a load or hiding a day.

All lines are made up for the tests; some are broken on purpose.
"""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pytest

from spendlake.functions import schemas as S
from spendlake.operators import gcp
from spendlake.plans import gcp_jobs
from spendlake.sources.compaction import compact_clean
from spendlake.sources.zones import ZoneStore

LANDED = dt.datetime(2024, 3, 5)


def line(service: str = "Storage", start: str | None = "2024-03-01T10:00:00Z", cost: str = "1.5", **more) -> str:
    body = {"service": {"description": service}, "sku": {"id": "a"}, "usage_start_time": start,
            "usage_end_time": "2024-03-01T11:00:00Z", "project": {"id": "p"}, "location": {"region": "r"}}
    return json.dumps(body | more)[:-1] + f', "cost": {cost}}}'


def lines(spark, texts: list[str]):
    return spark.createDataFrame([("20240304000000000000.json", i, LANDED, t) for i, t in enumerate(texts)],
                                 S.GCP_EXPORT_LINES_DDL)


def test_only_one_json_object_is_a_valid_line(spark):
    good = [line(), line(location="text"), " " + line() + " "]
    bad = [line() + " x", line() + line(), f"{line()},{line()}", line().replace('"', "'"),
           line(cost="NaN"), f"[{line()}]", line()[:-5], "5",
           "null", line() + "] x}", line() + "],[" + line()]
    states = {r["line_no"]: r["line_state"] for r in gcp.classify_lines(lines(spark, good + bad)).collect()}
    assert [states[i] for i in range(len(good))] == ["valid"] * len(good)
    assert [states[i + len(good)] for i in range(len(bad))] == [gcp.INVALID_JSON] * len(bad)


def test_costs_keep_all_digits(spark):
    texts = [line(cost="123456789012.0123456789"), line(cost='"0.0000000001"'), line(cost="-1.2E-07")]
    found = {r["line_no"]: r["cost"] for r in gcp.usage_lines(lines(spark, texts)).collect()}
    assert found == {0: Decimal("123456789012.0123456789"), 1: Decimal("0.0000000001"), 2: Decimal("-0.0000001200")}


def test_a_too_wide_new_line_still_touches_its_day(spark):
    new = lines(spark, [line(service="x" * 41)])
    every = new.unionByName(lines(spark, [line(), line(start="2024-03-02T10:00:00Z")]).selectExpr(
        "'other' as file_path", "line_no", "landed_at", "line"))
    updates = gcp_jobs.load_days(every, new, "2024-03-06T00:00:00Z", lossless=True).collect()
    assert [(r["resource_group"], r["start_date"]) for r in updates] == [("Storage", dt.date(2024, 3, 1))]


def test_a_load_sets_undated_and_too_wide_lines_aside(spark, scratch):
    zones = ZoneStore(spark, scratch)
    every = lines(spark, [line(), line(start=None), line(service="x" * 41)])
    gcp_jobs.load_days(every, every, "2024-03-06T00:00:00Z", lossless=False, zones=zones)
    assert [r["resource_group"] for r in zones.clean().collect()] == ["Storage"]
    assert [r["resource_group"] for r in zones.conform().collect()] == ["Storage"]
    assert spark.read.parquet(f"{scratch}/quarantine/gcp_spend").count() == 2


def test_a_merge_sets_rows_with_a_null_key_aside(spark, scratch):
    zones = ZoneStore(spark, scratch)
    day = dt.date(2024, 3, 1)
    rows = [(d, day, "s", Decimal(1), "aws", None, "r") for d in (day, None)]
    zones.merge_clean(spark.createDataFrame(rows, S.SPEND_DDL), "2024-03-06T00:00:00Z")
    assert [r["start_date"] for r in zones.clean().collect()] == [day]
    assert spark.read.parquet(f"{scratch}/quarantine/null_keys").count() == 1


def test_an_unfinished_seed_is_written_again(spark, scratch):
    zones = ZoneStore(spark, scratch)
    assert not zones.seeded()
    zones.write_seed(spark.createDataFrame([], S.CLEAN_DDL))
    assert zones.seeded()


def test_a_stopped_merge_or_rebuild_leaves_the_table_as_it_was(spark, scratch, monkeypatch):
    def spend(*amounts: int):
        day = dt.date(2024, 3, 1)
        return spark.createDataFrame([(day, day, f"s{n}", Decimal(n), "aws", None, "r") for n in amounts], S.SPEND_DDL)

    zones = ZoneStore(spark, scratch)
    zones.merge_clean(spend(*range(5)), "2024-03-06T00:00:00Z")

    def stopped(write, keep="others", notes=()):
        raise RuntimeError("stopped")

    monkeypatch.setattr(zones.clean_table, "publish", stopped)
    before = zones.clean()
    with pytest.raises(RuntimeError, match="stopped"):
        zones.merge_clean(spend(5), "2024-03-07T00:00:00Z")
    with pytest.raises(RuntimeError, match="stopped"):
        zones.write_clean(before.limit(1), replace_all=True)
    restarted = ZoneStore(spark, scratch)
    assert restarted.clean().count() == 5
    restarted.merge_clean(spend(5), "2024-03-07T00:00:00Z")
    assert {r["resource_group"]: r["amount"] for r in restarted.clean().collect()} == {f"s{i}": i for i in range(6)}
    assert before.count() == 5  # what was read earlier stays as it was


def test_a_stopped_compaction_leaves_the_table_as_it_was(spark, scratch, monkeypatch):
    zones = ZoneStore(spark, scratch)
    row = (1, LANDED, LANDED, dt.date(2024, 3, 1), None, "s", Decimal(1), "aws", None, "r")
    for i in range(3):
        files = zones.clean_table.write(spark.createDataFrame(
            [(i, *row[1:5], f"s{i}", *row[6:], dt.date(2024, 3, 1))], S.CLEAN_DDL + ", month date"))
        zones.clean_table.publish(files, "all")

    def stopped(write, keep="others", notes=()):
        raise RuntimeError("stopped")

    monkeypatch.setattr(zones.clean_table, "publish", stopped)
    with pytest.raises(RuntimeError, match="stopped"):
        compact_clean(zones)
    assert sorted(r["id"] for r in ZoneStore(spark, scratch).clean().collect()) == [0, 1, 2]
    report = compact_clean(ZoneStore(spark, scratch)).collect()
    assert [(r["files_before"], r["files_after"]) for r in report] == [(3, 1)]
