"""Small hand-built inputs for the rules the loads must get right.

All payloads below are made up for the tests; they only mimic the shape of
cost responses and billing-export lines.
"""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pytest

from spendlake.functions import schemas as S
from spendlake.operators import merge
from spendlake.plans import aws_jobs, clean_jobs, dashboard, gcp_jobs, gcp_reports
from spendlake.sources import landed

UTC = dt.timezone.utc


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


def naive(text: str) -> dt.datetime:
    """A UTC time as collected from Spark (naive, session time zone UTC)."""
    return dt.datetime.fromisoformat(text)


def aws_body(days: list[tuple[str, list[tuple[list[str], object]]]], estimated=False) -> str:
    """A cost response with the given days and (keys, amount) groups."""
    results = []
    for start, groups in days:
        end = (dt.date.fromisoformat(start) + dt.timedelta(days=1)).isoformat()
        results.append({
            "TimePeriod": {"Start": start, "End": end}, "Total": {},
            "Groups": [{"Keys": k, "Metrics": {"BlendedCost": {"Amount": a, "Unit": "USD"}}}
                       for k, a in groups],
            "Estimated": estimated,
        })
    return json.dumps({"GroupDefinitions": [], "ResultsByTime": results})


def gcp_line(start: str, end: str, service="Compute", project="p-a", sku="s-1",
             region="europe-west1", cost=1.0) -> str:
    return json.dumps({
        "service": {"id": "svc", "description": service}, "sku": {"id": sku},
        "usage_start_time": start, "usage_end_time": end,
        "project": None if project is None else {"id": project},
        "location": {"region": region}, "cost": cost, "currency": "USD",
        "export_time": end,
    })


class Landing:
    """Writes hand-made landed tables into a folder in the table layout."""

    def __init__(self, spark, folder):
        self.spark, self.folder = spark, folder
        self.aws, self.gcp, self.versions, self.current = [], [], [], []

    def response(self, rid, account, run_date, fetched, body):
        self.aws.append((rid, account, dt.date.fromisoformat(run_date), ts(fetched),
                         f"landing/aws/{account}/{rid}.json", body))

    def line(self, export_day, line_no, landed_at, text, shard="000000000000"):
        self.gcp.append((f"billing-export/folder1/{export_day}{shard}.json", line_no,
                         ts(landed_at), text))

    def write(self):
        specs = [(landed.AWS_RESPONSES, S.AWS_RESPONSES_DDL, self.aws),
                 (landed.GCP_EXPORT_LINES, S.GCP_EXPORT_LINES_DDL, self.gcp),
                 (landed.SPEND_VERSIONS, S.CONFORM_DDL, self.versions),
                 (landed.SPEND_CURRENT, S.CLEAN_DDL, self.current)]
        for name, ddl, rows in specs:
            self.spark.createDataFrame(rows, S.ddl(ddl)).write.mode("overwrite").parquet(
                landed.table_path(self.folder, name))
        return self.folder


@pytest.fixture()
def landing(spark, scratch):
    return Landing(spark, scratch)


def amounts(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_later_snapshot_restates_amount(spark, landing):
    landing.response(1, "acct", "2024-01-05", "2024-01-05T02:00:00",
                     aws_body([("2024-01-03", [(["Svc", "eu-west-1"], "5")])]))
    landing.response(2, "acct", "2024-01-06", "2024-01-06T02:00:00",
                     aws_body([("2024-01-03", [(["Svc", "eu-west-1"], "3")])]))
    d = landing.write()
    out = aws_jobs.full_rebuild(spark, d)
    assert amounts(out, "amount") == [(Decimal("3.0000000000"),)]
    restated = aws_jobs.restated_keys(spark, d).collect()
    assert [(r.first_amount, r.last_amount, r.snapshots) for r in restated] == \
        [(Decimal("5.0000000000"), Decimal("3.0000000000"), 2)]


def test_late_landed_old_snapshot_wins_and_is_reported(spark, landing):
    landing.response(1, "acct", "2024-01-06", "2024-01-06T02:00:00",
                     aws_body([("2024-01-03", [(["Svc", "eu-west-1"], "7")])]))
    landing.response(2, "acct", "2024-01-05", "2024-01-08T02:00:00",
                     aws_body([("2024-01-03", [(["Svc", "eu-west-1"], "4")])]))
    d = landing.write()
    assert amounts(aws_jobs.full_rebuild(spark, d), "amount") == [(Decimal("4.0000000000"),)]
    stale = aws_jobs.stale_snapshot_wins(spark, d).collect()
    assert [(r.winner_amount, r.newest_amount) for r in stale] == \
        [(Decimal("4.0000000000"), Decimal("7.0000000000"))]


def test_days_and_positional_keys(spark, landing):
    body = aws_body([
        ("2024-01-01", [(["A", "eu-west-1"], "1"), (["B"], "2")]),
        ("2024-01-02", []),
        ("2024-01-03", [(["A", "NoRegion"], "1.2E-07"), (["C", "us-east-1"], "-0.5"),
                        (["It's a service", "us-east-1"], None)]),
    ])
    landing.response(1, "acct", "2024-01-04", "2024-01-04T02:00:00", body)
    d = landing.write()
    rows = aws_jobs.group_rows(spark, d)
    got = amounts(rows, "start_date", "resource_group", "region", "amount")
    assert got == [
        (dt.date(2024, 1, 1), "A", "eu-west-1", Decimal("1.0000000000")),
        (dt.date(2024, 1, 1), "B", None, Decimal("2.0000000000")),
        (dt.date(2024, 1, 3), "A", "NoRegion", Decimal("1.200E-7")),
        (dt.date(2024, 1, 3), "C", "us-east-1", Decimal("-0.5000000000")),
        (dt.date(2024, 1, 3), "It's a service", "us-east-1", None),
    ]
    clean = aws_jobs.full_rebuild(spark, d)
    assert ("B", "region") in [(r.resource_group, r.region) for r in clean.collect()]
    days = aws_jobs.response_days(spark, d)
    assert amounts(days, "start_date", "groups") == [
        (dt.date(2024, 1, 1), 2), (dt.date(2024, 1, 2), 0), (dt.date(2024, 1, 3), 3)]
    missing = aws_jobs.missing_days_report(spark, d, "2024-01-01", "2024-01-04")
    assert amounts(missing, "day", "reason") == [
        (dt.date(2024, 1, 2), "empty"), (dt.date(2024, 1, 4), "not_covered")]


def test_invalid_responses_and_groups_are_quarantined(spark, landing):
    long_name = "S" * 41
    landing.response(1, "acct", "2024-01-04", "2024-01-04T02:00:00", None)
    landing.response(2, "acct", "2024-01-04", "2024-01-04T02:00:00", '{"ResultsByTime": [')
    landing.response(3, "acct", "2024-01-04", "2024-01-04T02:00:00", aws_body([
        ("2024-01-01", [([long_name, "eu-west-1"], "1"), ([None, "eu-west-1"], "1"),
                        (["Ok", "eu-west-1"], "x"), (["Ok", "northamerica-northeast1"], "1"),
                        (["Fine", "eu-west-1"], "1")])]))
    landing.response(4, "acct_legacy", "2024-01-04", "2024-01-04T02:00:00",
                     aws_body([("2024-01-01", [(["Fine", "eu-west-1"], "1")])]))
    landing.response(4, "acct_legacy", "2024-01-04", "2024-01-04T02:00:00",
                     aws_body([("2024-01-01", [(["Fine", "eu-west-1"], "1")])]))
    d = landing.write()
    report = amounts(aws_jobs.invalid_payload_report(spark, d), "response_id", "reason", "items")
    assert report == [(1, "null_body", 1), (2, "invalid_json", 1), (3, "bad_amount", 1),
                      (3, "null_service", 1), (3, "region_too_long", 1),
                      (3, "service_too_long", 1), (4, "source_too_long", 1)]
    assert amounts(aws_jobs.group_rows(spark, d), "response_id", "resource_group") == [(3, "Fine")]


def test_reference_grain_drops_cost_lossless_keeps_it(spark, landing):
    h = ("2024-01-05T10:00:00Z", "2024-01-05T11:00:00Z")
    landing.line("20240105", 1, "2024-01-06T01:00:00", gcp_line(*h, sku="a", cost=1))
    landing.line("20240105", 2, "2024-01-06T01:00:00", gcp_line(*h, sku="b", cost=2))
    d = landing.write()
    ref = gcp_jobs.full_rebuild_reference(spark, d)
    loss = gcp_jobs.full_rebuild_lossless(spark, d)
    assert amounts(ref, "amount") == [(Decimal("1.0000000000"),)]
    assert amounts(loss, "amount") == [(Decimal("3.0000000000"),)]


def test_same_sku_twice_in_one_file(spark, landing):
    h = ("2024-01-05T10:00:00Z", "2024-01-05T11:00:00Z")
    landing.line("20240105", 1, "2024-01-06T01:00:00", gcp_line(*h, cost=1))
    landing.line("20240105", 2, "2024-01-06T01:00:00", gcp_line(*h, cost=2))
    d = landing.write()
    assert amounts(gcp_jobs.full_rebuild_reference(spark, d), "amount") == \
        [(Decimal("2.0000000000"),)]
    assert amounts(gcp_jobs.full_rebuild_lossless(spark, d), "amount") == \
        [(Decimal("3.0000000000"),)]


def test_last_hour_of_day_and_projects(spark, landing):
    landing.line("20240105", 1, "2024-01-06T01:00:00",
                 gcp_line("2024-01-05T22:00:00Z", "2024-01-05T23:00:00Z", cost=1))
    landing.line("20240105", 2, "2024-01-06T01:00:00",
                 gcp_line("2024-01-05T23:00:00Z", "2024-01-06T00:00:00Z", cost=2))
    landing.line("20240105", 3, "2024-01-06T01:00:00",
                 gcp_line("2024-01-05T05:00:00Z", "2024-01-05T06:00:00Z", project="p-b", cost=4))
    d = landing.write()
    conform = gcp_jobs.daily_rollup_reference(spark, d)
    assert amounts(conform, "end_date", "tags", "amount") == [
        (dt.date(2024, 1, 5), "p-a", Decimal("1.0000000000")),
        (dt.date(2024, 1, 5), "p-b", Decimal("4.0000000000")),
        (dt.date(2024, 1, 6), "p-a", Decimal("2.0000000000"))]
    ref = gcp_jobs.full_rebuild_reference(spark, d).collect()
    assert [(r.amount, r.tags, r.end_date) for r in ref] == \
        [(Decimal("1.0000000000"), "p-a", dt.date(2024, 1, 5))]
    loss = gcp_jobs.full_rebuild_lossless(spark, d).collect()
    assert [(r.amount, r.tags, r.end_date) for r in loss] == \
        [(Decimal("7.0000000000"), "p-a", dt.date(2024, 1, 6))]


def test_offsets_are_ignored_and_blank_lines_skipped(spark, landing):
    landing.line("20240106", 1, "2024-01-06T05:00:00",
                 gcp_line("2024-01-05T23:30:00-02:00", "2024-01-06T00:30:00-02:00",
                          service="Café Storage", cost=1))
    landing.line("20240106", 2, "2024-01-06T05:00:00",
                 gcp_line("2024-01-05T03:16:47.34+00:00", "2024-01-05T04:16:47.34+00:00",
                          service="It's Compute", cost=2))
    landing.line("20240106", 3, "2024-01-06T05:00:00", "   ")
    landing.line("20240106", 4, "2024-01-06T05:00:00", "")
    landing.line("20240106", 5, "2024-01-06T05:00:00", '{"service": {"descr')
    d = landing.write()
    usage = gcp_jobs.usage_lines(spark, d)
    assert amounts(usage, "line_no", "service") == [(1, "Café Storage"), (2, "It's Compute")]
    assert {r.usage_start.date() for r in usage.collect()} == {dt.date(2024, 1, 5)}
    report = amounts(gcp_reports.invalid_line_report(spark, d), "reason", "lines")
    assert report == [("blank", 2), ("invalid_json", 1)]
    # The lag applies the offset: the first line ended 02:30 UTC and landed 05:00.
    lag = {r.service: r.lag for r in gcp_reports.lag_seconds(spark, d).collect()}
    assert lag["Café Storage"] == 2 * 3600 + 30 * 60


def test_month_to_date_is_half_open(spark, landing):
    for i, day in enumerate(["2024-01-31", "2024-02-01", "2024-02-02", "2024-02-03"]):
        landing.line("20240204", i + 1, "2024-02-04T01:00:00",
                     gcp_line(f"{day}T01:00:00Z", f"{day}T02:00:00Z"))
    d = landing.write()
    assert gcp_jobs.month_to_date_costs(spark, d, "2024-02-01").count() == 0
    got = gcp_jobs.month_to_date_costs(spark, d, "2024-02-03")
    assert amounts(got, "start_date", "end_date") == [
        (dt.date(2024, 2, 1), dt.date(2024, 2, 2)), (dt.date(2024, 2, 2), dt.date(2024, 2, 3))]


def test_late_line_adds_to_the_day(spark, landing):
    landing.line("20240105", 1, "2024-01-06T01:00:00",
                 gcp_line("2024-01-05T10:00:00Z", "2024-01-05T11:00:00Z", cost=1))
    landing.line("20240107", 1, "2024-01-08T01:00:00",
                 gcp_line("2024-01-05T11:00:00Z", "2024-01-05T12:00:00Z", cost=2))
    landing.current.append((7, ts("2024-01-06T02:00:00"), ts("2024-01-06T02:00:00"),
                            dt.date(2024, 1, 5), dt.date(2024, 1, 5), "Compute",
                            Decimal("1"), "gcloud", "p-a", "europe-west1"))
    d = landing.write()
    out = gcp_jobs.late_day_recompute(spark, d, cutoff="2024-01-07T00:00:00Z").collect()
    assert [(r.id, r.amount, r.created_at) for r in out] == \
        [(7, Decimal("3.0000000000"), naive("2024-01-06T02:00:00"))]
    daily = gcp_jobs.daily_export_load(spark, d, run_date="2024-01-08").collect()
    assert [(r.id, r.amount) for r in daily] == [(7, Decimal("3.0000000000"))]


def version(i, updated, start, amount, region="eu-west-1", snapshot=None, source="acct",
            tags=None, end=None, service="Svc"):
    u = ts(updated)
    return (i, u, u, dt.date.fromisoformat(start),
            dt.date.fromisoformat(end or start) + dt.timedelta(days=1 if end is None else 0),
            service, None if amount is None else Decimal(amount), source, tags, region,
            None if snapshot is None else ts(snapshot))


def test_newest_version_and_region_collision(spark, landing):
    landing.versions += [
        version(1, "2024-01-05T02:00:00", "2024-01-03", "5", snapshot="2024-01-04T00:00:00"),
        version(2, "2024-01-05T02:00:00", "2024-01-03", "3", snapshot="2024-01-05T00:00:00"),
        version(3, "2024-01-05T02:00:00", "2024-01-03", "9", region=None),
        version(4, "2024-01-06T02:00:00", "2024-01-03", "8", region="region"),
        version(5, "2024-01-06T02:00:00", "2024-01-03", "1", service=None),
    ]
    d = landing.write()
    latest = amounts(clean_jobs.latest_spend_per_key(spark, d), "region", "amount")
    assert latest == [("eu-west-1", Decimal("3.0000000000")), ("region", Decimal("8.0000000000"))]
    collisions = clean_jobs.region_collisions(spark, d).collect()
    assert [(r.null_rows, r.literal_rows, r.latest_amount) for r in collisions] == \
        [(1, 1, Decimal("8.0000000000"))]
    ties = clean_jobs.tie_report(spark, d).collect()
    assert [(r.tied, r.distinct_amounts, r.chosen_amount) for r in ties] == \
        [(2, 2, Decimal("3.0000000000"))]


def test_upsert_takes_null_amount_and_keeps_insert_values(spark):
    key = (dt.date(2024, 1, 3), "Svc", "acct", "eu-west-1")
    old = spark.createDataFrame([
        (11, ts("2024-01-04T02:00:00"), ts("2024-01-04T02:00:00"), key[0], dt.date(2024, 1, 4),
         key[1], Decimal("5"), key[2], "old-tag", key[3]),
        (12, ts("2024-01-04T02:00:00"), ts("2024-01-04T02:00:00"), dt.date(2024, 1, 2),
         dt.date(2024, 1, 3), "Svc", Decimal("2"), "acct", None, "eu-west-1"),
    ], S.ddl(S.CLEAN_DDL))
    updates = spark.createDataFrame([
        (key[0], dt.date(2024, 1, 9), key[1], None, key[2], "new-tag", key[3]),
    ], S.ddl(S.SPEND_DDL))
    out = {r.id: r for r in merge.upsert(old, updates, "2024-01-10T02:00:00Z").collect()}
    assert out[11].amount is None and out[11].tags == "old-tag"
    assert out[11].end_date == dt.date(2024, 1, 4)
    assert out[11].updated_at == naive("2024-01-10T02:00:00")
    assert out[11].created_at == naive("2024-01-04T02:00:00")
    assert out[12].amount == Decimal("2") and out[12].updated_at == naive("2024-01-04T02:00:00")
    again = merge.upsert(merge.upsert(old, updates, "2024-01-10T02:00:00Z"), updates,
                         "2024-01-10T02:00:00Z")
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, out.values()))


def test_top_five_ties_nulls_and_history(spark, landing):
    def row(i, day, service, amount):
        u = ts("2024-03-20T02:00:00")
        return (i, u, u, dt.date.fromisoformat(day), dt.date.fromisoformat(day), service,
                None if amount is None else Decimal(amount), "src", None, "r")
    landing.current += [
        row(1, "2024-03-05", "N", None), row(2, "2024-03-05", "A", "10"),
        row(3, "2024-03-05", "B", "9"), row(4, "2024-03-05", "C", "8"),
        row(5, "2024-03-05", "E", "7"), row(6, "2024-03-05", "D", "7"),
        row(7, "2024-02-01", "A", "100"), row(8, "2024-02-01", "Z", "1000"),
    ]
    d = landing.write()
    top = dashboard.top_services_in_range(spark, d).orderBy("rank").collect()
    assert [(r.resource_group, r.rank) for r in top] == \
        [("N", 1), ("A", 2), ("B", 3), ("C", 4), ("D", 5)]
    trend = dashboard.top_service_trend(spark, d).collect()
    assert ("A", dt.date(2024, 2, 1), 100.0) in [(r.region, r.time, r.value) for r in trend]
    assert "Z" not in {r.region for r in trend}
    assert trend[0].time == dt.date(2024, 3, 5)


def test_width_violations_and_key_check(spark, landing):
    landing.versions += [
        version(1, "2024-01-05T02:00:00", "2024-01-03", "1", region="northamerica-northeast1",
                source="aws_00_legacy"),
        version(2, "2024-01-05T02:00:00", "2024-01-03", "1"),
    ]
    u = ts("2024-01-05T02:00:00")
    dup = (dt.date(2024, 1, 3), dt.date(2024, 1, 4), "Svc", Decimal("1"), "acct", None, "r")
    landing.current += [(1, u, u, *dup[:2], dup[2], dup[3], dup[4], dup[5], dup[6]),
                        (2, u, u, *dup[:2], dup[2], dup[3], dup[4], dup[5], dup[6])]
    d = landing.write()
    v = amounts(clean_jobs.width_quarantine(spark, d), "id", "column_name", "length")
    assert v == [(1, "region", 23), (1, "source_system", 13)]
    k = amounts(clean_jobs.key_check(spark, d), "id", "problem", "occurrences")
    assert k == [(1, "duplicate_key", 2), (2, "duplicate_key", 2)]


def test_lines_from_stored_arrays(spark):
    # Made-up export payloads: one stored as an array of two lines, one as a single object.
    two = "[" + gcp_line("2024-01-05T10:00:00Z", "2024-01-05T11:00:00Z", cost=1) + ", " + \
        gcp_line("2024-01-05T11:00:00Z", "2024-01-05T12:00:00Z", sku="s-2", cost=2) + "]"
    one = gcp_line("2024-01-06T10:00:00Z", "2024-01-06T11:00:00Z", cost=4)
    raw = spark.createDataFrame([("f1", ts("2024-01-07T00:00:00"), two),
                                 ("f2", ts("2024-01-07T00:00:00"), one)],
                                "file_path string, landed_at timestamp, raw_data string")
    lines = gcp_jobs.gcp.lines_from_arrays(raw)
    usage = gcp_jobs.gcp.usage_lines(lines)
    assert amounts(usage, "file_path", "line_no", "cost") == [
        ("f1", 1, Decimal("1.0000000000")), ("f1", 2, Decimal("2.0000000000")),
        ("f2", 1, Decimal("4.0000000000"))]
