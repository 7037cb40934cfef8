"""Compaction, replay of widened columns, and loads from files and stored payloads."""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from spendlake.functions import schemas as S
from spendlake.functions.json_arrays import element_spans
from spendlake.operators import gcp
from spendlake.plans import aws_jobs, file_loads
from spendlake.plans import sql as refsql
from spendlake.sources import landed
from spendlake.sources.compaction import compact_clean
from spendlake.sources.zones import ZoneStore

NOW = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)


def clean_row(i: int, source: str, day: int) -> tuple:
    return (i, NOW, NOW, dt.date(2024, 3, day), None, f"service {i}", None, source, None, "region")


def test_compaction_keeps_every_row_in_fewer_files(spark, scratch):
    zones = ZoneStore(spark, scratch)
    for part in range(3):
        rows = [clean_row(10 * part + i, source, 1 + i) for i, source in enumerate(["", "A a", "a a"])]
        files = zones.clean_table.write(spark.createDataFrame(rows, S.CLEAN_DDL).withColumn(
            "month", F.trunc("start_date", "month")).coalesce(1))
        zones.clean_table.publish(files, "all")
    before = sorted(map(str, zones.clean().collect()))
    report = {r.source_system: r for r in compact_clean(zones).collect()}
    assert {s: (r.files_before, r.files_after, r.row_count, r.amount) for s, r in report.items()} == {
        s: (3, 1, 3, None) for s in ("", "A a", "a a")}
    assert sorted(map(str, zones.clean().collect())) == before
    again = compact_clean(zones).collect()
    assert {(r.files_before, r.files_after) for r in again} == {(1, 1)}


def test_lines_are_numbered_across_splits_of_a_file(spark, scratch):
    folder = os.path.join(scratch, "folder1")
    os.makedirs(folder)
    texts = {f"2024030{d}000000000000.json": [f"{d} line {i}" * (i % 5) for i in range(400)] for d in (1, 2)}
    for name, lines in texts.items():
        with open(os.path.join(folder, name), "w") as f:
            f.write("\n".join(lines))
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    try:
        read = landed.read_gcp_export_files(spark, scratch)
        rows = read.collect()
        assert read.select(F.col("file_path")).rdd.getNumPartitions() > 1
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    got = {(os.path.basename(r.file_path), r.line_no): r.line for r in rows}
    assert got == {(name, i): line for name, lines in texts.items() for i, line in enumerate(lines, 1)}
    assert {r.landed_at.date() for r in rows} == {dt.date(2024, 3, 1), dt.date(2024, 3, 2)}


def test_stored_arrays_lose_no_digit(spark, scratch):
    # Made-up export lines and payloads.
    line = ('{"service": {"description": "B\\u00fcro\'s, [1]"}, "project": {"id": "p"}, "cost": %s, '
            '"usage_start_time": "2024-03-01T0%d:00:00Z", "usage_end_time": "2024-03-01T0%d:30:00Z"}')
    array = "[" + ",".join([line % ("123456789012.0123456789", 1, 1), line % ("1.2E-07", 2, 2)]) + "]"
    response = json.dumps({"ResultsByTime": [{
        "TimePeriod": {"Start": "2024-03-01", "End": "2024-03-02"},
        "Groups": [{"Keys": ["Disk"], "Metrics": {"BlendedCost": {"Amount": "1.5", "Unit": "USD"}}}]}]})
    payloads = spark.createDataFrame(
        [(1, NOW, array, "gcloud"), (2, NOW, "[]", "gcloud"), (3, NOW, "[{", "gcloud"),
         (4, NOW, None, "gcloud"), (5, NOW, response, "acct"), (6, NOW, "{", "acct")],
        "id long, updated_at timestamp, raw_data string, source_system string")
    rows = file_loads.migrate_payloads(payloads, scratch).collect()
    # The day's two lines add up.
    assert {(r.source_system, r.resource_group, str(r.amount)) for r in rows} == {
        ("gcloud", "Büro's, [1]", "123456789012.0123457989"), ("acct", "Disk", "1.5000000000")}
    rejected = ZoneStore(spark, scratch).quarantine("gcp_payloads", "file_path string")
    assert {r.file_path for r in rejected.collect()} == {"3", "4"}


def test_stored_arrays_are_taken_apart_piece_by_piece(spark):
    # Made-up payloads: elements longer and shorter than a piece, spaces, brackets and commas in texts.
    elements = ['{"a": "ü,]\\" €", "a": 1.10}', "-12.50e3", '"x, [y]"', "null", '[[1 , 2], {"b": {}}]', "{}"] * 3
    text = " [ " + " , ".join(elements) + "\n] "
    data = text.encode()
    for window in (1, 7, 64, 1 << 20):
        assert [data[a:b].decode() for a, b in element_spans(memoryview(data), window)] == elements
        for damaged in ("", "[", "[1,", "[1,]", "[1 2]", "[1]]", '{"a": 1}, {"a": 2}', '["a', "[NaN]", "7", "[1] x"):
            assert element_spans(memoryview(damaged.encode()), window) is None, (damaged, window)
    payloads = spark.createDataFrame([(1, text), (2, "[]"), (3, "[{"), (4, None), (5, ' {"a": 1} ')], "id long, raw_data string")
    rows = gcp.lines_from_arrays(payloads).collect()
    assert [tuple(r) for r in rows] == [(1, i, e) for i, e in enumerate(elements, 1)] + [
        (3, None, "[{"), (4, None, None), (5, 1, '{"a": 1}')]


def widened(name: str) -> str:
    """Reference SQL of a rebuild with all columns 100 characters wide."""
    sql = refsql.load(name)
    for limit in ("10", "20", "40"):
        sql = sql.replace(f"<= {limit}", "<= 100")
    return sql


def test_identical_groups_get_different_conform_ids(spark):
    group = {"Keys": ["Disk", "r"], "Metrics": {"BlendedCost": {"Amount": "1", "Unit": "USD"}}}
    body = json.dumps({"ResultsByTime": [{"TimePeriod": {"Start": "2024-03-01", "End": "2024-03-02"},
                                          "Groups": [group, group]}]})
    responses = spark.createDataFrame([(1, "a", dt.date(2024, 3, 2), NOW, "k", body)], S.AWS_RESPONSES_DDL)
    checked = aws_jobs.aws.checked_groups(aws_jobs.aws.response_days(aws_jobs.aws.parse_responses(responses)))
    rows = aws_jobs.as_conform(aws_jobs.aws.group_rows(checked, "day_no", "group_no"), NOW)
    assert rows.select("id").distinct().count() == 2
