"""Surrogate ids, replay idempotence and the landed-file readers."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from spendlake.functions import schemas as S
from spendlake.plans import aws_jobs, clean_jobs, combined, gcp_jobs
from spendlake.sources import landed


def test_surrogate_ids_are_unique_and_stable(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    ids = clean_jobs.surrogate_ids(spark, d)
    assert ids.select("surrogate_id").distinct().count() == ids.count()
    shuffled = landed.spend_current(spark, d).repartition(7, "region").select(
        *S.CLEAN_KEY, clean_jobs.spend.surrogate_id(*S.CLEAN_KEY).alias("again"))
    joined = ids.join(shuffled, S.CLEAN_KEY)
    assert joined.where(F.col("surrogate_id") != F.col("again")).count() == 0
    assert joined.count() == ids.count()


def test_null_positions_change_the_id(spark):
    df = spark.createDataFrame([("x", None), (None, "x")], "a string, b string")
    a, b = [r[0] for r in df.select(clean_jobs.spend.surrogate_id("a", "b")).collect()]
    assert a != b


def test_replay_changes_nothing(spark, data_root):
    d = os.path.join(data_root, "odd")
    assert combined.replay_idempotence(spark, d).count() == 0


def test_landed_files_read_like_the_landed_tables(spark, data_root, scratch):
    d = os.path.join(data_root, "sf0.001")
    responses = landed.aws_responses(spark, d).dropDuplicates(["response_id"]) \
        .where("body is not null").collect()
    for r in responses:
        folder = os.path.join(scratch, "aws", r.run_date.strftime("%Y/%m/%d"))
        os.makedirs(folder, exist_ok=True)
        with open(os.path.join(folder, f"resp_{r.response_id}.json"), "w") as f:
            f.write(r.body)
    files = landed.read_aws_response_files(spark, os.path.join(scratch, "aws"), "acct")
    from_files = sorted(r.body for r in files.collect())
    assert from_files == sorted(r.body for r in responses)
    assert {r.run_date for r in files.collect()} == {r.run_date for r in responses}
    flat = aws_jobs.as_spend(aws_jobs.winners(
        aws_jobs.aws.aws_group_rows(files))).count()
    assert flat > 0

    lines = landed.gcp_export_lines(spark, d).dropDuplicates(["file_path", "line_no"]).collect()
    by_file: dict[str, dict[int, str]] = {}
    for r in lines:
        by_file.setdefault(os.path.basename(r.file_path), {})[r.line_no] = r.line
    for name, numbered in by_file.items():
        text = "\n".join(numbered.get(i, "") for i in range(1, max(numbered) + 1))
        folder = os.path.join(scratch, "gcp", "billing-export", "folder1")
        os.makedirs(folder, exist_ok=True)
        with open(os.path.join(folder, name), "w") as f:
            f.write(text + "\n")
    read = landed.read_gcp_export_files(spark, os.path.join(scratch, "gcp", "billing-export",
                                                            "folder1"))
    usage_files = gcp_jobs.gcp.usage_lines(read)
    usage_table = gcp_jobs.usage_lines(spark, d)
    key = lambda r: (os.path.basename(r.file_path), r.line_no, str(r.cost), r.service)
    assert sorted(map(key, usage_files.collect())) == sorted(map(key, usage_table.collect()))
