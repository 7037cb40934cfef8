"""Results do not depend on how Spark partitions the work."""

from __future__ import annotations

import os

import pytest

from spendlake.plans import aws_jobs, clean_jobs, gcp_jobs

JOBS = [aws_jobs.full_rebuild, gcp_jobs.full_rebuild_lossless,
        gcp_jobs.full_rebuild_reference, clean_jobs.latest_spend_per_key]


def rows(df):
    return sorted(tuple(str(v) for v in r) for r in df.collect())


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_same_rows_for_any_partitioning(spark, data_root, job):
    d = os.path.join(data_root, "odd")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = rows(job(spark, d))
        spark.conf.set("spark.sql.shuffle.partitions", "29")
        many = rows(job(spark, d))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert few == many


def test_lossless_grain_conserves_cost(spark, data_root):
    from pyspark.sql import functions as F

    from spendlake.operators import gcp

    d = os.path.join(data_root, "sf0.01")
    lines = gcp_jobs.latest_lines_lossless(spark, d)
    rollup = gcp_jobs.daily_rollup_lossless(spark, d)
    total_lines = lines.agg(F.sum("cost")).first()[0]
    total_rollup = rollup.agg(F.sum("amount")).first()[0]
    assert total_lines == total_rollup
    assert gcp.SOURCE_SYSTEM == "gcloud"
