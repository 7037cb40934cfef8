"""Approximate aggregates: distinct counts, quantiles and heavy hitters.

All three are single-pass, mergeable summaries computed per partition and
combined in a partial/final aggregation, so their shuffle is bounded by the
sketch size rather than by the data or the number of distinct values.
"""

from __future__ import annotations


from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# log2 of the number of HLL buckets: relative standard error about 0.8%, and
# small cardinalities are counted exactly (the sketch keeps a list of
# coupons until it grows).
HLL_LG_K = 14
# Rank accuracy of percentile_approx: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def distinct_estimate(c: F.Column | str) -> F.Column:
    """HyperLogLog estimate of distinct non-null values of ``c`` (hashed as text)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.hll_sketch_estimate(F.hll_sketch_agg(c.cast("string"), HLL_LG_K))


def approx_percentiles(df: DataFrame, group: str, value: str,
                       percents: dict[str, int]) -> DataFrame:
    """Per-group approximate percentiles (each an actual value of the group)."""
    pcts = [p / 100 for p in percents.values()]
    out = df.groupBy(group).agg(
        F.count(F.lit(1)).alias("lines"),
        F.percentile_approx(value, pcts, QUANTILE_ACCURACY).alias("_q"),
        F.max(value).cast("bigint").alias(f"max_{value}"),
    )
    return out.select(
        group, "lines",
        *[F.col("_q")[i].cast("bigint").alias(name) for i, name in enumerate(percents)],
        f"max_{value}",
    )


def heavy_hitters(df: DataFrame, item: str, min_share: float, slack: float = 0.001) -> DataFrame:
    """Items holding at least ``min_share`` of rows, with approximate counts.

    ``approx_top_k`` tracks enough items to count each within ``slack`` of all
    rows.  Items whose estimate reaches ``min_share - slack`` are reported, so
    every item with at least ``min_share`` is found, and none below
    ``min_share - 2 * slack``.  Null is an item like any other.
    """
    tracked = int(4 / slack)
    most = int(1 / (min_share - 2 * slack)) + 1
    # As JSON text, null differs from every string.
    found = df.select(F.to_json(F.array(F.col(item).cast("string"))).alias("item"))
    found = found.agg(F.expr(f"approx_top_k(item, {most}, {tracked})").alias("top"),
                      F.count(F.lit(1)).alias("n"))
    return found.select("n", F.inline("top")).where(
        F.col("count") >= F.lit(min_share - slack) * F.col("n")
    ).select(
        F.from_json("item", "array<string>")[0].alias(item),
        F.col("count").alias("lines_est"),
        (F.col("count") / F.col("n")).alias("share"),
    )
