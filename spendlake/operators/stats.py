"""Exact distribution statistics computed with aggregates and small windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_percentiles(df: DataFrame, group: str, value: str,
                      percents: dict[str, int]) -> DataFrame:
    """Exact discrete percentiles of ``value`` per ``group``.

    ``pN`` is the smallest value L with at least N% of the group's values
    <= L.  Values are first counted per (group, value) with partial
    aggregation, so the window that accumulates counts holds one row per
    distinct value of a group, not one per input row; a hot group costs as
    many rows as it has distinct values.  The comparison ``cum * 100 >= N *
    n`` is done in integers, so there is no floating-point rounding.
    """
    counts = df.groupBy(group, value).agg(F.count(F.lit(1)).alias("_c"))
    w_all = Window.partitionBy(group)
    w_cum = w_all.orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = counts.select(
        group, value,
        F.sum("_c").over(w_cum).alias("_cum"),
        F.sum("_c").over(w_all).alias("_n"),
    )
    aggs = [F.max("_n").alias("lines"), F.max(value).cast("bigint").alias(f"max_{value}")]
    for name, pct in percents.items():
        reached = (F.col("_cum") * 100) >= (F.lit(pct) * F.col("_n"))
        aggs.append(F.min(F.when(reached, F.col(value))).cast("bigint").alias(name))
    out = cum.groupBy(group).agg(*aggs)
    return out.select(group, "lines", *percents.keys(), f"max_{value}")
