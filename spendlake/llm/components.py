"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlake.sources.zones import ensure_checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of `links` (a, b); root is the smallest node reachable.

    Each round links the neighbours of a node to the smallest of them, first the
    larger neighbours and then the smaller ones, until only stars are left.  The
    number of rounds grows with the logarithm of a component's size.  Each round
    is kept in the shared checkpoint folder.  Null ends are ignored.
    """
    ensure_checkpoint_dir(links.sparkSession)
    links = (links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .distinct().checkpoint())
    before = None
    while (now := links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38)"))).first()) != before:
        before = now
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        links = _towards_least(both, F.col("b") > F.col("a"))
        links = _towards_least(links, F.lit(True), own=True).checkpoint()
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        links.select("b", "b").toDF("node", "root").distinct())


def _towards_least(links: DataFrame, which, own: bool = False) -> DataFrame:
    """Links from neighbours (and, if `own`, the node) to the node's least neighbour."""
    least = links.groupBy("a").agg(F.min("b").alias("m")).select(
        F.col("a").alias("n"), F.least("a", "m").alias("m"))
    moved = links.where(which).join(least, F.col("a") == F.col("n")).select(F.col("b").alias("a"), "m")
    if own:
        moved = moved.unionByName(least.select(F.col("n").alias("a"), "m"))
    return moved.where("a <> m").toDF("a", "b").distinct()
