"""Connected components of a large undirected graph, by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesight.session import cut_lineage


def _least(edges: DataFrame) -> DataFrame:
    """The smallest node next to, or equal to, each ``u``."""
    return edges.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("low"))


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` (its smallest node) for every node of ``edges`` (``a``, ``b``, both bigint).

    Each step hooks every node's larger neighbours, then its smaller ones, to the
    smallest node it sees; the edge count never grows and the steps needed grow
    with the logarithm of the node count. Self-loops and null ends are ignored.
    """
    now = edges.filter("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    now, before = cut_lineage(now), None
    while True:
        state = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            return now.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
                now.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
        before = state
        both = now.unionByName(now.select(F.col("v").alias("u"), F.col("u").alias("v")))
        now = both.join(_least(both), "u").filter("v > u").select(F.col("v").alias("u"), F.col("low").alias("v"))
        now = cut_lineage(now.distinct())
        low = now.join(_least(now), "u")
        now = (low.filter("v <> low").select(F.col("v").alias("u"), F.col("low").alias("v"))
               .unionByName(low.select("u", F.col("low").alias("v"))).distinct())
        now = cut_lineage(now)
