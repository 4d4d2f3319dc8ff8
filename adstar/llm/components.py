"""Connected components of a graph given as links between integers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adstar.llm.staging import stage

MAX_ROUNDS = 100


def _relink(links: DataFrame, upward: bool) -> DataFrame:
    """Link neighbours of a node to its smallest neighbour (or itself).

    ``upward`` does so for the larger neighbours of every node, otherwise for
    the smaller ones.  Minima are aggregated first and joined back, so no node's
    neighbours are gathered.
    """
    if upward:
        both = links.union(links.select("b", "a")).toDF("node", "near")
    else:
        both = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("near"))
    smallest = both.groupBy("node").agg(F.min("near").alias("least"))
    smallest = smallest.select("node", F.least("node", "least").alias("least"))
    joined = both.join(smallest, "node")
    if upward:
        out = joined.where("near > node").select(F.col("near").alias("a"), F.col("least").alias("b"))
    else:
        out = (joined.select(F.col("near").alias("a"), F.col("least").alias("b"))
               .union(smallest.select("node", "least")))
    return out.where("a != b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for every node
    that a link of ``links`` (columns a, b) joins to another.

    Alternates the large-star and small-star steps of Kiveris et al. (2014)
    until the links no longer change; every round is stored.  Null ends and
    loops are ignored.
    """
    current = stage(links.toDF("a", "b").where("a != b").distinct(), "links")
    before = None
    for _ in range(MAX_ROUNDS):
        state = current.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before or state[0] == 0:
            centres = current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            return current.toDF("node", "component").union(centres)
        before = state
        current = stage(_relink(_relink(current, True), False), "links")
    raise RuntimeError(f"components still change after {MAX_ROUNDS} rounds")
