"""Connected components of a graph given as pairs of nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alertflow.operators.groups import with_group_value
from alertflow.session import materialize


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node next to it."""
    both = edges.unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
    both = both.select(F.col("high").alias("node"), F.col("low").alias("other"))
    both = with_group_value(both, "node", "other", "least", F.min("other"), F.min)
    larger = both.where(F.col("other") > F.col("node"))
    return larger.select(F.col("other").alias("high"), F.least("node", "least").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    edges = with_group_value(edges, "high", "low", "least", F.min("low"), F.min)
    moved = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(F.col("low"))
    return edges.select(moved.alias("high"), F.col("least").alias("low")).distinct()


def connected_components(pairs: DataFrame) -> DataFrame:
    """(node, component) for every node of ``pairs``, whose two columns each name a node.

    ``component`` is the smallest node reachable.  Pairs of a node with itself
    keep it in the result; pairs with a null are ignored.  Alternating star
    steps shorten every path, so the rounds grow with the logarithm of the
    longest chain.  It stops when a round changes nothing.  No step gathers a node's
    neighbours, in one task or in one row.
    """
    a, b = (F.col(c) for c in pairs.columns[:2])
    links = pairs.where(a.isNotNull() & b.isNotNull()).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
    links = materialize(links.distinct())
    edges, before = links.where(F.col("high") != F.col("low")), None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low"))).first()
        if state == before or not state[0]:
            break
        before, edges = state, materialize(_small_star(_large_star(edges)))
    nodes = links.select(F.explode(F.array("high", "low")).alias("node")).distinct()
    root = edges.select(F.col("high").alias("node"), F.col("low").alias("root"))
    return nodes.join(root, "node", "left").select("node", F.coalesce("root", "node").alias("component"))
