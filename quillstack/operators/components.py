"""Connected components of a graph given as links."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quillstack.session import stored_copy


def _ranked(node: str, salt: int) -> Column:
    """Nodes in an order that looks random and differs from step to step."""
    return F.struct(F.xxhash64(node, F.lit(salt)).alias("rank"), F.col(node).alias("node"))


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` of every node in ``links`` (``a``, ``b``); a component has the name of one of its nodes.

    Each step merges every node into the lowest of its neighbours and itself,
    in a random order, and goes on with the links between what is left. That
    leaves about a third of the nodes of a chain, so the number of steps grows
    with the logarithm of the longest chain. Links to a very common node are
    reduced before they are shuffled.
    """
    nodes = stored_copy(links.select(F.explode(F.array("a", "b")).alias("node")).distinct(), "nodes")
    left, steps = stored_copy(links.where("a <> b").distinct(), "links"), []
    while not left.isEmpty():
        salt = len(steps)
        both = left.unionByName(left.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min(_ranked("b", salt)).alias("low"))
        into = stored_copy(lowest.select("a", F.least("low", _ranked("a", salt))["node"].alias("to")), "merged-nodes")
        steps.append(into)
        moved = left.join(into.toDF("a", "a_to"), "a").join(into.toDF("b", "b_to"), "b").where("a_to <> b_to")
        left = stored_copy(moved.select(F.least("a_to", "b_to").alias("a"), F.greatest("a_to", "b_to").alias("b")).distinct(),
                           "links")
    found = nodes.select("node", F.col("node").alias("component"))
    for into in steps:
        found = found.join(into.toDF("component", "to"), "component", "left").select(
            "node", F.coalesce("to", "component").alias("component"))
    return found
