"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.tables import join_salted, stored


def _follow(pointers: DataFrame) -> DataFrame:
    """Let each node point to where its target points."""
    onward = pointers.select(F.col("root").alias("onward"), F.col("node").alias("root"))
    return join_salted(pointers, onward, "root", "left").select("node", F.coalesce("onward", "root").alias("root"))


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Component of every node that occurs in a link: (node, component), component being its smallest node.

    Each round lets every node point to the neighbour that comes first in a random order, follows the pointers
    and replaces the nodes in the links by what they point to, which leaves a fraction of the nodes. Links with a
    NULL end and links of a node to itself join nothing. No links give an empty table.
    """
    nodes = links.select(F.col(a).cast("bigint").alias("a"), F.col(b).cast("bigint").alias("b"))
    left = stored(nodes.where("a <> b").distinct(), "links")
    steps = []
    while not left.isEmpty():
        order = F.xxhash64(F.col("b"), F.lit(len(steps)))
        both = left.unionByName(left.select(F.col("b").alias("a"), F.col("a").alias("b")))
        first = both.groupBy("a").agg(F.min(F.struct(order.alias("o"), F.col("b").alias("n"))).alias("m"))
        own = F.xxhash64(F.col("a"), F.lit(len(steps)))
        pointers = first.select(F.col("a").alias("node"),
                                F.when(F.struct(own.alias("o"), F.col("a").alias("n")) < F.col("m"), F.col("a"))
                                .otherwise(F.col("m.n")).alias("root"))
        pointers = stored(_follow(_follow(stored(pointers, "pointers"))), "pointers")
        steps.append(pointers)
        at_a = pointers.select(F.col("node").alias("a"), F.col("root").alias("ra"))
        at_b = pointers.select(F.col("node").alias("b"), F.col("root").alias("rb"))
        moved = join_salted(join_salted(left, at_a, "a"), at_b, "b")
        left = stored(moved.where("ra <> rb").select(F.col("ra").alias("a"), F.col("rb").alias("b")).distinct(), "links")
    if not steps:
        return left.select(F.col("a").alias("node"), F.col("b").alias("component"))
    found = steps[0]
    for pointers in steps[1:]:
        onward = pointers.select(F.col("node").alias("root"), F.col("root").alias("onward"))
        found = join_salted(found, onward, "root", "left").select("node", F.coalesce("onward", "root").alias("root"))
    smallest = found.groupBy("root").agg(F.min("node").alias("component"))
    return join_salted(found, smallest, "root").select("node", "component")
