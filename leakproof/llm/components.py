"""Connected components of a graph that no single task could hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leakproof.session import materialize


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Tie each node's larger (or smaller) neighbours to the least node it knows."""
    both = edges.select(F.col("a").alias("node"), F.col("b").alias("other"))
    if larger:
        both = both.unionByName(edges.select(F.col("b").alias("node"), F.col("a").alias("other")))
    least = both.groupBy("node").agg(F.least("node", F.min("other")).alias("least"))
    known = both.join(least, "node")
    out = known.where("other > node" if larger else "other <> least").select(F.col("other").alias("a"), F.col("least").alias("b"))
    if not larger:
        out = out.unionByName(least.select(F.col("node").alias("a"), F.col("least").alias("b")))
    return out.where("a <> b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b): the component's least node.

    Each round ties nodes to smaller ones until every component is a star around its least node,
    which takes rounds in the order of the logarithm of its size. Minima are combined before
    they are shuffled, so a node with very many neighbours is one row a task.
    """
    ordered = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    current, state = materialize(ordered, "edges"), None
    while True:
        found = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if found == state or not found[0]:
            break
        state = found
        current = materialize(_star(_star(current, larger=True), larger=False), "edges")
    center = current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(center)
