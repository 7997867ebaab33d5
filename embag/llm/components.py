"""Connected components of a graph that no single machine holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from embag.session import cut_lineage


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``edges(a, b)``; root is the component's smallest node.

    Each round points every neighbour of a node at the smallest node known there, first
    among larger neighbours and then among smaller ones, so chains shorten exponentially.
    A node's smallest neighbour is an aggregate joined back to the edges: a node with a
    third of all edges is combined before the shuffle and split in the join. Each round is
    checkpointed, so lost executors never repeat earlier rounds.

    Edges with a null end, loops and repeated edges are allowed and add nothing.
    """
    edges = cut_lineage(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while (now := _summary(edges)) != state:
        state = now
        edges = cut_lineage(_towards_smallest(_towards_smallest(edges, larger=True), larger=False))
    nodes = edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return nodes.unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())


def _summary(edges: DataFrame):
    return edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()


def _towards_smallest(edges: DataFrame, larger: bool) -> DataFrame:
    """Edges (a > b) after one star step around every node."""
    around = edges.select(F.col("a").alias("node"), F.col("b").alias("other"))
    if larger:
        around = around.unionByName(edges.select(F.col("b").alias("node"), F.col("a").alias("other")))
    smallest = around.groupBy("node").agg(F.min("other").alias("low")).withColumn("low", F.least("node", "low"))
    met = around.join(smallest, "node")
    moved = met.where("other > node" if larger else "other <> low").select(F.col("other").alias("a"), F.col("low").alias("b"))
    if not larger:
        moved = moved.unionByName(smallest.select(F.col("node").alias("a"), F.col("low").alias("b")))
    return moved.where("a <> b").distinct()
