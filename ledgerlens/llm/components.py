"""Connected components of a graph held in a table of edges."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm import tables


def linked_roots(linked: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Smallest id that each node of one block reaches over its symmetric matrix of links."""
    labels, nodes = ids.copy(), np.flatnonzero(linked.any(1))
    inner = linked[np.ix_(nodes, nodes)]
    while len(nodes):
        around = np.where(inner, labels[nodes][None, :], np.iinfo(np.int64).max).min(1)
        lower = np.minimum(labels[nodes], around)
        if np.array_equal(lower, labels[nodes]):
            break
        labels[nodes] = lower
    return labels


def _linked_to_smallest(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    return both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))


def _lower_linked(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    smallest = edges.groupBy("a").agg(F.min("b").alias("least"))
    lower = edges.join(smallest, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return lower.unionAll(smallest.select("a", F.col("least").alias("b"))).where("a != b")


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is connected with, for every node with an edge.

    ``edges`` has two integer columns; loops, repeats and either direction are
    fine. Each round moves edges towards the smallest node of their
    component until every node links straight to it; rounds grow with the
    logarithm of the longest path. Only counts reach the driver.
    """
    a, b = (F.col(name) for name in edges.columns)
    edges = edges.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct()
    before = None
    while True:
        edges = tables.stored(edges, "edges")
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == before:
            break
        before = state
        edges = _lower_linked(_linked_to_smallest(edges).distinct()).distinct()
    roots = edges.select("b").distinct()
    return edges.toDF("node", "component").unionAll(roots.select("b", F.col("b")))
