"""Connected components, both in memory within a task and distributed over an edge table of any size."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.operators.joins import fits_broadcast
from candlemill.workspace import materialise


def compute_star_edges(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return an edge from each non-root node to the smallest node in its component, preserving connectivity."""
    nodes, endpoints = np.unique(np.concatenate((left, right)), return_inverse=True)
    src, dst = endpoints.reshape(2, -1)
    parents = np.arange(len(nodes))
    while len(src):
        np.minimum.at(parents, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents = grandparents
        is_unmerged = parents[src] != parents[dst]
        src = parents[src[is_unmerged]]
        dst = parents[dst[is_unmerged]]
    is_non_root = parents != np.arange(len(nodes))
    return nodes[is_non_root], nodes[parents[is_non_root]]


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its connected component.

    Each edge points from ``node`` to a ``smaller`` node. In each iteration, every node takes its smallest neighbour as
    its parent and shortcuts to its grandparent, and all other edges are rewired to their endpoints' parents (Liu and
    Tarjan 2019). Path lengths halve, so few iterations are needed. The edge count never grows, and every iteration is
    materialised.
    """
    edges = materialise(edges.select("node", "smaller").distinct())
    while True:
        parents = materialise(
            edges.groupBy("node").agg(F.min("smaller").alias("parent"))
        )
        parents = F.broadcast(parents) if fits_broadcast(parents) else parents
        joined = edges.join(parents, "node").join(
            parents.toDF("smaller", "beyond"), "smaller", "left"
        )
        is_parent_edge = F.col("smaller") == F.col("parent")
        src = F.when(is_parent_edge, F.col("node")).otherwise(F.col("parent"))
        dst = F.coalesce("beyond", "smaller")
        if joined.filter(~is_parent_edge | F.col("beyond").isNotNull()).isEmpty():
            return edges.toDF("node", "root")
        rewired = joined.select(
            F.greatest(src, dst).alias("node"), F.least(src, dst).alias("smaller")
        )
        edges = materialise(
            rewired.filter(F.col("node") != F.col("smaller")).distinct()
        )
