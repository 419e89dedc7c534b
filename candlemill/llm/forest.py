"""A forest of random-projection trees over one segment of an index (Dasgupta and Freund 2008).

Each node projects its points onto the line through two randomly chosen points and splits at the median. Search is
best-first: a single priority queue shared by all trees always expands the branch nearest to the query.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np


@dataclass(frozen=True)
class Forest:
    """Complete binary trees stored in a single heap layout.

    Root indices start at the number of trees, and node ``n`` has children ``2n`` and ``2n + 1``. ``directions`` and
    ``thresholds`` describe the internal nodes. The remaining nodes are the rows of ``leaves``, which hold point indices.
    """

    directions: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    @classmethod
    def grow(
        cls,
        points: np.ndarray,
        num_trees: int,
        leaf_size: int,
        rng: np.random.Generator,
    ) -> Forest:
        """Build a forest in which each tree assigns every point to a leaf of at most ``leaf_size`` points."""
        depth = max(0, math.ceil(math.log2(len(points) / leaf_size)))
        directions = np.zeros((num_trees << depth, points.shape[1]), np.float32)
        thresholds = np.zeros(num_trees << depth, np.float32)
        leaves = []
        for root in range(num_trees, 2 * num_trees):
            # Pad with a few duplicate points so that every node splits exactly in half.
            nodes = np.resize(
                rng.permutation(len(points)),
                (1, math.ceil(len(points) / 2**depth) << depth),
            )
            for level in range(depth):
                pivot_a, pivot_b = np.take_along_axis(
                    nodes, rng.integers(nodes.shape[1], size=(len(nodes), 2)), 1
                ).T
                # Add jitter so the direction is defined even when the two points coincide.
                normals = (
                    points[pivot_a]
                    - points[pivot_b]
                    + rng.normal(0, 1e-9, points[pivot_a].shape).astype(np.float32)
                )
                normals /= np.linalg.norm(normals, axis=1, keepdims=True)
                projections = (points[nodes] @ normals[:, :, None])[:, :, 0]
                half = nodes.shape[1] // 2
                order = np.argpartition(projections, half, axis=1)
                level_slice = slice(root << level, (root + 1) << level)
                directions[level_slice] = normals
                thresholds[level_slice] = np.take_along_axis(
                    projections, order[:, half, None], 1
                )[:, 0]
                nodes = np.take_along_axis(nodes, order, 1).reshape(-1, half)
            leaves.append(nodes)
        return cls(
            directions,
            thresholds,
            np.stack(leaves).astype(np.min_scalar_type(len(points))),
        )

    def nearest_leaves(self, query: np.ndarray) -> Iterator[int]:
        """Yield the leaves of all trees, ordered by the sum of squared margins the query crosses to reach them."""
        margins = (self.directions @ query - self.thresholds).tolist()
        leaf_offset = len(self.thresholds)
        queue = [(0.0, root) for root in range(len(self.leaves), 2 * len(self.leaves))]
        while queue:
            cost, node = heapq.heappop(queue)
            while node < leaf_offset:
                margin = margins[node]
                node = 2 * node + (margin >= 0)
                heapq.heappush(queue, (cost + margin * margin, node ^ 1))
            yield node - leaf_offset

    def points_of_leaves(self, query: np.ndarray, max_leaves: int | None) -> np.ndarray:
        """Return the point indices of the ``max_leaves`` nearest leaves (all if ``None``), one row per leaf."""
        return self.leaves.reshape(-1, self.leaves.shape[2])[
            list(islice(self.nearest_leaves(query), max_leaves))
        ]
