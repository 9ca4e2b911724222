"""A forest of random-projection spill trees (Liu et al., 2004; Dasgupta and Sinha, 2013).

Each node splits its vectors with its own random hyperplane and assigns those close to the plane to
both children. The planes pass through the origin, because a median split would cut through dense
clusters and separate the vectors that should be matched. The probability of separating a pair
therefore depends only on its angle, so recall is known regardless of the data distribution.

A node's id is a hash of its path and also selects its hyperplane, so the trees are never stored.
"""

import math
from statistics import NormalDist

import numpy as np

from orderline.llm.batches import splitmix64
from orderline.llm.vectors import rowwise_dot

_PLANES = 2048
# Width of the spill region, as a fraction of the distance between two vectors at the threshold.
_OVERLAP = 0.5


class ProjectionForest:
    """Spill trees tuned to miss pairs with cosine similarity `threshold` at `miss_rate`."""

    def __init__(self, dimensions: int, threshold: float, miss_rate: float, seed: int):
        if not 0 < threshold < 1:
            raise ValueError("The cosine threshold must lie between 0 and 1")
        self.dimensions = dimensions
        self._miss_rate = miss_rate
        self._normals = np.random.default_rng(seed).standard_normal(
            (_PLANES, dimensions), "f"
        )
        distance = math.sqrt(2 - 2 * threshold)
        normal = NormalDist()
        self._margin = _OVERLAP * distance / 2
        expected_excess = (
            2 * distance * (normal.pdf(_OVERLAP) - _OVERLAP * normal.cdf(-_OVERLAP))
        )
        self._parting_chance = (
            expected_excess * normal.pdf(0) / math.sqrt((1 + threshold) / 2)
        )

    def trees_for(self, depth: int) -> int:
        """Return the number of trees of the given depth needed to meet the target miss rate."""
        tree_miss_rate = 1 - (1 - self._parting_chance) ** depth
        return math.ceil(math.log(self._miss_rate, tree_miss_rate)) if depth else 1

    def leaves(
        self, vectors: np.ndarray, groups: np.ndarray, tree: int, depth: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Route unit vectors through their group's tree and return row indices and leaf ids."""
        rows = np.arange(len(vectors))
        nodes = splitmix64(splitmix64(groups) + np.uint64(tree))
        for _ in range(depth):
            projections = rowwise_dot(
                vectors[rows], self._normals[nodes % np.uint64(_PLANES)]
            )
            below = projections <= self._margin
            above = projections >= -self._margin
            rows = np.concatenate([rows[below], rows[above]])
            nodes = splitmix64(np.concatenate([nodes[below], ~nodes[above]]))
        return rows, nodes.view(np.int64)
