"""A forest of random-projection spill trees that routes vectors with high cosine similarity to a common leaf.

Each node splits its vectors by a random hyperplane through the centre of the data, and those close to the plane spill
into both children. A node's plane is chosen by hashing its path, so trees of any depth need no storage.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np

PLANES = 512
MIN_TREES = 8
# Width of the spill band, as a fraction of the distance between two unit vectors at the similarity threshold.
SPILL = 0.8
# Minimum distance from the centre to any unit vector, because a vector at the centre would spill at every split.
CLEARANCE = 0.4


@dataclass(frozen=True)
class RandomProjectionForest:
    n_trees: int
    depth: int
    margin: float
    centres: dict[int, np.ndarray]
    seed: int = 0

    @classmethod
    def sized_for(
        cls,
        n_vectors: int,
        centres: dict[int, np.ndarray],
        threshold: float,
        leaf_size: int,
        recall: float,
    ) -> RandomProjectionForest:
        """Create a forest with about ``leaf_size`` vectors per leaf and enough trees to reach ``recall`` for pairs with
        cosine similarity equal to ``threshold``. Recall is higher for closer pairs. ``centres`` is keyed by dimension.
        """
        normal = NormalDist()
        distance = math.sqrt(2 - 2 * threshold)
        stddev = math.sqrt(
            max(
                1 - max((centre @ centre for centre in centres.values()), default=0),
                0.25,
            )
        )
        spill_rate = 2 * normal.cdf(SPILL * distance / 2 / stddev) - 1
        depth = math.ceil(
            math.log(max(n_vectors / leaf_size, 1)) / math.log(2 / (1 + spill_rate))
        )
        # A split separates a pair if their projections fall outside the spill band on opposite sides.
        expected_excess = (
            2 * distance * (normal.pdf(SPILL) - SPILL * normal.cdf(-SPILL))
        )
        tree_miss_rate = 1 - (1 - normal.pdf(0) * expected_excess / stddev) ** depth
        n_trees = (
            max(MIN_TREES, math.ceil(math.log(1 - recall) / math.log(tree_miss_rate)))
            if tree_miss_rate
            else 1
        )
        clipped = {
            key: centre / max(np.linalg.norm(centre) / (1 - CLEARANCE), 1)
            for key, centre in centres.items()
        }
        return cls(n_trees, depth, SPILL * distance / 2, clipped)

    def planes(self, dimension: int) -> np.ndarray:
        return np.random.default_rng([self.seed, dimension]).standard_normal(
            (dimension, PLANES)
        )

    def leaves(
        self,
        unit_vectors: np.ndarray,
        planes: np.ndarray,
        trees: Sequence[int] | None = None,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Route vectors through ``trees`` (all by default) and return parallel arrays of row indices and leaf ids.

        A leaf id encodes its tree and path.
        """
        projections = (
            unit_vectors - self.centres.get(unit_vectors.shape[1], 0)
        ) @ planes
        roots = self.n_trees + np.array(trees or range(self.n_trees))
        rows = np.arange(len(unit_vectors)).repeat(len(roots))
        nodes = np.tile(roots, len(unit_vectors))
        for _ in range(self.depth):
            hashes = nodes * 0x2545F4914F6CDD1D
            projection = projections[
                rows, ((hashes ^ hashes >> 29) * 0x2545F4914F6CDD1D >> 32) % PLANES
            ]
            left = projection <= self.margin
            right = projection > -self.margin
            rows = np.append(rows[left], rows[right])
            nodes = np.append(2 * nodes[left], 2 * nodes[right] + 1)
        return rows, nodes
