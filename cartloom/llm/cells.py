"""Locality-sensitive hashing (LSH) that assigns similar unit vectors to the same cell (Andoni et al., NIPS 2015).

A vector hashes to the Gaussian direction with the largest projection; concatenating hashes over several levels
gives more cells. The projections of two vectors are bivariate normal with correlation equal to their cosine,
regardless of length. Sampling such pairs estimates the collision rate, and hence the tables needed for a target recall.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np

_MAX_DIRECTIONS = 256
_TRIALS = 40_000
_TRIAL_BATCH_SIZE = 2_000


class LshLayout(NamedTuple):
    """LSH parameters: the number of independent hash ``tables``, ``levels`` per table and ``directions`` per level."""

    tables: int
    levels: int
    directions: int

    @classmethod
    def calibrated(cls, min_cells: int, cosine: float, recall: float) -> LshLayout:
        """Size tables of at least ``min_cells`` so a pair at ``cosine`` shares a cell with probability ``recall``."""
        if min_cells <= 1:
            return cls(1, 0, 1)
        levels = math.ceil(math.log(min_cells, _MAX_DIRECTIONS))
        directions = math.ceil(min_cells ** (1 / levels))
        miss_prob = 1 - estimate_collision_probability(cosine, directions) ** levels
        return cls(
            math.ceil(math.log(1 - recall, miss_prob)) if miss_prob else 1,
            levels,
            directions,
        )

    @property
    def cell_type(self) -> np.dtype:
        """The smallest dtype that can hold a table's cell ids."""
        return np.min_scalar_type(self.directions**self.levels - 1).newbyteorder("<")

    def place(self, vectors: np.ndarray, rng: np.random.Generator) -> np.ndarray:
        """Hash each vector to a cell id in each table. The same ``rng`` state produces the same tables."""
        cell_ids = np.zeros((len(vectors), self.tables), np.int64)
        for table in range(self.tables):
            for _ in range(self.levels):
                projections = vectors @ rng.standard_normal(
                    (vectors.shape[1], self.directions)
                )
                cell_ids[:, table] = cell_ids[
                    :, table
                ] * self.directions + projections.argmax(1)
        return cell_ids.astype(self.cell_type)


def estimate_collision_probability(cosine: float, num_directions: int) -> float:
    """Estimate the probability that two vectors at ``cosine`` hash to one direction, minus three standard errors."""
    rng, collisions = np.random.default_rng(0), 0
    for _ in range(_TRIALS // _TRIAL_BATCH_SIZE):
        left, noise = rng.standard_normal((2, _TRIAL_BATCH_SIZE, num_directions))
        right = cosine * left + math.sqrt(1 - cosine**2) * noise
        collisions += int((left.argmax(1) == right.argmax(1)).sum())
    collision_rate = collisions / _TRIALS
    return collision_rate - 3 * math.sqrt(
        collision_rate * (1 - collision_rate) / _TRIALS
    )
