"""Query-aware LSH collision counting on sorted random projections (Huang et al., VLDB 2015).

The difference between two unit vectors' Gaussian projections is normal, with standard deviation equal to their
distance. They *collide* if one falls within a window centered on the other. Over independent directions the collision
count is binomial, so the count that a similar pair reaches with a target probability can be computed exactly.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np

from cartloom.llm import arrays

# Window half-width as a multiple of the threshold distance. Values near this best separate similar and unrelated pairs.
_WINDOW_WIDTH_FACTOR = 1.5
_QUERY_BATCH_SIZE = 256
# At this scale, one byte covers four standard deviations on either side of zero.
_QUANTIZATION_SCALE = 32


def half_width(threshold: float) -> float:
    """Return the collision window's half-width for pairs with a cosine similarity of at least ``threshold``."""
    return _WINDOW_WIDTH_FACTOR * math.sqrt(2 - 2 * threshold) + 1e-9


def sketch(
    vectors: np.ndarray, num_projections: int, rng: np.random.Generator
) -> np.ndarray:
    """Return random projections of the L2-normalized vectors, quantized to one byte each by rounding down."""
    projections = vectors @ rng.standard_normal((vectors.shape[1], num_projections))
    projections /= np.linalg.norm(vectors, axis=1, keepdims=True)
    return np.clip(np.floor(projections * _QUANTIZATION_SCALE) + 128, 0, 255).astype(
        np.uint8
    )


def quantized_half_width(threshold: float) -> int:
    """Return ``half_width`` in quantization steps, rounded up so that quantization loses no collisions."""
    return math.ceil(half_width(threshold) * _QUANTIZATION_SCALE)


def required_collisions(num_projections: int, recall: float) -> int:
    """Return the largest count that pairs at or above the threshold reach with probability at least ``recall``."""
    prob = math.erf(_WINDOW_WIDTH_FACTOR / math.sqrt(2))
    tail_prob = 0.0
    for count in range(num_projections, 0, -1):
        tail_prob += (
            math.comb(num_projections, count)
            * prob**count
            * (1 - prob) ** (num_projections - count)
        )
        if tail_prob >= recall:
            return count
    return 0


def count_collisions(
    queries: np.ndarray, points: np.ndarray | None, radius: float
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield each query batch's slice and query-by-point collision counts. Both inputs have one column per projection.

    If ``points`` is None, each query is compared with the preceding queries. Each window is a bitmap with one bit
    per point, and bitmaps are summed without unpacking them. Projections should have low cardinality.
    """
    is_self_join = points is None
    points = queries if is_self_join else points
    windows = [
        _build_window_bitmaps(centers, projection, radius)
        for centers, projection in zip(queries.T, points.T)
    ]
    for start in range(0, len(queries), _QUERY_BATCH_SIZE):
        batch = slice(start, min(start + _QUERY_BATCH_SIZE, len(queries)))
        width = batch.stop if is_self_join else len(points)
        counts = np.zeros((batch.stop - start, width), np.uint8)
        batch_bitmaps = [
            bitmaps[:, : math.ceil(width / 64)].take(rows[batch], axis=0)
            for bitmaps, rows in windows
        ]
        for bit_plane in reversed(_sum_bitmaps(batch_bitmaps)):
            counts += counts
            counts += np.unpackbits(
                bit_plane.view(np.uint8), axis=1, count=width, bitorder="little"
            )
        yield batch, counts


def _build_window_bitmaps(
    centers: np.ndarray, projection: np.ndarray, radius: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return a bitmap of the points within ``radius`` of each distinct center, and each center's bitmap index."""
    order = np.argsort(projection, kind="stable")
    is_run_start = arrays.run_starts(projection[order])
    values = projection[order[is_run_start]]
    # Row k holds the points with the k smallest values, so a window is the difference of two rows.
    prefix_bitmaps = np.zeros((len(values) + 1, math.ceil(len(projection) / 64)), "<i8")
    np.add.at(
        prefix_bitmaps.ravel(),
        np.cumsum(is_run_start) * prefix_bitmaps.shape[1] + (order >> 6),
        1 << (order & 63),
    )
    np.bitwise_or.accumulate(prefix_bitmaps, out=prefix_bitmaps)
    distinct, bitmap_indices = np.unique(centers, return_inverse=True)
    start = np.searchsorted(values, distinct - radius)
    stop = np.searchsorted(values, distinct + radius, "right")
    return prefix_bitmaps[stop] ^ prefix_bitmaps[start], bitmap_indices


def _sum_bitmaps(bitmaps: list[np.ndarray]) -> list[np.ndarray]:
    """Count how many ``bitmaps`` have each bit set. Return the counts as bit planes, least significant first."""
    bit_planes = []
    while bitmaps:
        bit_plane, carries = bitmaps[0], []
        for left, right in itertools.zip_longest(
            bitmaps[1::2], bitmaps[2::2], fillvalue=0
        ):
            partial_sum = left ^ right
            carries.append(left & right | partial_sum & bit_plane)
            bit_plane = bit_plane ^ partial_sum
        bit_planes.append(bit_plane)
        bitmaps = carries
    return bit_planes
