"""Vectorized BK-trees over 64-bit fingerprints (Burkhard and Keller, CACM 1973).

A node's children are keyed by their Hamming distance to it. By the triangle inequality, if a query is at distance
``d`` from a node, only the subtrees keyed ``d - radius`` to ``d + radius`` can contain matches within ``radius``.

A tree is stored as a list of fingerprints, root first, and a list of edges: ``parent * FAN_OUT + distance`` for each
node, or -1 for the root. Trees are concatenated into flat arrays, then built and searched together level by level.
"""

from __future__ import annotations

import numpy as np

from cartloom.llm import arrays

FAN_OUT = 65


def distance(ones: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Compute the element-wise Hamming distance between two arrays of 64-bit integers."""
    return np.bitwise_count((ones ^ others).view(np.uint64)).astype(np.int64)


def build_trees(fingerprints: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Build one tree per list of ``fingerprints``, as if inserting them in order, and return the edges."""
    roots = np.repeat(arrays.offsets(sizes)[:-1], sizes)
    edges = np.full(len(fingerprints), -1)
    pending = np.flatnonzero(roots != np.arange(len(roots)))
    parents = roots[pending]
    while len(pending):
        edge_keys = parents * FAN_OUT + distance(
            fingerprints[pending], fingerprints[parents]
        )
        _, first_indices, inverse_indices = np.unique(
            edge_keys, return_index=True, return_inverse=True
        )
        children = pending[first_indices]
        edges[children] = edge_keys[first_indices] - roots[children] * FAN_OUT
        still_pending = children[inverse_indices] != pending
        pending = pending[still_pending]
        parents = children[inverse_indices][still_pending]
    return edges


def search(
    fingerprints: np.ndarray,
    edges: np.ndarray,
    sizes: np.ndarray,
    queries: np.ndarray,
    tree_indices: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return all non-identical (query, match) pairs within ``radius``. ``tree_indices`` selects each query's tree."""
    roots = arrays.offsets(sizes)[:-1]
    edge_keys = np.where(edges < 0, -1, edges + np.repeat(roots, sizes) * FAN_OUT)
    children = np.argsort(edge_keys)
    edge_keys = edge_keys[children]

    nodes = roots[tree_indices]
    matched_queries = [queries[:0]]
    matched_fingerprints = [queries[:0]]
    while len(nodes):
        distances = distance(queries, fingerprints[nodes])
        is_match = (distances <= radius) & (distances > 0)
        matched_queries.append(queries[is_match])
        matched_fingerprints.append(fingerprints[nodes[is_match]])
        child_starts = np.searchsorted(
            edge_keys, nodes * FAN_OUT + np.maximum(distances - radius, 0)
        )
        child_counts = (
            np.searchsorted(
                edge_keys, nodes * FAN_OUT + np.minimum(distances + radius, 64), "right"
            )
            - child_starts
        )
        queries = np.repeat(queries, child_counts)
        nodes = children[arrays.concat_ranges(child_starts, child_counts)]
    return np.concatenate(matched_queries), np.concatenate(matched_fingerprints)
