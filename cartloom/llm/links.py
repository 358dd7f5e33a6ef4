"""Group near duplicates into connected components without enumerating all edges of a component."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from cartloom.llm.tasks import Batches, map_batches
from cartloom.operators.components import connected_components
from cartloom.operators.joins import lookup

EDGE_SCHEMA = "node long, other long"


def compute_spanning_edges(src: np.ndarray, dst: np.ndarray) -> dict[str, np.ndarray]:
    """Reduce the edges to a forest that connects each ``node`` to the smallest node (``other``) in its component."""
    nodes, node_indices = np.unique(np.concatenate([src, dst]), return_inverse=True)
    left, right = np.split(node_indices, 2)
    root = np.arange(len(nodes))
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while (root != root[root]).any():
            root = root[root]
        roots_differ = root[left] != root[right]
        left = root[left[roots_differ]]
        right = root[right[roots_differ]]
    has_parent = root != np.arange(len(nodes))
    return {"node": nodes[has_parent], "other": nodes[root[has_parent]]}


def label_components(
    nodes: DataFrame, edges: DataFrame, links_per_task: int = 1_000_000
) -> DataFrame:
    """Add ``component`` and ``component_id``: the minimum ``node`` and ``least_id`` in each connected component.

    Both inputs are read more than once and should be materialized. Each task first contracts a bounded partition
    of the edges locally, so the distributed algorithm needs few iterations.
    """
    partitioned_edges = edges.select("node", "other").repartition(
        max(1, math.ceil(edges.count() / links_per_task))
    )
    roots = connected_components(
        map_batches(partitioned_edges, _contract_edges, EDGE_SCHEMA), "node", "other"
    )
    members = nodes.join(roots, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )
    return lookup(
        members,
        members.groupBy("component").agg(F.min("least_id").alias("component_id")),
        "component",
    )


def _contract_edges(batches: Batches) -> Batches:
    if partition_batches := list(batches):
        edges = pa.Table.from_batches(partition_batches)
        yield pa.record_batch(
            compute_spanning_edges(edges["node"].to_numpy(), edges["other"].to_numpy())
        )
