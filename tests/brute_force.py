"""Brute-force reference implementations of the graph computations, in plain Python."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Mapping


def purchases(tables: Mapping[str, list[dict]]) -> dict[str, list[tuple]]:
    """Return each unique customer's delivered orders as (timestamp, order id, products), oldest first."""
    unique_ids = defaultdict(set)
    products = defaultdict(set)
    latest = defaultdict(dict)
    for row in tables["shop_customers"]:
        if row["customer_id"] is not None and row["customer_unique_id"] is not None:
            unique_ids[row["customer_id"]].add(row["customer_unique_id"])
    for row in tables["order_items"]:
        if row["product_id"] is not None:
            products[row["order_id"]].add(row["product_id"])
    for row in tables["shop_orders"]:
        order_id, timestamp = row["order_id"], row["order_purchase_timestamp"]
        if (
            row["order_status"] == "delivered"
            and order_id is not None
            and timestamp is not None
        ):
            for unique_id in unique_ids[row["customer_id"]]:
                latest[unique_id][order_id] = max(
                    timestamp, latest[unique_id].get(order_id, timestamp)
                )
    return {
        unique_id: sorted(
            (timestamp, order_id, products[order_id])
            for order_id, timestamp in timestamps.items()
        )
        for unique_id, timestamps in latest.items()
    }


def pagerank(
    edges: Mapping[tuple, int], iterations: int = 20, damping: float = 0.85
) -> dict:
    """Compute PageRank scores from a mapping of (source, target) edges to weights."""
    nodes = {node for edge in edges for node in edge}
    out_weights = Counter()
    for (source, _), weight in edges.items():
        out_weights[source] += weight
    scores = {node: 1 / len(nodes) for node in nodes}
    for _ in range(iterations):
        dangling_mass = sum(
            score for node, score in scores.items() if not out_weights[node]
        )
        contributions = {node: dangling_mass / len(nodes) for node in nodes}
        for (source, target), weight in edges.items():
            contributions[target] += scores[source] * weight / out_weights[source]
        scores = {
            node: (1 - damping) / len(nodes) + damping * contributions[node]
            for node in nodes
        }
    return scores
