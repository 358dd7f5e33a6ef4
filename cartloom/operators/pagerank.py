"""PageRank on a graph stored as hyperedges.

When each of m nodes links to each of n nodes, an edge list needs m * n rows. Routing the edges through a
*hub* needs only m + n: scores are summed per hub and then distributed to its nodes. The graph is
partitioned once, and each iteration shuffles only scores.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, try_divide, zeroifnull

from cartloom.functions.amounts import sum_or_zero
from cartloom.operators.hubs import HubGraph
from cartloom.session import COMPRESSION_OPTIONS, materialize


def pagerank(
    spokes: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return the ``score`` of each non-isolated ``node`` after ``iterations`` steps, starting from uniform scores.

    ``spokes`` has one row per ``hub`` and ``node`` with integer weights ``into`` and ``out``. A hub connects
    all of its nodes to each other, weighting each edge by the source's ``into`` times the target's ``out``.
    """
    with HubGraph(materialize(spokes, COMPRESSION_OPTIONS)) as graph:
        nodes = _get_linked_nodes(graph)
        uniform_score = 1 / max(nodes.count(), 1)
        scores = nodes.withColumn("score", lit(uniform_score))
        for _ in range(iterations):
            dangling_mass = (
                scores.filter(col("outgoing") == 0).agg(sum_or_zero("score")).first()[0]
            )
            normalized_scores = scores.withColumn(
                "score", zeroifnull(try_divide("score", "outgoing"))
            )
            contributions = graph.received(normalized_scores, ["score"])
            score = (1 - damping) * uniform_score + damping * (
                zeroifnull("score") + dangling_mass * uniform_score
            )
            scores = graph.store(
                nodes.join(contributions, "id", "left").withColumn("score", score)
            )
    return graph.names.join(scores, "id").select("node", "score")


def _get_linked_nodes(graph: HubGraph) -> DataFrame:
    """Return the non-isolated nodes with their total ``outgoing`` edge weight."""
    ones = graph.nodes.withColumns({"incoming": lit(1.0), "outgoing": lit(1.0)})
    weights = graph.received(ones, ["incoming"]).join(
        graph.received(ones, ["outgoing"], backwards=True), "id"
    )
    linked_nodes = weights.filter(col("incoming") + col("outgoing") > 0).drop(
        "incoming"
    )
    return graph.store(graph.nodes.join(linked_nodes, "id"))
