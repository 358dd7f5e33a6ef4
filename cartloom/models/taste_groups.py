"""Spectral clustering of products by shared buyers, without enumerating product pairs.

Each product has an embedding. Every iteration replaces it with the mean embedding of its buyers' other products,
then orthonormalizes the dimensions. This subspace iteration finds the leading eigenvectors of the co-purchase
graph, which approximate its sparsest cuts. The signs of a product's coordinates determine its cluster.

Each iteration aggregates by person and then by product, so every purchase is used and the cost is linear.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, zeroifnull

from cartloom.entities import PERSON_ID_COL
from cartloom.operators.hubs import HubGraph

# Pseudo-count of buyers with no other purchases, so a rare product with two buyers cannot dominate a dimension.
PRIOR_BUYERS = 10


def cluster_products(
    purchased: DataFrame, num_dims: int = 6, num_iterations: int = 12
) -> DataFrame:
    """Assign each ``product_id`` to one of ``2 ** num_dims`` groups, given materialized (person, product) rows."""
    embedding_cols = [f"axis_{i}" for i in range(num_dims)]
    initial_coords = {
        name: F.hash("node", lit(name)) / 2**31 for name in embedding_cols
    }
    smoothed_coords = {
        name: zeroifnull(name) / (col("spokes") + PRIOR_BUYERS)
        for name in embedding_cols
    }
    edges = purchased.select(PERSON_ID_COL, "product_id", lit(1), lit(1)).toDF(
        "hub", "node", "into", "out"
    )
    with HubGraph(edges) as graph:
        embeddings = graph.nodes.join(graph.names, "id").withColumns(initial_coords)
        for _ in range(num_iterations):
            messages = graph.received(embeddings, embedding_cols, averaged=True)
            updated = graph.store(
                graph.nodes.join(messages, "id", "left").withColumns(smoothed_coords)
            )
            embeddings = updated.select(
                *graph.nodes.columns,
                *_orthonormalize(
                    updated.withColumnRenamed("spokes", "buyers"), embedding_cols
                ),
            )
    sign_bits = sum(
        (col(name) > 0).cast("int") * (1 << i) for i, name in enumerate(embedding_cols)
    )
    groups = embeddings.select("id", sign_bits.alias("group"))
    return graph.names.join(groups, "id").select(
        col("node").alias("product_id"), "group"
    )


def _orthonormalize(embeddings: DataFrame, embedding_cols: list[str]) -> list[Column]:
    """Center and orthonormalize the embedding columns, weighting each product by its buyer count."""
    terms = [lit(1.0), *map(col, embedding_cols)]
    moment_exprs = [
        F.sum(col("buyers") * x * y) / F.sum("buyers") for x in terms for y in terms
    ]
    moments = np.array(embeddings.agg(*map(zeroifnull, moment_exprs)).first()).reshape(
        len(terms), -1
    )
    # The ridge term keeps the matrix positive definite when the catalog is too small to span every dimension.
    whitening_matrix = np.linalg.inv(
        np.linalg.cholesky(moments + 1e-12 * np.eye(len(terms)))
    )[1:]
    return [
        sum(term * weight for term, weight in zip(terms, weights.tolist())).alias(name)
        for weights, name in zip(whitening_matrix, embedding_cols)
    ]
