"""Connected components using alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number
of iterations grows with the logarithm of a component's size rather than with its diameter, the edge count
never increases, and a node's neighbours are only ever aggregated to their minimum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, greatest, least, posexplode, when

from cartloom.operators.joins import skew_join
from cartloom.session import materialize


def connected_components(df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each ``node`` of an undirected graph to its ``component``, identified by the component's smallest node.

    The smallest nodes are omitted, so a node missing from the result is its own component ID.
    """
    edges = materialize(
        df.filter(col(src_col) != col(dst_col))
        .select(
            greatest(src_col, dst_col).alias("high"),
            least(src_col, dst_col).alias("low"),
        )
        .distinct()
    )
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges.select(col("high").alias("node"), col("low").alias("component"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood, including itself."""
    min_neighbours = (
        edges.groupBy("high")
        .agg(F.min("low").alias("smallest"))
        .withColumnRenamed("high", "low")
    )
    return skew_join(edges, min_neighbours, "low", "left").select(
        "high", least("low", "smallest").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("smallest"))
    new_high = when(col("low") == col("smallest"), col("high")).otherwise(col("low"))
    return (
        skew_join(edges, min_neighbours, "high")
        .select(new_high.alias("high"), col("smallest").alias("low"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(
        posexplode(array("low", "high")).alias("points_down", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("points_down").alias("points_down"), count("*").alias("edges")
    )
    return degrees.filter((col("points_down") == 1) & (col("edges") > 1)).isEmpty()
