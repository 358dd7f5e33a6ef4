"""Product centrality in the graph of transitions between consecutive purchases."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    monotonically_increasing_id,
    posexplode,
    struct,
    when,
)

from cartloom.entities import (
    PERSON_ID_COL,
    PURCHASED_AT_COL,
    get_order_products,
    purchases,
)
from cartloom.functions.amounts import sum_or_zero
from cartloom.operators.frames import filter_not_null
from cartloom.operators.joins import skew_join
from cartloom.operators.ordered import with_lag_and_lead
from cartloom.operators.pagerank import pagerank
from cartloom.session import COMPRESSION_OPTIONS, materialize


def compute_product_centrality(
    customers: DataFrame, orders: DataFrame, items: DataFrame
) -> DataFrame:
    """Compute each product's PageRank in the purchase transition graph.

    Each product in a purchase has an edge to every other product in the same person's next purchase.
    """
    order_products = materialize(get_order_products(items), COMPRESSION_OPTIONS)
    order_sizes = order_products.groupBy("order_id").agg(count("*").alias("size"))
    indexed_orders = materialize(
        order_sizes.withColumn("number", monotonically_increasing_id()),
        COMPRESSION_OPTIONS,
    )
    indexed_purchases = skew_join(
        purchases(customers, orders), indexed_orders, "order_id"
    )
    transitions = with_lag_and_lead(
        indexed_purchases,
        [PERSON_ID_COL],
        [PURCHASED_AT_COL, "order_id"],
        struct("order_id", "number", "size"),
    )
    return pagerank(
        _build_hub_edges(filter_not_null(transitions, "following"), order_products)
    ).toDF("product_id", "score")


def _build_hub_edges(transitions: DataFrame, order_products: DataFrame) -> DataFrame:
    """Route transition edges through hub nodes to avoid cross joining the products of two orders.

    A transition uses the hub of its larger order, with one shared hub per order and direction. The larger
    order is joined to its hub once and the smaller order once per transition, so the cost of each transition
    is proportional to the size of its smaller order.
    """
    source_is_larger = col("size") >= col("following.size")
    larger_order_index = when(source_is_larger, col("number")).otherwise(
        col("following.number")
    )
    endpoints = transitions.select(
        (2 * larger_order_index + source_is_larger.cast("int")).alias("hub"),
        posexplode(array("order_id", "following.order_id")).alias("end", "order_id"),
    )
    is_source = col("end") == 0
    weight = when(is_source == (col("hub") % 2 == 1), 1).otherwise(col("count"))
    return (
        skew_join(
            order_products,
            endpoints.groupBy("hub", "end", "order_id").count(),
            "order_id",
        )
        .groupBy("hub", col("product_id").alias("node"))
        .agg(
            sum_or_zero(when(is_source, weight)).alias("into"),
            sum_or_zero(when(~is_source, weight)).alias("out"),
        )
    )
