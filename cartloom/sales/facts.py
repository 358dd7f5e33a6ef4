"""Fact tables with one row per order or per seller."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    sha2,
    unhex,
    zeroifnull,
)

from cartloom.entities import (
    PERSON_ID_COL,
    PURCHASED_AT_COL,
    SHIPPED_AT_COL,
    deduplicate_orders_by_progress,
    has_valid_score,
)
from cartloom.operators.frames import deduplicate_by_key, filter_not_null, union_by_name
from cartloom.operators.joins import lookup


def order_fact(
    orders: DataFrame, items: DataFrame, reviews: DataFrame, customers: DataFrame
) -> DataFrame:
    """Build one row per order with customer attributes and sales and review metrics, ignoring duplicate rows.

    If an order has multiple rows, the one furthest along in the order lifecycle is kept.
    """
    item_metrics = (
        items.distinct()
        .groupBy("order_id")
        .agg(
            count("*").alias("units"),
            count_distinct("seller_id").alias("seller_count"),
            F.sum("price").alias("total_sales"),
            F.sum("freight_value").alias("total_freight"),
        )
    )
    # Comments are only needed for deduplication, so hash them to reduce row size.
    comment_hashes = {
        name: unhex(sha2(name, 256))
        for name in ("review_comment_title", "review_comment_message")
    }
    review_metrics = (
        reviews.withColumns(comment_hashes)
        .distinct()
        .groupBy("order_id")
        .agg(
            count_distinct("review_id").alias("review_count"),
            avg("review_score").alias("avg_review_score"),
        )
    )
    per_order = (
        deduplicate_orders_by_progress(orders)
        .join(item_metrics, "order_id", "left")
        .join(review_metrics, "order_id", "left")
    )
    customer_lookup = deduplicate_by_key(
        customers, "customer_id", PERSON_ID_COL, "customer_state"
    )
    return lookup(per_order, customer_lookup, "customer_id").select(
        "order_id",
        "customer_id",
        "order_status",
        PURCHASED_AT_COL,
        PERSON_ID_COL,
        "customer_state",
        zeroifnull("units").alias("units"),
        zeroifnull("seller_count").alias("seller_count"),
        "total_sales",
        "total_freight",
        zeroifnull("review_count").alias("review_count"),
        "avg_review_score",
    )


def seller_scorecard(
    items: DataFrame, orders: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Compute sales, late dispatch rate and mean order review score per seller."""
    per_seller_order = (
        filter_not_null(items, "seller_id")
        .groupBy("seller_id", "order_id")
        .agg(
            count("*").alias("units"),
            F.sum("price").alias("sales"),
            F.sum("freight_value").alias("freight"),
            F.max("shipping_limit_date").alias("due_at"),
        )
    )
    order_metrics = (
        union_by_name(
            orders.select("order_id", SHIPPED_AT_COL), reviews.filter(has_valid_score())
        )
        .groupBy("order_id")
        .agg(
            F.max(SHIPPED_AT_COL).alias("handed_over_at"),
            avg("review_score").alias("score"),
        )
    )
    is_late = col("handed_over_at") > col("due_at")
    return (
        lookup(per_seller_order, order_metrics, "order_id")
        .groupBy("seller_id")
        .agg(
            F.sum("units").alias("units"),
            count("order_id").alias("order_count"),
            F.sum("sales").alias("sales"),
            F.sum("freight").alias("freight"),
            avg(is_late.cast("int")).alias("late_dispatch_rate"),
            count("score").alias("reviewed_orders"),
            avg("score").alias("avg_review_score"),
        )
    )
