"""Shared definitions of purchases, buyers, baskets and ratings.

The extracts have no key constraints: rows may be duplicated or conflicting, and any column may be null. The
functions here reduce them to a documented grain before joining, so duplicates cannot cause join fan-out.

A *record* is a ``customer_id``, the key that orders reference. A *person* is a ``customer_unique_id``
and may have many records; a record mapped to two people is attributed to both.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct, to_date

from cartloom.operators.frames import deduplicate_by_key, filter_not_null
from cartloom.operators.joins import lookup, skew_join

PERSON_ID_COL = "customer_unique_id"
CATEGORY_COL = "product_category_name"
PURCHASED_AT_COL = "order_purchase_timestamp"
APPROVED_AT_COL = "order_approved_at"
SHIPPED_AT_COL = "order_delivered_carrier_date"
DELIVERED_AT_COL = "order_delivered_customer_date"
ESTIMATED_DELIVERY_COL = "order_estimated_delivery_date"
ANSWERED_AT_COL = "review_answer_timestamp"


def has_valid_score() -> Column:
    """Check whether the review score is between 1 and 5."""
    return col("review_score").between(1, 5)


def has_low_score() -> Column:
    """Check whether the review score is 1 or 2."""
    return col("review_score").between(1, 2)


def review_sort_key() -> Column:
    """Return a sort key whose maximum is the most recently answered review, breaking ties by lowest score."""
    return struct(
        ANSWERED_AT_COL, (-col("review_score")).alias("severity"), "review_score"
    )


def filter_delivered_orders(orders: DataFrame) -> DataFrame:
    """Return the order rows whose status is exactly ``delivered``."""
    return orders.filter(col("order_status") == "delivered")


def filter_valid_purchases(orders: DataFrame) -> DataFrame:
    """Return the delivered order rows with a non-null customer ID and purchase timestamp."""
    return filter_not_null(
        filter_delivered_orders(orders), "customer_id", PURCHASED_AT_COL
    )


def get_record_person_mapping(customers: DataFrame) -> DataFrame:
    """Return the distinct non-null pairs of customer ID and person ID."""
    return (
        filter_not_null(customers, "customer_id", PERSON_ID_COL)
        .select("customer_id", PERSON_ID_COL)
        .distinct()
    )


def purchases(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Return one row per person and delivered order, with the order's latest purchase timestamp."""
    latest_timestamp = F.max(PURCHASED_AT_COL).alias(PURCHASED_AT_COL)
    record_purchases = (
        filter_not_null(filter_valid_purchases(orders), "order_id")
        .groupBy("customer_id", "order_id")
        .agg(latest_timestamp)
    )
    return (
        skew_join(record_purchases, get_record_person_mapping(customers), "customer_id")
        .groupBy(PERSON_ID_COL, "order_id")
        .agg(latest_timestamp)
    )


def get_purchase_days(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Return one row per person and purchase ``day``, for delivered orders.

    The row count per person is bounded by the date range, so windows partitioned by person are safe from skew.
    """
    record_days = (
        filter_valid_purchases(orders)
        .select("customer_id", to_date(PURCHASED_AT_COL).alias("day"))
        .distinct()
    )
    return (
        skew_join(record_days, get_record_person_mapping(customers), "customer_id")
        .select(PERSON_ID_COL, "day")
        .distinct()
    )


def purchase_times(orders: DataFrame) -> DataFrame:
    """Return the latest purchase timestamp for each order that has one, regardless of status."""
    return deduplicate_by_key(
        filter_not_null(orders, PURCHASED_AT_COL), "order_id", PURCHASED_AT_COL
    )


def deduplicate_orders_by_progress(orders: DataFrame) -> DataFrame:
    """Return each order's customer ID, status and purchase timestamp from its row furthest along in fulfillment."""
    progress_key = struct(
        DELIVERED_AT_COL,
        SHIPPED_AT_COL,
        APPROVED_AT_COL,
        PURCHASED_AT_COL,
        "order_status",
        "customer_id",
    )
    return (
        filter_not_null(orders, "order_id")
        .groupBy("order_id")
        .agg(F.max(progress_key).alias("furthest"))
        .select(
            "order_id",
            "furthest.customer_id",
            "furthest.order_status",
            f"furthest.{PURCHASED_AT_COL}",
        )
    )


def get_order_products(items: DataFrame) -> DataFrame:
    """Return the distinct non-null pairs of order ID and product ID."""
    return (
        filter_not_null(items, "order_id", "product_id")
        .select("order_id", "product_id")
        .distinct()
    )


def with_category(df: DataFrame, products: DataFrame) -> DataFrame:
    """Add the product category to each row: the maximum if values conflict, or null if missing or unmatched."""
    return lookup(
        df, deduplicate_by_key(products, "product_id", CATEGORY_COL), "product_id"
    )


def with_state(df: DataFrame, customers: DataFrame) -> DataFrame:
    """Add the customer state to each row: the maximum if values conflict, or null if missing or unmatched."""
    return lookup(
        df,
        deduplicate_by_key(customers, "customer_id", "customer_state"),
        "customer_id",
    )


def get_order_categories(items: DataFrame, products: DataFrame) -> DataFrame:
    """Return one row per order and category that any of its products is listed under, including null categories."""
    product_categories = products.select("product_id", CATEGORY_COL).distinct()
    order_products = filter_not_null(items, "order_id").select("order_id", "product_id")
    return (
        skew_join(order_products, product_categories, "product_id")
        .select("order_id", CATEGORY_COL)
        .distinct()
    )


def aggregate_order_ratings(reviews: DataFrame) -> DataFrame:
    """Compute each order's rating count, score sum and low-score count over distinct (review ID, valid score) pairs."""
    return (
        filter_not_null(reviews, "order_id")
        .filter(has_valid_score())
        .select("order_id", "review_id", "review_score")
        .distinct()
        .groupBy("order_id")
        .agg(
            count("*").alias("rating_count"),
            F.sum("review_score").alias("score_sum"),
            count_if(has_low_score()).alias("low_count"),
        )
    )
