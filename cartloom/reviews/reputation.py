"""Point-in-time seller ratings as of each purchase.

Purchases and ratings are unioned into one event timeline per seller. Running totals over those events
avoid joining each purchase to the seller's full rating history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, col, count, try_divide, zeroifnull

from cartloom.entities import (
    ANSWERED_AT_COL,
    PURCHASED_AT_COL,
    has_valid_score,
    purchase_times,
)
from cartloom.operators.frames import filter_not_null, union_by_name, sum_columns
from cartloom.operators.joins import skew_join
from cartloom.operators.ordered import with_running_totals

_SALE_KEY = ["order_id", "seller_id"]


def rating_at_purchase(
    items: DataFrame, orders: DataFrame, reviews: DataFrame, skew_threshold: int = 32
) -> DataFrame:
    """Compute, per order and seller, the count and mean of the seller's ratings submitted before the purchase.

    An order's rating events are normally replicated to each of its sellers, which causes a large fan-out
    when it has many of both. If an order's event count exceeds both ``skew_threshold`` and a seller's sale
    count, that seller's sales are replicated to the rated order's timeline instead.
    """
    rating_events = (
        filter_not_null(reviews, "order_id", ANSWERED_AT_COL)
        .filter(has_valid_score())
        .select(
            col("order_id").alias("rated_order"),
            "review_id",
            "review_score",
            col(ANSWERED_AT_COL).alias("time"),
        )
        .distinct()
        .groupBy("rated_order", "time")
        .agg(count("*").alias("ratings"), F.sum("review_score").alias("scores"))
    )
    order_sellers = filter_not_null(items, *_SALE_KEY).select(*_SALE_KEY).distinct()
    sales = skew_join(
        order_sellers,
        purchase_times(orders).withColumnRenamed(PURCHASED_AT_COL, "time"),
        "order_id",
    )
    rated_pairs = order_sellers.withColumnRenamed("order_id", "rated_order")

    event_counts = rating_events.groupBy("rated_order").agg(count("*").alias("answers"))
    skewed_orders = event_counts.filter(col("answers") > skew_threshold)
    if skewed_orders.isEmpty():
        totals = _sum_prior_ratings(
            sales, skew_join(rated_pairs, rating_events, "rated_order"), "seller_id"
        )
    else:
        skewed_pairs = (
            skew_join(
                skew_join(rated_pairs, skewed_orders, "rated_order"),
                order_sellers.groupBy("seller_id").count(),
                "seller_id",
            )
            .filter(col("answers") > col("count"))
            .select(*rated_pairs.columns)
        )
        replicated_events = skew_join(
            rated_pairs.join(skewed_pairs, rated_pairs.columns, "left_anti"),
            rating_events,
            "rated_order",
        )
        partial_totals = union_by_name(
            _sum_prior_ratings(sales, replicated_events, "seller_id"),
            _sum_prior_ratings(
                skew_join(sales, skewed_pairs, "seller_id"),
                rating_events,
                "rated_order",
            ),
        )
        totals = partial_totals.groupBy(*_SALE_KEY, "time").agg(
            *sum_columns("rating_count", "score_sum")
        )

    avg_score = try_divide("score_sum", "rating_count")
    return totals.select(
        *_SALE_KEY,
        col("time").alias("purchased_at"),
        "rating_count",
        avg_score.alias("avg_score"),
    )


def _sum_prior_ratings(
    sales: DataFrame, rating_events: DataFrame, partition_col: str
) -> DataFrame:
    """Add running totals of earlier ratings to each sale, per ``partition_col``. Sales sort first on timestamp ties."""
    events = with_running_totals(
        union_by_name(sales, rating_events),
        [partition_col],
        ["time", asc_nulls_first("ratings"), "order_id", "rated_order"],
        rating_count=zeroifnull("ratings"),
        score_sum=zeroifnull("scores"),
    )
    return events.filter(col("ratings").isNull())
