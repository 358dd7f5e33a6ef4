"""Sales and freight aggregates by time, location, category and weight.

Each item row represents one unit. Items are pre-aggregated before the join to orders, so each order
contributes one row per category or weight bucket to that join, regardless of its size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    grouping,
    lit,
    to_date,
    try_divide,
    when,
)

from cartloom.entities import (
    CATEGORY_COL,
    PURCHASED_AT_COL,
    deduplicate_orders_by_progress,
    purchase_times,
    with_category,
    with_state,
)
from cartloom.functions.amounts import is_finite
from cartloom.functions.times import month_start
from cartloom.operators.calendars import fill_calendar, cumulative_sum
from cartloom.operators.frames import deduplicate_by_key, sum_columns
from cartloom.operators.joins import lookup


def compute_daily_totals(
    items: DataFrame, orders: DataFrame, products: DataFrame
) -> DataFrame:
    """Aggregate units, sales and freight by category and ``day``, omitting days without orders."""
    return (
        with_category(items, products)
        .groupBy("order_id", CATEGORY_COL)
        .agg(*_sales_aggregates())
        .join(purchase_times(orders), "order_id")
        .groupBy(CATEGORY_COL, to_date(PURCHASED_AT_COL).alias("day"))
        .agg(*sum_columns("units", "sales", "freight"))
    )


def compute_daily_trend(
    items: DataFrame, orders: DataFrame, products: DataFrame
) -> DataFrame:
    """Fill date gaps in ``compute_daily_totals`` and add rolling 7-day and cumulative sales."""
    window_7d = (
        Window.partitionBy(CATEGORY_COL)
        .orderBy("day")
        .rowsBetween(-6, Window.currentRow)
    )
    return fill_calendar(
        compute_daily_totals(items, orders, products), "day", [CATEGORY_COL]
    ).withColumns(
        {
            "sales_7d": F.sum("sales").over(window_7d),
            "sales_to_date": cumulative_sum("sales", "day", [CATEGORY_COL]),
        }
    )


def aggregate_by_month_and_status(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute order count, units, sales, freight and share of monthly sales by purchase month and status.

    Orders are deduplicated to their most advanced record, so each is counted once.
    """
    month_col = "purchase_month"
    return (
        items.groupBy("order_id")
        .agg(*_sales_aggregates())
        .join(deduplicate_orders_by_progress(orders), "order_id")
        .groupBy(month_start(PURCHASED_AT_COL).alias(month_col), "order_status")
        .agg(count("*").alias("order_count"), *sum_columns("units", "sales", "freight"))
        .withColumn(
            "sales_share",
            try_divide("sales", F.sum("sales").over(Window.partitionBy(month_col))),
        )
    )


def sales_cube(
    items: DataFrame, orders: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Build a cube of units, distinct orders, sales and freight over month, state and category.

    ``level`` is a bitmask of the rolled-up dimensions: 4 for month, 2 for state and 1 for category. Each
    order has one month and one state, so order counts are additive across both; only category needs order IDs.
    Items are therefore expanded 2x instead of 8x, and the final cube runs on a few thousand aggregated rows.
    """
    month_col = "purchase_month"
    state_col = "customer_state"
    order_dims = with_state(
        deduplicate_by_key(orders, "order_id", "customer_id", PURCHASED_AT_COL),
        customers,
    ).select(
        "order_id",
        month_start(PURCHASED_AT_COL).alias(month_col),
        state_col,
        lit(1).alias("order_count"),
    )
    order_totals = (
        with_category(items, products)
        .groupingSets(
            [("order_id", CATEGORY_COL), ("order_id",)], "order_id", CATEGORY_COL
        )
        .agg(grouping(CATEGORY_COL).alias("all_categories"), *_sales_aggregates())
    )
    base_keys = ("all_categories", CATEGORY_COL)
    measures = ("units", "order_count", "sales", "freight")
    level = 4 * grouping(month_col) + 2 * grouping(state_col) + col("all_categories")
    return (
        order_totals.join(order_dims, "order_id")
        .groupBy(*base_keys, month_col, state_col)
        .agg(*sum_columns(*measures))
        .groupingSets(
            [
                (*base_keys, month_col, state_col),
                (*base_keys, month_col),
                (*base_keys, state_col),
                base_keys,
            ],
            *base_keys,
            month_col,
            state_col,
        )
        .agg(level.cast("int").alias("level"), *sum_columns(*measures))
        .select("level", month_col, state_col, CATEGORY_COL, *measures)
    )


def freight_by_weight(
    items: DataFrame, orders: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute average freight and freight-to-price ratio by destination state and weight in kg, rounded up."""
    price = col("price")
    freight = col("freight_value")
    weight_g = col("product_weight_g")
    valid_items = items.filter(
        is_finite(price) & (price > 0) & is_finite(freight) & (freight >= 0)
    )
    weights = deduplicate_by_key(products, "product_id", "product_weight_g").select(
        "product_id",
        when(weight_g > 0, ceil(weight_g / 1000)).cast("int").alias("weight_kg"),
    )
    destinations = with_state(
        deduplicate_by_key(orders, "order_id", "customer_id"), customers
    )
    return (
        lookup(valid_items, weights, "product_id")
        .groupBy("order_id", "weight_kg")
        .agg(*_sales_aggregates(), count_if(freight == 0).alias("free_units"))
        .join(destinations, "order_id", "left")
        .groupBy("customer_state", "weight_kg")
        .agg(
            *sum_columns("units", "free_units"),
            (F.sum("freight") / F.sum("units")).alias("avg_freight"),
            (F.sum("freight") / F.sum("sales")).alias("freight_ratio"),
        )
    )


def _sales_aggregates() -> list[Column]:
    return [
        count("*").alias("units"),
        F.sum("price").alias("sales"),
        F.sum("freight_value").alias("freight"),
    ]
