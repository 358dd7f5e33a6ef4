"""Delivery time, backlog and funnel metrics. Orders are deduplicated by taking the maximum of each timestamp."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    datediff,
    greatest,
    to_date,
    try_divide,
    when,
)

from cartloom.entities import (
    APPROVED_AT_COL,
    DELIVERED_AT_COL,
    ESTIMATED_DELIVERY_COL,
    PURCHASED_AT_COL,
    SHIPPED_AT_COL,
    filter_delivered_orders,
    with_state,
)
from cartloom.functions.times import days_between, hours_between, month_start
from cartloom.operators.calendars import (
    compute_daily_deltas,
    fill_calendar,
    cumulative_sum,
)
from cartloom.operators.frames import deduplicate_by_key, filter_not_null
from cartloom.operators.ordered import with_running_totals, value_at_quantile

CANCELED_STATUSES = ("canceled", "unavailable")


def compute_delivery_time_stats(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute the mean, exact median and 90th percentile of delivery days, and the late rate, per state and month.

    Orders are pre-aggregated by duration, so the sort size is bounded by the number of distinct durations.
    """
    delivered = deduplicate_by_key(
        filter_delivered_orders(orders),
        "order_id",
        "customer_id",
        PURCHASED_AT_COL,
        DELIVERED_AT_COL,
        ESTIMATED_DELIVERY_COL,
    )
    deliveries = with_state(
        delivered.filter(col(DELIVERED_AT_COL) >= col(PURCHASED_AT_COL)), customers
    ).select(
        "customer_state",
        month_start(PURCHASED_AT_COL).alias("purchase_month"),
        days_between(PURCHASED_AT_COL, DELIVERED_AT_COL).alias("days"),
        (datediff(DELIVERED_AT_COL, ESTIMATED_DELIVERY_COL) > 0).alias("is_late"),
    )
    group_keys = ["customer_state", "purchase_month"]
    duration_counts = deliveries.groupBy(*group_keys, "days").agg(
        count("*").alias("orders"),
        count("is_late").alias("promised"),
        count_if("is_late").alias("late"),
    )
    return (
        with_running_totals(
            duration_counts, group_keys, ["days"], position=col("orders")
        )
        .groupBy(*group_keys)
        .agg(
            F.sum("orders").alias("order_count"),
            (F.sum(col("days") * col("orders")) / F.sum("orders")).alias("avg_days"),
            value_at_quantile("days", Fraction(1, 2)).alias("median_days"),
            value_at_quantile("days", Fraction(9, 10)).alias("p90_days"),
            try_divide(F.sum("late"), F.sum("promised")).alias("late_rate"),
        )
    )


def compute_daily_backlog(orders: DataFrame) -> DataFrame:
    """Count orders placed each day and those open or overdue at day end, excluding canceled and unavailable orders."""
    order_dates = (
        filter_not_null(orders, "order_id")
        .groupBy("order_id")
        .agg(
            *[
                to_date(F.max(name)).alias(name)
                for name in (PURCHASED_AT_COL, DELIVERED_AT_COL, ESTIMATED_DELIVERY_COL)
            ],
            count_if(col("order_status").isin(*CANCELED_STATUSES)).alias("called_off"),
        )
        .filter(col(PURCHASED_AT_COL).isNotNull() & (col("called_off") == 0))
    )
    purchase_date = col(PURCHASED_AT_COL)
    delivery_date = col(DELIVERED_AT_COL)
    estimated_date = col(ESTIMATED_DELIVERY_COL)
    deltas = compute_daily_deltas(
        order_dates,
        placed_orders=(purchase_date, None),
        open_orders=(purchase_date, delivery_date),
        overdue_orders=(
            when(estimated_date.isNotNull(), greatest(purchase_date, estimated_date)),
            delivery_date,
        ),
    )
    return fill_calendar(deltas, "day", spanning=col("placed_orders") > 0).withColumns(
        {
            metric: cumulative_sum(metric, "day")
            for metric in ("open_orders", "overdue_orders")
        }
    )


def compute_fulfillment_funnel(orders: DataFrame) -> DataFrame:
    """Count the orders that reach each stage in sequence, with the mean hours per stage, by purchase month."""
    is_approved = col(APPROVED_AT_COL) >= col(PURCHASED_AT_COL)
    is_shipped = is_approved & (col(SHIPPED_AT_COL) >= col(APPROVED_AT_COL))
    is_delivered = is_shipped & (col(DELIVERED_AT_COL) >= col(SHIPPED_AT_COL))
    return (
        filter_not_null(
            deduplicate_by_key(
                orders,
                "order_id",
                PURCHASED_AT_COL,
                APPROVED_AT_COL,
                SHIPPED_AT_COL,
                DELIVERED_AT_COL,
            ),
            PURCHASED_AT_COL,
        )
        .groupBy(month_start(PURCHASED_AT_COL).alias("purchase_month"))
        .agg(
            count("*").alias("placed"),
            count_if(is_approved).alias("approved"),
            count_if(is_shipped).alias("shipped"),
            count_if(is_delivered).alias("delivered"),
            avg(
                when(is_approved, hours_between(PURCHASED_AT_COL, APPROVED_AT_COL))
            ).alias("hours_to_approve"),
            avg(when(is_shipped, hours_between(APPROVED_AT_COL, SHIPPED_AT_COL))).alias(
                "hours_to_ship"
            ),
            avg(
                when(is_delivered, hours_between(SHIPPED_AT_COL, DELIVERED_AT_COL))
            ).alias("hours_to_deliver"),
        )
    )
