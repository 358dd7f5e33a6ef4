"""Attribute orders to people without materializing every person-order pair.

A placeholder customer record can be shared by many people and many orders, so a direct join would produce
their Cartesian product. Nearly every order references a single record, so those orders are pre-aggregated
per record before the join to people. The few orders that reference multiple records are deduplicated per
person, so someone who owns more than one of those records is credited only once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from cartloom.entities import PERSON_ID_COL, PURCHASED_AT_COL, get_record_person_mapping
from cartloom.operators.frames import filter_not_null, union_by_name
from cartloom.operators.joins import skew_join
from cartloom.session import materialize


def compute_person_subtotals(
    customers: DataFrame,
    orders: DataFrame,
    aggregate_fn: Callable[[DataFrame, str], DataFrame],
    order_details: DataFrame | None = None,
) -> DataFrame:
    """Compute partial aggregates that together cover each of a person's distinct ``orders`` exactly once.

    ``aggregate_fn(df, key)`` must group by ``key`` and may add other grouping columns. Its input has one row
    per key and order, with the latest purchase timestamp and the columns of ``order_details``, which must
    have one row per order.
    """
    valid_orders = filter_not_null(orders, "order_id", "customer_id")
    max_purchased_at = F.max(PURCHASED_AT_COL).alias(PURCHASED_AT_COL)
    single_customer_id = when(
        F.min("customer_id") == F.max("customer_id"), F.min("customer_id")
    )
    per_order = valid_orders.groupBy("order_id").agg(
        single_customer_id.alias("customer_id"), max_purchased_at
    )
    per_order = materialize(
        per_order
        if order_details is None
        else per_order.join(order_details, "order_id", "left")
    )

    person_mapping = get_record_person_mapping(customers)
    record_subtotals = aggregate_fn(
        filter_not_null(per_order, "customer_id"), "customer_id"
    )

    multi_record_orders = materialize(
        per_order.filter(col("customer_id").isNull()).drop(
            "customer_id", PURCHASED_AT_COL
        )
    )
    record_orders = (
        skew_join(valid_orders, multi_record_orders, "order_id")
        .groupBy("customer_id", *multi_record_orders.columns)
        .agg(max_purchased_at)
    )
    person_orders = (
        skew_join(person_mapping, record_orders, "customer_id")
        .groupBy(PERSON_ID_COL, *multi_record_orders.columns)
        .agg(max_purchased_at)
    )
    return union_by_name(
        skew_join(person_mapping, record_subtotals, "customer_id").drop("customer_id"),
        aggregate_fn(person_orders, PERSON_ID_COL),
    )
