"""Customer profiles: the customer dimension, identity resolution and RFM scoring."""

from __future__ import annotations

import datetime as dt
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    lit,
    struct,
    to_date,
    zeroifnull,
)

from cartloom.customers.attribution import compute_person_subtotals
from cartloom.customers.churn import LAST_PURCHASE_COL, ChurnRule, status_label
from cartloom.entities import (
    PERSON_ID_COL,
    PURCHASED_AT_COL,
    filter_delivered_orders,
    filter_valid_purchases,
)
from cartloom.functions.amounts import is_plausible_price, sum_or_zero, to_cents
from cartloom.operators.components import connected_components
from cartloom.operators.frames import deduplicate_by_key, filter_not_null, sum_columns
from cartloom.operators.joins import lookup, skew_join
from cartloom.operators.ordered import exact_quantiles
from cartloom.session import checkpoint

ADDRESS_COLS = ("customer_zip_code_prefix", "customer_city", "customer_state")


def customer_dimension(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Build one row per person, with their order history and the address of their most recently used record."""
    order_date_ranges = orders.groupBy("customer_id").agg(
        F.min(PURCHASED_AT_COL).alias("first_at"),
        F.max(PURCHASED_AT_COL).alias("last_at"),
    )
    records = (
        filter_not_null(customers, PERSON_ID_COL)
        .groupBy(PERSON_ID_COL, "customer_id")
        .agg(F.max(struct(*ADDRESS_COLS)).alias("address"))
    )
    profiles = (
        lookup(records, order_date_ranges, "customer_id")
        .groupBy(PERSON_ID_COL)
        .agg(
            count("customer_id").alias("record_count"),
            F.min("first_at").alias("first_order_at"),
            F.max("last_at").alias("last_order_at"),
            F.max(struct("last_at", "customer_id", "address")).alias("latest"),
        )
    )
    subtotals = compute_person_subtotals(
        customers, orders, lambda df, key: df.groupBy(key).count()
    )
    return profiles.join(
        subtotals.groupBy(PERSON_ID_COL).agg(*sum_columns("count")),
        PERSON_ID_COL,
        "left",
    ).select(
        PERSON_ID_COL,
        "record_count",
        zeroifnull("count").alias("order_count"),
        "first_order_at",
        "last_order_at",
        "latest.address.*",
    )


def resolve_identities(
    customers: DataFrame, orders: DataFrame, rule: ChurnRule = ChurnRule()
) -> DataFrame:
    """Map each person ID to an identity group linked by shared customer records, with the group's churn status."""
    person_mapping = filter_not_null(customers, PERSON_ID_COL).select(
        "customer_id", PERSON_ID_COL
    )
    # An edge from each person to the record's minimum person ID connects them without generating all pairs.
    shared_records = (
        person_mapping.groupBy("customer_id")
        .agg(
            F.min(PERSON_ID_COL).alias("smallest"),
            F.max(PERSON_ID_COL).alias("greatest"),
        )
        .filter(col("smallest") != col("greatest"))
    )
    components = connected_components(
        skew_join(person_mapping, shared_records, "customer_id"),
        PERSON_ID_COL,
        "smallest",
    )

    last_purchases = (
        lookup(
            person_mapping,
            deduplicate_by_key(
                filter_delivered_orders(orders), "customer_id", PURCHASED_AT_COL
            ),
            "customer_id",
        )
        .groupBy(PERSON_ID_COL)
        .agg(F.max(PURCHASED_AT_COL).alias(PURCHASED_AT_COL))
    )
    members = checkpoint(
        last_purchases.join(
            components.withColumnRenamed("node", PERSON_ID_COL), PERSON_ID_COL, "left"
        ).select(
            PERSON_ID_COL,
            PURCHASED_AT_COL,
            coalesce("component", PERSON_ID_COL).alias("group_id"),
        )
    )
    group_stats = members.groupBy("group_id").agg(
        count("*").alias("group_size"), F.max(PURCHASED_AT_COL).alias(LAST_PURCHASE_COL)
    )
    return skew_join(members, group_stats, "group_id").select(
        PERSON_ID_COL,
        "group_id",
        "group_size",
        LAST_PURCHASE_COL,
        status_label(rule.flag()).alias("status"),
    )


def compute_rfm_metrics(
    customers: DataFrame,
    orders: DataFrame,
    items: DataFrame,
    amount: Column,
    as_of: dt.date,
) -> DataFrame:
    """Compute each buyer's days since last purchase, purchase count and total item ``amount`` as of a date."""

    def aggregate_purchases(purchases: DataFrame, key: str) -> DataFrame:
        purchases_to_date = purchases.filter(to_date(PURCHASED_AT_COL) <= lit(as_of))
        return purchases_to_date.groupBy(key).agg(
            F.max(PURCHASED_AT_COL).alias("last"),
            count("*").alias("frequency"),
            *sum_columns("amount"),
        )

    order_amounts = items.groupBy("order_id").agg(F.sum(amount).alias("amount"))
    return (
        compute_person_subtotals(
            customers,
            filter_valid_purchases(orders),
            aggregate_purchases,
            order_amounts,
        )
        .groupBy(PERSON_ID_COL)
        .agg(
            datediff(lit(as_of), F.max("last")).alias("recency_days"),
            *sum_columns("frequency"),
            sum_or_zero("amount").alias("monetary"),
        )
    )


def compute_rfm_scores(
    customers: DataFrame,
    orders: DataFrame,
    items: DataFrame,
    as_of: dt.date = ChurnRule.as_of,
) -> DataFrame:
    """Score each buyer's recency, frequency and monetary value by quintile, from 1 (worst) to 5.

    A score is 1 plus the number of quintile boundaries the metric exceeds (recency is negated), so ties get
    the same score. Sorting is only needed to find the twelve boundaries, which avoids ranking all buyers.
    """
    price = col("price")
    raw_metrics = compute_rfm_metrics(
        customers,
        orders,
        items.filter(is_plausible_price(price)),
        to_cents(price),
        as_of,
    )
    rfm_metrics = checkpoint(
        raw_metrics.withColumn("monetary", col("monetary").cast("decimal(28,2)"))
    )

    metric_exprs = {
        "r_score": -col("recency_days"),
        "f_score": col("frequency"),
        "m_score": col("monetary"),
    }
    unpivoted_metrics = rfm_metrics.select(
        *[expr.alias(score_col) for score_col, expr in metric_exprs.items()]
    ).unpivot([], list(metric_exprs), "score", "merit")
    quantiles = {f"fifth_{i}": Fraction(i, 5) for i in range(1, 5)}
    boundaries = {
        row.score: row
        for row in exact_quantiles(
            unpivoted_metrics, ["score"], "merit", **quantiles
        ).collect()
    }

    def compute_quintile(score_col: str) -> Column:
        boundary_checks = [
            metric_exprs[score_col] > lit(boundaries[score_col][quantile_col])
            for quantile_col in quantiles
            if score_col in boundaries
        ]
        return sum((is_above.cast("int") for is_above in boundary_checks), lit(1))

    return rfm_metrics.withColumns(
        {score_col: compute_quintile(score_col) for score_col in metric_exprs}
    )
