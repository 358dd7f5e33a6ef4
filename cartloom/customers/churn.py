"""Point-in-time churn: a person has churned if their last delivered purchase is before a cutoff."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    count_if,
    datediff,
    greatest,
    inline,
    lit,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from cartloom.entities import (
    ANSWERED_AT_COL,
    DELIVERED_AT_COL,
    PERSON_ID_COL,
    ESTIMATED_DELIVERY_COL,
    PURCHASED_AT_COL,
    review_sort_key,
    filter_delivered_orders,
    has_valid_score,
    filter_valid_purchases,
    get_record_person_mapping,
)
from cartloom.functions.times import midnight
from cartloom.operators.frames import deduplicate_by_key, filter_not_null
from cartloom.operators.joins import lookup, skew_join

LAST_PURCHASE_COL = "last_purchase_date"


@dataclass(frozen=True)
class ChurnRule:
    """A buyer has churned by ``as_of`` if they made no purchase in the preceding ``lookback_days``."""

    # Defaults are the reporting date and lookback window used for the published churn figures.
    as_of: dt.date = dt.date(2018, 8, 29)
    lookback_days: int = 30

    def __post_init__(self) -> None:
        if self.lookback_days < 0:
            raise ValueError("lookback_days must not be negative")

    @property
    def cutoff_date(self) -> dt.date:
        return self.as_of - dt.timedelta(days=self.lookback_days)

    @property
    def cutoff(self) -> Column:
        """The earliest purchase timestamp for which a buyer counts as retained."""
        return midnight(self.cutoff_date)

    def flag(self, last_purchase_col: str = LAST_PURCHASE_COL) -> Column:
        """Return 1 if the last purchase is strictly before the cutoff, otherwise 0 (including when null)."""
        return zeroifnull((col(last_purchase_col) < self.cutoff).cast("int"))


def status_label(flag: Column) -> Column:
    """Map a churn flag of 1 to ``churned`` and any other value to ``retained``."""
    return when(flag == 1, "churned").otherwise("retained")


def join_orders_with_customers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Join delivered orders to all matching customer rows on ``customer_id``."""
    return skew_join(filter_delivered_orders(orders), customers, "customer_id")


def get_last_purchases(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Return the latest purchase timestamp for each person with a delivered order.

    The timestamp is null if none of their delivered orders has one. Records with a null person ID form a
    single group.
    """
    person_mapping = customers.select("customer_id", PERSON_ID_COL)
    return (
        skew_join(person_mapping, _get_latest_order_per_record(orders), "customer_id")
        .groupBy(PERSON_ID_COL)
        .agg(F.max(PURCHASED_AT_COL).alias(LAST_PURCHASE_COL))
    )


def flag_churned_people(
    customers: DataFrame, orders: DataFrame, rule: ChurnRule = ChurnRule()
) -> DataFrame:
    """Add the ``churned`` flag to the result of ``get_last_purchases``."""
    return get_last_purchases(customers, orders).withColumn("churned", rule.flag())


def flag_churned_records(
    customers: DataFrame, orders: DataFrame, rule: ChurnRule = ChurnRule()
) -> DataFrame:
    """Add the person's last purchase and churn flag to each customer row. Non-buyers count as retained."""
    flagged = lookup(
        customers, flag_churned_people(customers, orders, rule), PERSON_ID_COL
    )
    return flagged.select(
        *customers.columns, LAST_PURCHASE_COL, zeroifnull("churned").alias("churned")
    )


def with_status(df: DataFrame) -> DataFrame:
    """Add a ``status`` label derived from the ``churned`` flag."""
    return df.withColumn("status", status_label(col("churned")))


def count_records_by_churn_flag(
    customers: DataFrame, orders: DataFrame, rule: ChurnRule = ChurnRule()
) -> DataFrame:
    """Count customer rows, not people, per churn flag. Rows with a null person ID add 0 to the retained count.

    Each person's row count and last purchase come from one aggregation, so customers are scanned only once.
    """
    return (
        lookup(customers, _get_latest_order_per_record(orders), "customer_id")
        .groupBy(PERSON_ID_COL)
        .agg(
            count(PERSON_ID_COL).alias("records"),
            F.max(when(col(PERSON_ID_COL).isNotNull(), col(PURCHASED_AT_COL))).alias(
                LAST_PURCHASE_COL
            ),
        )
        .groupBy(rule.flag().alias("churned"))
        .agg(F.sum("records").alias("customer_count"))
    )


def build_retention_summary(
    customers: DataFrame, orders: DataFrame, rule: ChurnRule = ChurnRule()
) -> DataFrame:
    """Build the churn mart: the counts from ``count_records_by_churn_flag``, labeled by status."""
    return with_status(count_records_by_churn_flag(customers, orders, rule)).select(
        "customer_count", "status"
    )


def churn_rate(
    customers: DataFrame, orders: DataFrame, rule: ChurnRule = ChurnRule()
) -> DataFrame:
    """Compute the count and rate of churned and retained people among those with a purchase timestamp."""
    buyers = filter_not_null(
        flag_churned_people(customers, orders, rule), PERSON_ID_COL, LAST_PURCHASE_COL
    )

    def build_status_metrics(flag: int) -> Column:
        person_count = count_if(col("churned") == flag)
        return struct(
            status_label(lit(flag)).alias("status"),
            person_count.alias("customer_count"),
            try_divide(person_count, count("*")).alias("rate"),
        )

    return buyers.agg(
        array(build_status_metrics(1), build_status_metrics(0)).alias("shares")
    ).select(inline("shares"))


def churn_rate_by_state_and_lookback(
    customers: DataFrame,
    orders: DataFrame,
    as_of: dt.date = ChurnRule.as_of,
    lookbacks: Sequence[int] = (30, 60, 90, 180, 365),
) -> DataFrame:
    """Compute the churn rate for each window in ``lookbacks``, by the state of each buyer's last purchase."""
    last_purchases = (
        skew_join(
            filter_not_null(customers, PERSON_ID_COL),
            filter_not_null(_get_latest_order_per_record(orders), PURCHASED_AT_COL),
            "customer_id",
        )
        .groupBy(PERSON_ID_COL)
        .agg(F.max(struct(PURCHASED_AT_COL, "customer_state")).alias("latest"))
        .select("latest.*")
    )
    churn_counts = [
        struct(
            lit(days).alias("lookback_days"),
            F.sum(ChurnRule(as_of, days).flag(PURCHASED_AT_COL)).alias("churned"),
        )
        for days in lookbacks
    ]
    return (
        last_purchases.groupBy("customer_state")
        .agg(count("*").alias("people"), array(*churn_counts).alias("counts"))
        .select("customer_state", "people", inline("counts"))
        .select("customer_state", "lookback_days", "people", "churned", _churn_rate())
    )


def churn_rate_by_last_review(
    customers: DataFrame,
    orders: DataFrame,
    reviews: DataFrame,
    rule: ChurnRule = ChurnRule(),
) -> DataFrame:
    """Compute the churn rate of pre-cutoff buyers by their last review score before the cutoff."""
    latest_reviews = (
        reviews.filter(has_valid_score() & (col(ANSWERED_AT_COL) < rule.cutoff))
        .groupBy("order_id")
        .agg(F.max(review_sort_key()).alias("event"))
    )
    purchase_events = lookup(filter_valid_purchases(orders), latest_reviews, "order_id")
    return _churn_rate_by_last_event(
        customers, purchase_events, col("event.review_score").alias("last_score"), rule
    )


def churn_rate_by_last_delivery(
    customers: DataFrame, orders: DataFrame, rule: ChurnRule = ChurnRule()
) -> DataFrame:
    """Compute the churn rate of pre-cutoff buyers by the delay of their last delivery before the cutoff.

    ``weeks_late`` is the delay past the estimated delivery date, rounded up to whole weeks: 0 if on time,
    null if there is no pre-cutoff delivery with an estimate. Ties on delivery time use the longest delay.
    """
    weeks_late = greatest(
        ceil(datediff(DELIVERED_AT_COL, ESTIMATED_DELIVERY_COL) / 7), lit(0)
    ).cast("int")
    is_eligible_delivery = (col(DELIVERED_AT_COL) < rule.cutoff) & col(
        ESTIMATED_DELIVERY_COL
    ).isNotNull()
    event = when(
        is_eligible_delivery, struct(DELIVERED_AT_COL, weeks_late.alias("weeks_late"))
    )
    purchase_events = filter_valid_purchases(orders).withColumn("event", event)
    return _churn_rate_by_last_event(
        customers, purchase_events, col("event.weeks_late").alias("weeks_late"), rule
    )


def _churn_rate_by_last_event(
    customers: DataFrame,
    purchase_events: DataFrame,
    group_expr: Column,
    rule: ChurnRule,
) -> DataFrame:
    """Compute the churn rate of pre-cutoff buyers by ``group_expr``, evaluated on each buyer's maximum ``event``."""
    per_record = purchase_events.groupBy("customer_id").agg(
        F.min(PURCHASED_AT_COL).alias("first"),
        F.max(PURCHASED_AT_COL).alias("last"),
        F.max("event").alias("event"),
    )
    return (
        skew_join(get_record_person_mapping(customers), per_record, "customer_id")
        .groupBy(PERSON_ID_COL)
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.max("event").alias("event"),
        )
        .filter(col("first") < rule.cutoff)
        .groupBy(group_expr)
        .agg(count("*").alias("people"), F.sum(rule.flag("last")).alias("churned"))
        .select("*", _churn_rate())
    )


def _get_latest_order_per_record(orders: DataFrame) -> DataFrame:
    return deduplicate_by_key(
        filter_delivered_orders(orders), "customer_id", PURCHASED_AT_COL
    )


def _churn_rate() -> Column:
    return (col("churned") / col("people")).alias("churn_rate")
