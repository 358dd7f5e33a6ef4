"""Order status history and late-arrival metrics derived from the change log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, greatest, lit, max_by, when

from cartloom.functions.times import days_between
from cartloom.operators.calendars import cumulative_sum
from cartloom.operators.ordered import with_lag_and_lead


def state_after_change() -> Column:
    """Return the order's state after a change: ``deleted`` for a delete, otherwise its status, which may be null."""
    return when(col("is_deleted"), "deleted").otherwise(col("order_status"))


def build_status_history(changes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per order state transition, valid until the next transition.

    When an order has several changes with the same timestamp, the one with the highest ``change_id`` is used.
    """
    states = changes.groupBy("order_id", col("changed_at").alias("valid_from")).agg(
        max_by(state_after_change(), "change_id").alias("state")
    )
    transitions = (
        with_lag_and_lead(states, ["order_id"], ["valid_from"], col("state"))
        .filter((col("position") == 1) | ~col("state").eqNullSafe(col("previous")))
        .select(*states.columns)
    )
    return with_lag_and_lead(
        transitions, ["order_id"], ["valid_from"], col("valid_from")
    ).select(
        "order_id",
        col("position").cast("int").alias("version"),
        "state",
        "valid_from",
        col("following").alias("valid_to"),
        col("following").isNull().alias("is_current"),
    )


def compute_arrival_delays(changes: DataFrame) -> DataFrame:
    """Count changes by the delay from event time to arrival, rounded up to whole days (0 if not delayed).

    ``share_in_time`` is the cumulative share of changes a stream would include with that allowed lateness.
    """
    days_late = greatest(ceil(days_between("changed_at", "received_at")), lit(0)).cast(
        "int"
    )
    cumulative_share = cumulative_sum("changes", "days_late") / F.sum("changes").over(
        Window.partitionBy()
    )
    delay_counts = changes.groupBy(days_late.alias("days_late")).agg(
        count("*").alias("changes")
    )
    return delay_counts.withColumn("share_in_time", cumulative_share)
