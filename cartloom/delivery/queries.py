"""Delivery queries over a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartloom.delivery import history, progress
from cartloom.session import resolve_output_path
from cartloom.sources.store import replace_table
from cartloom.sources.tables import Shop


def delivery_times_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean, median and 90th percentile delivery times and the late rate, per state and month."""
    shop = Shop(spark, data_dir)
    return progress.compute_delivery_time_stats(shop.orders, shop.customers)


def open_order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count open and overdue orders at the end of each day."""
    return progress.compute_daily_backlog(Shop(spark, data_dir).orders)


def order_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count approved, shipped and delivered orders by purchase month, with the mean duration of each stage."""
    return progress.compute_fulfillment_funnel(Shop(spark, data_dir).orders)


def order_status_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the order status history table (SCD Type 2) for point-in-time lookups."""
    status_history = history.build_status_history(Shop(spark, data_dir).changes)
    return replace_table(
        status_history, resolve_output_path(spark, output_dir, "order_status_history")
    )


def change_arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of change log arrival delays, to set the allowed lateness of streams and reports."""
    return history.compute_arrival_delays(Shop(spark, data_dir).changes)
