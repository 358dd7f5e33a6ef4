"""Publishing jobs that run against a folder of tables.

If no ``warehouse`` is given, jobs use the one configured in the environment, falling back to a temporary one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cartloom.customers.churn import ChurnRule
from cartloom.operators.frames import union_by_name
from cartloom.plans import marts
from cartloom.plans.backfill import MonthlySalesMart
from cartloom.plans.order_changes import (
    IncrementalSalesMart,
    OrderStore,
    split_into_arrival_batches,
)
from cartloom.plans.refresh import refresh
from cartloom.quality.differences import diff_tables, count_outcomes
from cartloom.schemas import ORDERS
from cartloom.session import resolve_output_path, new_scratch_path, run_concurrently
from cartloom.settings import Settings
from cartloom.sources.extracts import CsvFormat, open_extracts
from cartloom.sources.tables import Shop
from cartloom.sources.warehouse import Warehouse

NUM_CHANGE_BATCHES = 3


def warehouse_full_refresh(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rebuild all three marts from the raw extracts and return their control totals."""
    extracts = open_extracts(spark, data_dir, CsvFormat(multiline=True))
    return refresh(
        spark,
        extracts,
        _resolve_warehouse(spark, data_dir, warehouse),
        new_scratch_path(spark, "refresh"),
    )


def extract_reading_impact(
    spark: SparkSession, data_dir: str, rule: ChurnRule = ChurnRule()
) -> DataFrame:
    """Count the rows of each mart that would change if extracts were parsed by header name with multiline fields."""
    default_source = open_extracts(spark, data_dir)
    multiline_source = open_extracts(
        spark, data_dir, CsvFormat(multiline=True, by_name=True)
    )

    def summarize_diff(mart: marts.Mart) -> DataFrame:
        diff = diff_tables(
            mart.build(default_source, rule),
            mart.build(multiline_source, rule),
            mart.key,
        )
        return diff.agg(lit(mart.name).alias("mart"), *count_outcomes())

    return union_by_name(*run_concurrently(spark, summarize_diff, marts.MARTS.values()))


def jdbc_overwrite(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Overwrite the orders table in the warehouse and read it back."""
    warehouse = _resolve_warehouse(spark, data_dir, warehouse)
    warehouse.replace(ORDERS.table, Shop(spark, data_dir).orders, split_by="order_id")
    return warehouse.read(ORDERS.table, split_by="order_id")


def jdbc_read_back(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish the review mart from the typed tables and read it back over parallel JDBC connections."""
    return marts.REVIEW_MART.publish(
        Shop(spark, data_dir), _resolve_warehouse(spark, data_dir, warehouse)
    )


def mart_preview(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish the sales mart from the typed tables and return its first ten rows ordered by key."""
    return marts.SALES_MART.preview(
        marts.SALES_MART.publish(
            Shop(spark, data_dir), _resolve_warehouse(spark, data_dir, warehouse)
        )
    )


def sales_month_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    months: Sequence[str] = (),
) -> DataFrame:
    """Backfill the monthly sales mart, or rebuild the given ``months``, and return a summary of all stored months."""
    shop = Shop(spark, data_dir)
    monthly_mart = MonthlySalesMart(
        spark, resolve_output_path(spark, output_dir, "sales_by_month")
    )
    if months:
        monthly_mart.rebuild(shop.items, shop.orders, months)
    else:
        monthly_mart.backfill(shop.items, shop.orders)
    return monthly_mart.summary()


def orders_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the change log into the stored orders table, batch by batch."""
    shop = Shop(spark, data_dir)
    order_store = OrderStore(
        spark, resolve_output_path(spark, output_dir, "current_orders")
    )
    order_store.load(shop.orders)
    for batch in split_into_arrival_batches(shop.changes, NUM_CHANGE_BATCHES):
        order_store.merge(batch)
    return order_store.read()


def sales_mart_incremental(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the sales mart, then update it incrementally from the change log."""
    shop = Shop(spark, data_dir)
    order_store = OrderStore(
        spark, resolve_output_path(spark, output_dir, "current_orders")
    )
    mart = IncrementalSalesMart(
        spark, resolve_output_path(spark, output_dir, "current_sales_mart")
    )
    order_store.load(shop.orders)
    mart.catch_up(shop.items, order_store)
    for batch in split_into_arrival_batches(shop.changes, NUM_CHANGE_BATCHES):
        order_store.merge(batch)
        mart.catch_up(shop.items, order_store)
    return mart.read()


def _resolve_warehouse(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None
) -> Warehouse:
    return warehouse or Settings.or_trial(spark, data_dir).open_warehouse(spark)
