"""Sales queries over a directory of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartloom.sales import facts, mart, rankings, rollups, sketches
from cartloom.session import resolve_output_path
from cartloom.sources.store import replace_table
from cartloom.sources.tables import Shop


def items_with_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales mart's detail rows: each item with the customer and status of its order."""
    shop = Shop(spark, data_dir)
    return mart.join_items_with_orders(shop.items, shop.orders)


def sales_and_freight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sales mart from the source tables without publishing it."""
    shop = Shop(spark, data_dir)
    return mart.sales_mart(shop.items, shop.orders)


def sales_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total price and freight per order, product and seller."""
    return sales_and_freight(spark, data_dir).drop(*mart.AVERAGES)


def sales_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average unit price and freight per order, product and seller."""
    return sales_and_freight(spark, data_dir).drop(*mart.TOTALS)


def sales_mart_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the sales mart's totals with the item extract."""
    shop = Shop(spark, data_dir)
    return mart.reconcile(shop.items, shop.orders)


def sales_mart_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview how applying the change log to the mart would move sales between statuses."""
    shop = Shop(spark, data_dir)
    return mart.compute_restatement(shop.items, shop.orders, shop.changes)


def order_fact(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the order fact table with one row per order, without double counting."""
    shop = Shop(spark, data_dir)
    fact_df = facts.order_fact(shop.orders, shop.items, shop.reviews, shop.customers)
    return replace_table(fact_df, resolve_output_path(spark, output_dir, "order_fact"))


def seller_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sales, late dispatch rate and review scores per seller."""
    shop = Shop(spark, data_dir)
    return facts.seller_scorecard(shop.items, shop.orders, shop.reviews)


def daily_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily units, sales and freight per category, with seven-day rolling and cumulative totals."""
    shop = Shop(spark, data_dir)
    return rollups.compute_daily_trend(shop.items, shop.orders, shop.products)


def sales_by_month_and_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down monthly sales into delivered, in progress and canceled. The mart includes all statuses."""
    shop = Shop(spark, data_dir)
    return rollups.aggregate_by_month_and_status(shop.items, shop.orders)


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a sales cube by month, state and category with all subtotals, for dashboards."""
    shop = Shop(spark, data_dir)
    return rollups.sales_cube(shop.items, shop.orders, shop.customers, shop.products)


def freight_by_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate freight costs by destination state and product weight."""
    shop = Shop(spark, data_dir)
    return rollups.freight_by_weight(
        shop.items, shop.orders, shop.customers, shop.products
    )


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by sales for each category and month."""
    shop = Shop(spark, data_dir)
    return rankings.get_top_products(shop.items, shop.orders, shop.products)


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all products by sales and assign each an ABC class."""
    return rankings.assign_abc_classes(Shop(spark, data_dir).items)


def approx_buyers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write buyer sketches per category and month, and use them to estimate distinct buyers at every aggregation level."""
    shop = Shop(spark, data_dir)
    monthly_sketches = sketches.buyer_sketches(
        shop.orders, shop.customers, shop.items, shop.products
    )
    return sketches.estimate_distinct_buyers(
        replace_table(
            monthly_sketches, resolve_output_path(spark, output_dir, "buyer_sketches")
        )
    )


def approx_price_freight_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price and freight percentiles per category."""
    shop = Shop(spark, data_dir)
    return sketches.estimate_price_freight_quantiles(shop.items, shop.products)


def approx_best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top products and sellers by units sold, with approximate counts."""
    return sketches.estimate_best_sellers(Shop(spark, data_dir).items)
