"""Product and basket queries over a directory of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartloom.catalog import baskets, journeys, listings
from cartloom.entities import CATEGORY_COL
from cartloom.schemas import TRANSLATIONS
from cartloom.session import resolve_output_path
from cartloom.sources.extracts import read_csv
from cartloom.sources.store import replace_table
from cartloom.sources.tables import Shop


def category_translation(
    spark: SparkSession, data_dir: str, lookup_csv: str | None = None
) -> DataFrame:
    """Return each product with its English category name from the lookup table or a CSV file."""
    shop = Shop(spark, data_dir)
    translations = (
        read_csv(spark, lookup_csv, TRANSLATIONS) if lookup_csv else shop.translations
    )
    return listings.translate_categories(
        shop.products.select("product_id", CATEGORY_COL), translations
    )


def product_dimension(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the product dimension table: one row per listed or sold product, with a normalized category."""
    shop = Shop(spark, data_dir)
    dimension = listings.product_dimension(shop.products, shop.items, shop.translations)
    return replace_table(
        dimension, resolve_output_path(spark, output_dir, "product_dimension")
    )


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find items priced far from their product's median price, such as decimal point errors."""
    return listings.price_outliers(Shop(spark, data_dir).items)


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find co-purchased product pairs, with confidence and lift, for cross-selling."""
    return baskets.find_product_associations(Shop(spark, data_dir).items)


def product_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster frequently co-purchased products for bundling and warehouse placement."""
    return baskets.product_families(Shop(spark, data_dir).items)


def frequent_category_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sets of categories that are frequently ordered together."""
    shop = Shop(spark, data_dir)
    return baskets.frequent_category_sets(shop.items, shop.products)


def product_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score products by PageRank over transitions between consecutive purchases."""
    shop = Shop(spark, data_dir)
    return journeys.compute_product_centrality(shop.customers, shop.orders, shop.items)
