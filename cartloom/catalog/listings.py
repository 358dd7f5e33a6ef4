"""Category translation, the product dimension and price outlier detection."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    nullif,
    trim,
    when,
    zeroifnull,
)

from cartloom.entities import CATEGORY_COL
from cartloom.functions.amounts import is_finite
from cartloom.functions.text import lower
from cartloom.operators.frames import filter_not_null
from cartloom.operators.joins import lookup, skew_join
from cartloom.operators.ordered import exact_quantiles

ENGLISH_CATEGORY_COL = "product_category_name_english"


def translate_categories(df: DataFrame, translations: DataFrame) -> DataFrame:
    """Add the English category name, falling back to the original name, and a ``translated`` flag."""
    return lookup(df, translations, CATEGORY_COL).select(
        *df.columns,
        coalesce(ENGLISH_CATEGORY_COL, CATEGORY_COL).alias(ENGLISH_CATEGORY_COL),
        col(ENGLISH_CATEGORY_COL).isNotNull().alias("translated"),
    )


def product_dimension(
    products: DataFrame, items: DataFrame, translations: DataFrame
) -> DataFrame:
    """Build one row per listed or sold product, so joining items to it neither drops nor duplicates rows.

    Categories are trimmed and lowercased before translation. Duplicate listings are merged by taking the
    maximum of each column, and non-positive weights are ignored.
    """
    category = nullif(lower(trim(CATEGORY_COL)), lit(""))
    weight_g = col("product_weight_g")
    listed_products = (
        filter_not_null(products, "product_id")
        .groupBy("product_id")
        .agg(
            count("*").alias("listings"),
            F.max(category).alias(CATEGORY_COL),
            F.max(when(weight_g > 0, weight_g)).alias("product_weight_g"),
        )
    )
    product_sales = (
        filter_not_null(items, "product_id")
        .groupBy("product_id")
        .agg(
            count("*").alias("units"),
            count_distinct("seller_id").alias("sellers"),
            F.sum("price").alias("sales"),
        )
    )
    count_cols = [
        zeroifnull(name).alias(name) for name in ("listings", "units", "sellers")
    ]
    all_products = translate_categories(
        listed_products.join(product_sales, "product_id", "full"), translations
    )
    return all_products.select(
        "product_id",
        CATEGORY_COL,
        ENGLISH_CATEGORY_COL,
        "product_weight_g",
        *count_cols,
        "sales",
    )


def price_outliers(
    items: DataFrame, factor: float = 4, min_units: int = 5
) -> DataFrame:
    """Return items priced more than ``factor`` times above or below their product's exact median price.

    Products with fewer than ``min_units`` finite prices or a non-positive median are skipped.
    """
    price = col("price")
    median = col("median_price")
    priced_items = filter_not_null(items, "product_id").filter(is_finite(price))
    median_prices = exact_quantiles(
        priced_items, ["product_id"], "price", median_price=Fraction(1, 2)
    ).filter((col("value_count") >= min_units) & (median > 0))
    direction = when(price > median * factor, "high").when(
        price < median / factor, "low"
    )
    return (
        skew_join(priced_items, median_prices, "product_id")
        .select(
            "order_id",
            "order_item_id",
            "product_id",
            "seller_id",
            price,
            median,
            direction.alias("direction"),
        )
        .filter(col("direction").isNotNull())
    )
