"""Product rankings by sales. Sales are summed in exact cents so ranks do not depend on summation order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, when

from cartloom.entities import (
    CATEGORY_COL,
    PURCHASED_AT_COL,
    purchase_times,
    with_category,
)
from cartloom.functions.amounts import is_plausible_price, to_cents
from cartloom.functions.times import month_start
from cartloom.operators.frames import filter_not_null
from cartloom.operators.joins import skew_join
from cartloom.operators.ordered import with_running_totals, top_n_per_group


def get_top_products(
    items: DataFrame, orders: DataFrame, products: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` products by sales for each category and month."""
    monthly_sales = (
        skew_join(_filter_valid_items(items), purchase_times(orders), "order_id")
        .groupBy("product_id", month_start(PURCHASED_AT_COL).alias("purchase_month"))
        .agg(count("*").alias("units"), F.sum(to_cents(col("price"))).alias("sales"))
    )
    top_products = top_n_per_group(
        with_category(monthly_sales, products),
        [CATEGORY_COL, "purchase_month"],
        [desc("sales"), "product_id"],
        top_n,
    )
    return top_products.select(
        CATEGORY_COL, "purchase_month", "position", "product_id", "units", "sales"
    )


def assign_abc_classes(
    items: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank products by descending sales and assign ABC classes by the sales share of all higher-ranked products."""
    sales = (
        _filter_valid_items(items)
        .filter(col("price") >= 0.01)
        .groupBy("product_id")
        .agg(F.sum(to_cents(col("price"))).alias("sales"))
    )
    ranked = with_running_totals(
        sales, [], [desc("sales"), "product_id"], position=lit(1), sold=col("sales")
    )
    scaled_prior_sales = (col("sold") - col("sales")) * 100
    total = col("sold_total")
    abc_class = (
        when(scaled_prior_sales < total * a_percent, "A")
        .when(scaled_prior_sales < total * b_percent, "B")
        .otherwise("C")
    )
    return ranked.select(
        "product_id",
        "sales",
        "position",
        (col("sold").cast("double") / total.cast("double")).alias("cumulative_share"),
        abc_class.alias("abc_class"),
    )


def _filter_valid_items(items: DataFrame) -> DataFrame:
    return filter_not_null(items, "product_id").filter(is_plausible_price(col("price")))
