"""Market basket analysis. A basket is the set of products in one order, regardless of size or status."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    sort_array,
    when,
    zeroifnull,
)

from cartloom.entities import CATEGORY_COL, get_order_products, with_category
from cartloom.operators.components import connected_components
from cartloom.operators.cooccurrence import find_cooccurring_pairs
from cartloom.operators.frames import filter_not_null
from cartloom.operators.joins import lookup
from cartloom.session import materialize


def find_product_associations(items: DataFrame) -> DataFrame:
    """Return product pairs that co-occur in at least two baskets, with confidence and lift."""
    order_products = materialize(get_order_products(items))
    basket_count = order_products.agg(count_distinct("order_id")).scalar()
    shared_orders = col("shared_orders")
    orders_a = col("orders_a")
    orders_b = col("orders_b")
    return _count_product_pairs(order_products).withColumns(
        {
            "confidence_a_to_b": shared_orders / orders_a,
            "confidence_b_to_a": shared_orders / orders_b,
            "lift": shared_orders.cast("double")
            * basket_count
            / (orders_a.cast("double") * orders_b),
        }
    )


def product_families(
    items: DataFrame, min_overlap: Fraction = Fraction(1, 20)
) -> DataFrame:
    """Assign each ordered product to a family, its connected component in the co-purchase graph.

    Two products share an edge if they co-occur in at least two baskets and the Jaccard similarity of their
    basket sets is at least ``min_overlap``.
    """
    order_products = materialize(get_order_products(items))
    edges = materialize(
        _count_product_pairs(order_products, min_overlap).select(
            "product_a", "product_b"
        )
    )
    components = connected_components(edges, "product_a", "product_b").toDF(
        "product_id", "family_id"
    )
    endpoints = edges.select(
        explode(array("product_a", "product_b")).alias("product_id")
    )
    members = (
        order_products.select("product_id")
        .distinct()
        .join(components, "product_id", "left")
        .join(
            endpoints.groupBy("product_id").agg(count("*").alias("links")),
            "product_id",
            "left",
        )
        .withColumn("family_id", coalesce("family_id", "product_id"))
    )
    component_counts = components.groupBy("family_id").agg(
        count("*").alias("relatives")
    )
    return lookup(members, component_counts, "family_id").select(
        "product_id",
        "family_id",
        (zeroifnull("relatives") + 1).alias("family_size"),
        zeroifnull("links").alias("link_count"),
    )


def frequent_category_sets(
    items: DataFrame,
    products: DataFrame,
    min_orders: int = 5,
    min_support: Fraction = Fraction(1, 500),
) -> DataFrame:
    """Mine frequent category itemsets with FP-growth.

    An itemset must appear in at least ``min_orders`` orders and reach ``min_support``, measured over orders
    with at least one categorized product.
    """
    order_categories = materialize(
        filter_not_null(with_category(items, products), "order_id", CATEGORY_COL)
        .select("order_id", CATEGORY_COL)
        .distinct()
    )
    basket_count = order_categories.select("order_id").distinct().count()
    min_count = max(min_orders, math.ceil(basket_count * min_support))

    # Pruning infrequent categories bounds the basket size, even for very large orders.
    # Baskets left empty are kept because they count towards the support denominator.
    frequent_categories = (
        order_categories.groupBy(CATEGORY_COL).count().filter(col("count") >= min_count)
    )
    baskets = (
        lookup(order_categories, frequent_categories, CATEGORY_COL)
        .groupBy("order_id")
        .agg(
            collect_list(when(col("count").isNotNull(), col(CATEGORY_COL))).alias(
                "items"
            )
        )
    )
    # FP-growth converts minSupport back to a count by rounding up; subtract 0.5 to absorb floating-point error.
    fp_growth = FPGrowth(minSupport=(min_count - 0.5) / max(basket_count, min_count))
    return fp_growth.fit(baskets).freqItemsets.select(
        sort_array("items").alias("categories"),
        array_size("items").alias("set_size"),
        col("freq").alias("order_count"),
        (col("freq") / max(basket_count, 1)).alias("support"),
    )


def _count_product_pairs(
    order_products: DataFrame, min_overlap: Fraction = Fraction(0)
) -> DataFrame:
    members = order_products.select(
        col("order_id").alias("group"), col("product_id").alias("member")
    )
    pairs = find_cooccurring_pairs(members, min_overlap=min_overlap)
    return pairs.toDF("product_a", "product_b", "shared_orders", "orders_a", "orders_b")
