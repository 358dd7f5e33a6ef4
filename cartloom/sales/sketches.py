"""Approximate sales metrics computed from bounded-size sketches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    struct,
)

from cartloom.entities import (
    CATEGORY_COL,
    PERSON_ID_COL,
    PURCHASED_AT_COL,
    get_order_categories,
    filter_valid_purchases,
    get_record_person_mapping,
    with_category,
)
from cartloom.functions.amounts import is_finite
from cartloom.functions.sketches import distinct_sketch, merge_bucket
from cartloom.functions.times import month_start
from cartloom.operators.frames import filter_not_null, sum_columns
from cartloom.operators.joins import skew_join

# A frequent-items sketch of this size has a count error of at most 0.022% of the total row count.
_MAX_TRACKED_IDS = 10_000
# A KLL sketch of this size has a rank error below 0.14 percentage points with 99% confidence.
_QUANTILE_PRECISION = 2048


def buyer_sketches(
    orders: DataFrame, customers: DataFrame, items: DataFrame, products: DataFrame
) -> DataFrame:
    """Build an HLL ``sketch`` of distinct buyers with a delivered purchase for each category and month."""
    purchases = filter_valid_purchases(orders).select(
        "order_id", "customer_id", month_start(PURCHASED_AT_COL).alias("purchase_month")
    )
    category_purchases = skew_join(
        get_order_categories(items, filter_not_null(products, CATEGORY_COL)),
        purchases.distinct(),
        "order_id",
    )
    return (
        skew_join(
            get_record_person_mapping(customers),
            category_purchases.drop("order_id").distinct(),
            "customer_id",
        )
        .groupBy(CATEGORY_COL, "purchase_month")
        .agg(distinct_sketch(col(PERSON_ID_COL)).alias("sketch"))
    )


def estimate_distinct_buyers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct buyers by category and month, with all subtotals, from the output of ``buyer_sketches``."""
    estimate = hll_sketch_estimate(hll_union_agg("sketch"))
    return sketches.cube(CATEGORY_COL, "purchase_month").agg(
        estimate.alias("approx_buyers")
    )


def estimate_price_freight_quantiles(
    items: DataFrame,
    products: DataFrame,
    percentiles: Sequence[int] = (25, 50, 75, 90, 99),
) -> DataFrame:
    """Estimate percentiles of finite price and freight values by category. Each estimate is an observed value."""
    estimates = [
        struct(lit(pct), kll_sketch_get_quantile_double("sketch", lit(pct / 100)))
        for pct in percentiles
    ]
    return (
        with_category(items, products)
        .unpivot(CATEGORY_COL, ["price", "freight_value"], "measure", "value")
        .filter(is_finite("value"))
        .groupBy(CATEGORY_COL, "measure", merge_bucket())
        .agg(
            count("*").alias("value_count"),
            kll_sketch_agg_double("value", _QUANTILE_PRECISION).alias("sketch"),
        )
        .groupBy(CATEGORY_COL, "measure")
        .agg(
            *sum_columns("value_count"), kll_merge_agg_double("sketch").alias("sketch")
        )
        .select(
            CATEGORY_COL,
            "measure",
            "value_count",
            inline(array(*estimates)).alias("pct", "estimate"),
        )
        .select(CATEGORY_COL, "measure", "pct", "value_count", "estimate")
    )


def estimate_best_sellers(items: DataFrame, min_share: float = 0.0015) -> DataFrame:
    """Return products and sellers whose estimated share of total units is at least ``min_share``.

    Only sketches are shuffled, not raw IDs. At the default threshold, the error bound guarantees that all
    IDs with at least 0.2% of units are included and all IDs with less than 0.1% are excluded.
    """
    ids = items.select(
        col("product_id").alias("product"), col("seller_id").alias("seller")
    )
    top_k = int(2 / min_share)
    heavy_hitters = expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {_MAX_TRACKED_IDS}), {top_k})"
    )
    return (
        filter_not_null(ids.unpivot([], ["product", "seller"], "kind", "id"), "id")
        .groupBy("kind", merge_bucket())
        .agg(
            count("*").alias("units"),
            expr(f"approx_top_k_accumulate(id, {_MAX_TRACKED_IDS})").alias("sketch"),
        )
        .groupBy("kind")
        .agg(F.sum("units").alias("total_units"), heavy_hitters.alias("leaders"))
        .select("kind", inline("leaders").alias("id", "approx_units"), "total_units")
        .filter(col("approx_units") >= col("total_units") * min_share)
    )
