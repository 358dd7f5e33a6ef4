"""The review mart: the score of each review, per seller and product of the reviewed order.

Reviews have no product ID, so a review applies to every item in its order. The orders table is not read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, try_divide

from cartloom.entities import CATEGORY_COL, get_order_categories
from cartloom.operators.joins import skew_join

MART_KEY = ("order_id", "seller_id", "product_id", "review_id", CATEGORY_COL)


def join_items_with_reviews(items: DataFrame, reviews: DataFrame) -> DataFrame:
    """Join each item row to every review row of its order, adding the review ID and score."""
    return skew_join(
        items, reviews.select("order_id", "review_id", "review_score"), "order_id"
    )


def join_product_categories(df: DataFrame, products: DataFrame) -> DataFrame:
    """Add the product category, with one output row per matching product row. Unmatched rows are dropped."""
    joined_df = skew_join(df, products.select("product_id", CATEGORY_COL), "product_id")
    return joined_df.select(*df.columns, CATEGORY_COL)


def review_scores(reviews: DataFrame) -> DataFrame:
    """Compute the mean score per order and review, including out-of-range scores."""
    return reviews.groupBy("order_id", "review_id").agg(
        avg("review_score").alias("review_score")
    )


def review_mart(items: DataFrame, reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Compute the mean score per order, seller, product, review and category.

    Extra units and duplicate product rows repeat all of a review's rows equally, leaving its mean unchanged.
    Each input is therefore deduplicated or pre-aggregated, and the joins produce rows at the mart's grain.
    """
    order_lines = items.select("order_id", "seller_id", "product_id").distinct()
    product_categories = products.select("product_id", CATEGORY_COL).distinct()
    reviewed_lines = join_product_categories(
        join_items_with_reviews(order_lines, review_scores(reviews)), product_categories
    )
    return reviewed_lines.select(
        *MART_KEY, col("review_score").alias("avg_review_score")
    )


def score_by_category(
    items: DataFrame, reviews: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute the mean score per category, counting a review once for each category in its order."""
    per_order = (
        review_scores(reviews)
        .groupBy("order_id")
        .agg(
            F.sum("review_score").alias("score_sum"),
            count("review_score").alias("review_count"),
        )
    )
    return (
        skew_join(get_order_categories(items, products), per_order, "order_id")
        .groupBy(CATEGORY_COL)
        .agg(
            try_divide(F.sum("score_sum"), F.sum("review_count")).alias(
                "avg_review_score"
            ),
            F.sum("review_count").alias("review_count"),
        )
    )
