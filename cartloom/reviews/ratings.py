"""Order and product ratings. Only scores from 1 to 5 are included, and duplicates are counted once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    count_if,
    datediff,
    desc,
    lag,
    struct,
    when,
)

from cartloom.entities import (
    ANSWERED_AT_COL,
    CATEGORY_COL,
    DELIVERED_AT_COL,
    ESTIMATED_DELIVERY_COL,
    review_sort_key,
    get_order_products,
    filter_delivered_orders,
    has_low_score,
    has_valid_score,
    get_order_categories,
    aggregate_order_ratings,
    with_category,
)
from cartloom.functions.times import month_start
from cartloom.operators.frames import deduplicate_by_key, filter_not_null, sum_columns
from cartloom.operators.joins import skew_join
from cartloom.operators.ordered import with_row_number
from cartloom.schemas import REVIEWS


def get_latest_review_per_order(reviews: DataFrame) -> DataFrame:
    """Return the latest valid review for each order, with the number of distinct versions."""
    sort_key = struct(
        ANSWERED_AT_COL,
        "review_creation_date",
        "review_id",
        "review_score",
        "review_comment_title",
        "review_comment_message",
    )
    return (
        filter_not_null(reviews, "order_id")
        .filter(has_valid_score())
        .distinct()
        .groupBy("order_id")
        .agg(F.max(sort_key).alias("latest"), count("*").alias("version_count"))
        .select("order_id", "latest.*", "version_count")
        .select(*REVIEWS.columns, "version_count")
    )


def rank_products(
    items: DataFrame,
    reviews: DataFrame,
    products: DataFrame,
    prior_count: int = 10,
    prior_score: int = 3,
) -> DataFrame:
    """Rank rated products within their category by Bayesian average score.

    A prior of ``prior_count`` ratings of ``prior_score`` keeps products with few reviews from dominating.
    """
    rating_count = F.sum("rating_count")
    score_sum = F.sum("score_sum")
    product_ratings = (
        skew_join(
            get_order_products(items), aggregate_order_ratings(reviews), "order_id"
        )
        .groupBy("product_id")
        .agg(
            rating_count.alias("rating_count"),
            (score_sum / rating_count).alias("avg_score"),
            (
                (score_sum + prior_count * prior_score) / (rating_count + prior_count)
            ).alias("damped_score"),
        )
    )
    sort_order = [desc("damped_score"), desc("rating_count"), "product_id"]
    return with_row_number(
        with_category(product_ratings, products), [CATEGORY_COL], sort_order
    ).select(
        "product_id",
        CATEGORY_COL,
        "rating_count",
        "avg_score",
        "damped_score",
        "position",
    )


def score_by_delay(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Aggregate ratings of delivered orders by days past the estimated delivery date (negative if early)."""
    deliveries = deduplicate_by_key(
        filter_delivered_orders(orders),
        "order_id",
        DELIVERED_AT_COL,
        ESTIMATED_DELIVERY_COL,
    )
    rating_count = F.sum("rating_count")
    return (
        deliveries.join(aggregate_order_ratings(reviews), "order_id")
        .groupBy(datediff(DELIVERED_AT_COL, ESTIMATED_DELIVERY_COL).alias("days_late"))
        .agg(
            count("*").alias("order_count"),
            rating_count.alias("rating_count"),
            (F.sum("score_sum") / rating_count).alias("avg_score"),
            (F.sum("low_count") / rating_count).alias("low_share"),
        )
    )


def compute_monthly_trend(
    items: DataFrame, reviews: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute review counts, the mean score and its month-over-month change per category and month.

    Each review uses the score and answer month of its latest version, and counts once for each category in
    its order. ``change`` is null if the previous month has no reviews.
    """
    month_col = "review_month"
    metric_cols = ("review_count", "low_count", "score_sum")
    per_order = (
        filter_not_null(reviews, "order_id", ANSWERED_AT_COL)
        .filter(has_valid_score())
        .groupBy("order_id", "review_id")
        .agg(F.max(review_sort_key()).alias("standing"))
        .select("order_id", "standing.*")
        .groupBy("order_id", month_start(ANSWERED_AT_COL).alias(month_col))
        .agg(count("*"), count_if(has_low_score()), F.sum("review_score"))
        .toDF("order_id", month_col, *metric_cols)
    )
    avg_score = col("score_sum") / col("review_count")
    window = Window.partitionBy(CATEGORY_COL).orderBy(month_col)
    change = when(
        lag(month_col).over(window) == add_months(month_col, -1),
        avg_score - lag(avg_score).over(window),
    )
    return (
        skew_join(get_order_categories(items, products), per_order, "order_id")
        .groupBy(CATEGORY_COL, month_col)
        .agg(*sum_columns(*metric_cols))
        .select(
            CATEGORY_COL,
            month_col,
            "review_count",
            "low_count",
            avg_score.alias("avg_score"),
            change.alias("change"),
        )
    )
