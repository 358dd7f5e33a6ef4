"""Seller ratings at purchase time under each strategy for joining an order's ratings to its sellers."""

import pytest
from pyspark.sql.functions import col, lit, make_dt_interval

from cartloom.reviews.queries import seller_rating_at_purchase
from cartloom.reviews.reputation import rating_at_purchase
from cartloom.schemas import ORDERS
from cartloom.sources.tables import Shop
from tests.building import parse_timestamp, make_dataframe, rows
from tests.comparing import assert_matches_reference_sql, assert_same_rows


@pytest.mark.parametrize("few_answers", [0, 1000])
def test_result_is_independent_of_join_strategy(spark, odd_shop, few_answers):
    shop = Shop(spark, odd_shop)
    result = rating_at_purchase(shop.items, shop.orders, shop.reviews, few_answers)
    assert_matches_reference_sql(result, seller_rating_at_purchase, odd_shop)


def test_order_with_many_sellers_and_ratings_avoids_join_explosion(spark):
    """Joining every rating to every seller would produce ten billion rows."""
    base_df = spark.range(100_000).withColumns(
        {"order_id": lit("o1"), "name": col("id").cast("string")}
    )
    answered_at = lit("2018-01-01").cast("timestamp_ntz") + make_dt_interval(
        secs=col("id")
    )
    reviews = base_df.withColumns(
        {
            "review_id": col("name"),
            "review_score": lit(4),
            "review_answer_timestamp": answered_at,
        }
    )
    orders = make_dataframe(
        spark,
        ORDERS,
        rows(
            "order_id order_purchase_timestamp",
            ("o1", parse_timestamp("2018-01-01 01:00")),
        ),
    )
    result = rating_at_purchase(
        base_df.withColumnRenamed("name", "seller_id"), orders, reviews
    )
    assert_same_rows(
        result.groupBy("rating_count", "avg_score").count(), [(3600, 4.0, 100_000)]
    )
