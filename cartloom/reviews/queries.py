"""Review queries over a directory of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartloom.reviews import mart, ratings, reputation, wording
from cartloom.sources.tables import Shop


def items_with_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each item to every review of its order."""
    shop = Shop(spark, data_dir)
    return mart.join_items_with_reviews(shop.items, shop.reviews)


def reviewed_items_with_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the review mart's detail rows: each reviewed item with its product category."""
    return mart.join_product_categories(
        items_with_reviews(spark, data_dir), Shop(spark, data_dir).products
    )


def review_score_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average review score per product category."""
    shop = Shop(spark, data_dir)
    return mart.score_by_category(shop.items, shop.reviews, shop.products)


def review_score_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly review scores per category to identify declining categories."""
    shop = Shop(spark, data_dir)
    return ratings.compute_monthly_trend(shop.items, shop.reviews, shop.products)


def latest_review_per_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest valid review for each order."""
    return ratings.get_latest_review_per_order(Shop(spark, data_dir).reviews)


def product_rating_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products within their category by Bayesian average review score."""
    shop = Shop(spark, data_dir)
    return ratings.rank_products(shop.items, shop.reviews, shop.products)


def review_score_by_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate review scores by delivery delay in days."""
    shop = Shop(spark, data_dir)
    return ratings.score_by_delay(shop.orders, shop.reviews)


def seller_rating_at_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each seller's rating as of each order's purchase time."""
    shop = Shop(spark, data_dir)
    return reputation.rating_at_purchase(shop.items, shop.orders, shop.reviews)


def complaint_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the association between words in review comments and low scores."""
    return wording.complaint_words(Shop(spark, data_dir).reviews)
