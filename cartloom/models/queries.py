"""Model queries over a directory of tables. Each trains on historical data and scores unseen data."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cartloom.customers.churn import ChurnRule
from cartloom.entities import PURCHASED_AT_COL, get_purchase_days
from cartloom.functions.times import midnight
from cartloom.models import (
    categories,
    churn_risk,
    comments,
    demand,
    recommendations,
    review_risk,
    segments,
    shipping,
)
from cartloom.models.evaluation import compute_calibration, backtest_forecast
from cartloom.sales.rollups import compute_daily_totals
from cartloom.session import checkpoint, materialize, resolve_output_path
from cartloom.sources.store import replace_table
from cartloom.sources.tables import Shop

TRAIN_BEFORE = dt.date(2018, 6, 1)
FORECAST_FROM = dt.date(2018, 8, 1)


def churn_prediction(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rule: ChurnRule = ChurnRule(),
) -> DataFrame:
    """Predict each existing buyer's churn probability as of the churn cutoff."""
    shop = Shop(spark, data_dir)
    path = resolve_output_path(spark, output_dir, "churn_model")
    purchase_days = checkpoint(get_purchase_days(shop.customers, shop.orders))
    churn_risk.train(purchase_days, rule, path)
    return churn_risk.predict(purchase_days, rule, path)


def churn_prediction_calibration(
    spark: SparkSession, data_dir: str, rule: ChurnRule = ChurnRule()
) -> DataFrame:
    """Compare predicted and observed churn per probability band, to validate the model for campaign budgeting."""
    return compute_calibration(
        churn_prediction(spark, data_dir, rule=rule), "churned", "churn_probability"
    )


def low_review_prediction(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    train_before: dt.date = TRAIN_BEFORE,
) -> DataFrame:
    """Predict the probability of a low review score for each recent delivery, so support can intervene."""
    shop = Shop(spark, data_dir)
    path = resolve_output_path(spark, output_dir, "low_review_model")
    deliveries = materialize(
        review_risk.build_delivery_features(shop.orders, shop.reviews)
    )
    is_train = col(PURCHASED_AT_COL) < midnight(train_before)
    review_risk.train(deliveries.filter(is_train), shop.items, path)
    return review_risk.predict(deliveries.filter(~is_train), shop.items, path)


def comment_score_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    train_before: dt.date = TRAIN_BEFORE,
) -> DataFrame:
    """Predict each recent comment's review score from its text, to fill missing scores and detect mismatches."""
    path = resolve_output_path(spark, output_dir, "comment_score_model")
    comments_df = comments.comments(Shop(spark, data_dir).reviews)
    is_train = col("review_creation_date") < midnight(train_before)
    comments.train_score_model(comments_df.filter(is_train), path)
    return comments.predict_scores(comments_df.filter(~is_train), path)


def freight_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    train_before: dt.date = TRAIN_BEFORE,
) -> DataFrame:
    """Predict each recent item's freight cost from its size and destination."""
    shop = Shop(spark, data_dir)
    path = resolve_output_path(spark, output_dir, "freight_model")
    parcels = materialize(
        shipping.build_parcel_features(
            shop.items, shop.products, shop.orders, shop.customers
        )
    )
    shipping.train_freight(parcels, train_before, path)
    return shipping.predict_freight(
        parcels.filter(col("shipping_limit_date") >= midnight(train_before)), path
    )


def delivery_time_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    train_before: dt.date = TRAIN_BEFORE,
) -> DataFrame:
    """Predict each recent order's delivery time in days, using features known at purchase time."""
    shop = Shop(spark, data_dir)
    path = resolve_output_path(spark, output_dir, "delivery_time_model")
    shipments = materialize(
        shipping.build_shipment_features(shop.orders, shop.customers, shop.items)
    )
    shipping.train_delivery_time(shipments, train_before, path)
    return shipping.predict_delivery_time(
        shipments.filter(col(PURCHASED_AT_COL) >= midnight(train_before)), path
    )


def category_imputation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each product's category from its measurements, to impute missing values and detect wrong ones."""
    products = Shop(spark, data_dir).products
    path = resolve_output_path(spark, output_dir, "category_model")
    categories.train(products, path)
    return categories.predict(products, path)


def customer_segments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rule: ChurnRule = ChurnRule(),
) -> DataFrame:
    """Cluster buyers into five segments by recency, frequency and monetary value (RFM)."""
    shop = Shop(spark, data_dir)
    path = resolve_output_path(spark, output_dir, "segment_model")
    rfm_df = checkpoint(
        segments.buyers(shop.customers, shop.orders, shop.items, rule.as_of)
    )
    segments.train(rfm_df, path)
    return segments.place(rfm_df, path)


def product_recommendations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    train_before: dt.date = TRAIN_BEFORE,
) -> DataFrame:
    """Write ten recommendations per buyer, excluding products they have already purchased."""
    shop = Shop(spark, data_dir)
    purchased = recommendations.get_purchased_products(
        shop.customers, shop.orders, shop.items, train_before
    )
    return replace_table(
        recommendations.recommend(purchased),
        resolve_output_path(spark, output_dir, "recommendations"),
    )


def category_demand_forecast(
    spark: SparkSession, data_dir: str, train_before: dt.date = FORECAST_FROM
) -> DataFrame:
    """Forecast daily units per category for the next four weeks."""
    shop = Shop(spark, data_dir)
    return demand.forecast(
        compute_daily_totals(shop.items, shop.orders, shop.products), train_before
    )


def category_demand_backtest(
    spark: SparkSession, data_dir: str, train_before: dt.date = FORECAST_FROM
) -> DataFrame:
    """Backtest the last three demand forecasts per category against a baseline that repeats the previous week."""
    shop = Shop(spark, data_dir)
    return backtest_forecast(
        compute_daily_totals(shop.items, shop.orders, shop.products), train_before
    )


def complaint_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract recurring topics from low-scored comments, with each topic's weight per category."""
    shop = Shop(spark, data_dir)
    return comments.extract_complaint_topics(shop.reviews, shop.items, shop.products)
