"""Predict low review scores at delivery time from delivery delays and product review history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, datediff, log1p

from cartloom.entities import (
    DELIVERED_AT_COL,
    ESTIMATED_DELIVERY_COL,
    PURCHASED_AT_COL,
    get_order_products,
    has_low_score,
    has_valid_score,
)
from cartloom.functions.times import days_between
from cartloom.models.linear import TargetEncoder, LinearModel, clip
from cartloom.models.saved import SavedModel
from cartloom.operators.frames import deduplicate_by_key, filter_not_null
from cartloom.operators.joins import skew_join
from cartloom.session import checkpoint

_PRODUCT_ENCODER = TargetEncoder("product_id")
_RISK_MODEL = LinearModel(
    ["is_late", "days_late", "log_days", "product_risk"], classify=True, fallback=0.5
)


def build_delivery_features(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Build one feature row per delivered order. ``is_low`` indicates whether any review scored it 1 or 2."""
    delivered = filter_not_null(
        deduplicate_by_key(
            orders,
            "order_id",
            PURCHASED_AT_COL,
            DELIVERED_AT_COL,
            ESTIMATED_DELIVERY_COL,
        ),
        PURCHASED_AT_COL,
        DELIVERED_AT_COL,
    )
    labels = (
        reviews.filter(has_valid_score())
        .groupBy("order_id")
        .agg(F.max(has_low_score().cast("int")).alias("is_low"))
    )
    delay = datediff(DELIVERED_AT_COL, ESTIMATED_DELIVERY_COL)
    return delivered.join(labels, "order_id", "left").select(
        "order_id",
        PURCHASED_AT_COL,
        "is_low",
        (delay > 0).cast("int").alias("is_late"),
        clip(delay, 0, 10).alias("days_late"),
        log1p(clip(days_between(PURCHASED_AT_COL, DELIVERED_AT_COL), 0.0, 365.0)).alias(
            "log_days"
        ),
    )


def train(deliveries: DataFrame, items: DataFrame, path: str) -> None:
    """Train the risk model on reviewed deliveries and save it."""
    train_df = filter_not_null(deliveries, "is_low").withColumn("label", col("is_low"))
    order_products = checkpoint(
        skew_join(
            get_order_products(items), train_df.select("order_id", "label"), "order_id"
        )
    )
    with SavedModel.create(deliveries.sparkSession, path) as model:
        _RISK_MODEL.learn(
            model,
            _with_product_risk(train_df, _PRODUCT_ENCODER.learn(model, order_products)),
        )


def predict(deliveries: DataFrame, items: DataFrame, path: str) -> DataFrame:
    """Predict each delivery's ``low_probability`` with the saved model, without using its reviews as features."""
    model = SavedModel.newest(deliveries.sparkSession, path)
    order_products = get_order_products(
        skew_join(items, deliveries.select("order_id"), "order_id", "left_semi")
    )
    scored = _RISK_MODEL.apply(
        model,
        _with_product_risk(deliveries, _PRODUCT_ENCODER.apply(model, order_products)),
    )
    return scored.select(
        "order_id", "is_low", col("prediction").alias("low_probability")
    )


def _with_product_risk(orders: DataFrame, order_products: DataFrame) -> DataFrame:
    risks = order_products.groupBy("order_id").agg(
        avg(_PRODUCT_ENCODER.name).alias("product_risk")
    )
    return orders.join(risks, "order_id", "left")
