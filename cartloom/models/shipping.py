"""Freight cost and delivery time models.

Both are fitted on a log scale, which makes destination and size effects multiplicative and dampens outliers.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, log1p, when

from cartloom.entities import (
    DELIVERED_AT_COL,
    ESTIMATED_DELIVERY_COL,
    PURCHASED_AT_COL,
    with_state,
)
from cartloom.functions.amounts import is_finite
from cartloom.functions.times import days_between, midnight
from cartloom.models.linear import TargetEncoder, LinearModel, clip, from_log_scale
from cartloom.models.saved import SavedModel
from cartloom.operators.frames import deduplicate_by_key, filter_not_null
from cartloom.operators.joins import lookup

# Volumetric weight divisor: carriers bill bulky parcels at one kilogram per 6,000 cubic centimetres.
CM3_PER_KG = 6000

_STATE_ENCODER = TargetEncoder("customer_state")
_SELLER_ENCODER = TargetEncoder("seller_id")
_FREIGHT_MODEL = LinearModel(
    ["log_kg", "log_charged_kg", "log_charged_kg_squared", _STATE_ENCODER.name]
)
_DELIVERY_TIME_MODEL = LinearModel(
    ["log_promised_days", _STATE_ENCODER.name, _SELLER_ENCODER.name]
)


def build_parcel_features(
    items: DataFrame, products: DataFrame, orders: DataFrame, customers: DataFrame
) -> DataFrame:
    """Add weight, chargeable weight and destination features to each item. Unknown values are null."""
    dimension_cols = ("product_length_cm", "product_height_cm", "product_width_cm")
    length, height, width, grams = (
        when(col(name) > 0, col(name).cast("double"))
        for name in (*dimension_cols, "product_weight_g")
    )
    log_charged_kg = log1p(greatest(grams / 1000, length * height * width / CM3_PER_KG))
    weight_features = deduplicate_by_key(
        products, "product_id", "product_weight_g", *dimension_cols
    ).select(
        "product_id",
        log1p(grams / 1000).alias("log_kg"),
        log_charged_kg.alias("log_charged_kg"),
        (log_charged_kg * log_charged_kg).alias("log_charged_kg_squared"),
    )
    destinations = with_state(
        deduplicate_by_key(orders, "order_id", "customer_id"), customers
    ).drop("customer_id")
    return lookup(
        lookup(items.drop("seller_id", "price"), weight_features, "product_id"),
        destinations,
        "order_id",
    )


def train_freight(parcels: DataFrame, train_before: dt.date, path: str) -> None:
    """Train on parcels due before the cutoff. Free shipping is excluded because it does not reflect carrier rates."""
    freight = col("freight_value")
    paid_parcels = parcels.filter(
        (col("shipping_limit_date") < midnight(train_before))
        & is_finite(freight)
        & (freight > 0)
    )
    with SavedModel.create(parcels.sparkSession, path) as model:
        _FREIGHT_MODEL.learn(
            model,
            _STATE_ENCODER.learn(
                model, paid_parcels.withColumn("label", log1p(freight))
            ),
        )


def predict_freight(parcels: DataFrame, path: str) -> DataFrame:
    """Return each parcel's ``predicted_freight`` from the saved model, along with its actual freight charge."""
    model = SavedModel.newest(parcels.sparkSession, path)
    return _FREIGHT_MODEL.apply(model, _STATE_ENCODER.apply(model, parcels)).select(
        "order_id",
        "order_item_id",
        "product_id",
        "freight_value",
        from_log_scale("prediction").alias("predicted_freight"),
    )


def build_shipment_features(
    orders: DataFrame, customers: DataFrame, items: DataFrame
) -> DataFrame:
    """Build one row per order with the features known at purchase time, plus ``actual_days`` if delivered."""
    delivery_days = days_between(PURCHASED_AT_COL, DELIVERED_AT_COL)
    placed_orders = filter_not_null(
        deduplicate_by_key(
            orders,
            "order_id",
            "customer_id",
            PURCHASED_AT_COL,
            DELIVERED_AT_COL,
            ESTIMATED_DELIVERY_COL,
        ),
        PURCHASED_AT_COL,
    )
    return with_state(
        placed_orders.join(
            deduplicate_by_key(items, "order_id", "seller_id"), "order_id", "left"
        ),
        customers,
    ).select(
        "order_id",
        "customer_state",
        "seller_id",
        PURCHASED_AT_COL,
        DELIVERED_AT_COL,
        log1p(
            clip(days_between(PURCHASED_AT_COL, ESTIMATED_DELIVERY_COL), 0.0, 365.0)
        ).alias("log_promised_days"),
        when(delivery_days >= 0, delivery_days).alias("actual_days"),
    )


def train_delivery_time(shipments: DataFrame, train_before: dt.date, path: str) -> None:
    """Train on orders delivered before the cutoff."""
    delivered = filter_not_null(shipments, "actual_days").filter(
        col(DELIVERED_AT_COL) < midnight(train_before)
    )
    train_df = delivered.withColumn("label", log1p("actual_days"))
    with SavedModel.create(shipments.sparkSession, path) as model:
        _DELIVERY_TIME_MODEL.learn(
            model, _SELLER_ENCODER.learn(model, _STATE_ENCODER.learn(model, train_df))
        )


def predict_delivery_time(shipments: DataFrame, path: str) -> DataFrame:
    """Return each order's ``predicted_days`` from the saved model, using promised days, destination and seller."""
    model = SavedModel.newest(shipments.sparkSession, path)
    scored = _DELIVERY_TIME_MODEL.apply(
        model, _SELLER_ENCODER.apply(model, _STATE_ENCODER.apply(model, shipments))
    )
    return scored.select(
        "order_id", "actual_days", from_log_scale("prediction").alias("predicted_days")
    )
