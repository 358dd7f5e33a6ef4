"""Buyer segmentation using k-means on log-transformed, standardized recency, frequency and monetary value (RFM)."""

from __future__ import annotations

import datetime as dt
import sys

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, col, least, lit, log1p, stddev_pop, struct

from cartloom.customers.profiles import compute_rfm_metrics
from cartloom.functions.amounts import is_finite
from cartloom.models.saved import SavedModel
from cartloom.session import run_concurrently

FEATURE_COLUMNS = ("recency_days", "frequency", "monetary")


def buyers(
    customers: DataFrame, orders: DataFrame, items: DataFrame, as_of: dt.date
) -> DataFrame:
    """Compute RFM metrics per buyer. Only finite, positive prices count toward monetary value."""
    price = col("price")
    return compute_rfm_metrics(
        customers, orders, items.filter(is_finite(price) & (price > 0)), price, as_of
    )


def train(
    rfm_df: DataFrame, path: str, num_segments: int = 5, num_runs: int = 3
) -> None:
    """Save scaling statistics and the lowest-cost of several k-means fits, as one may end in a local optimum."""
    spark = rfm_df.sparkSession
    scaling_stats = [
        struct(avg(_log_transform(name)), stddev_pop(_log_transform(name))).alias(name)
        for name in FEATURE_COLUMNS
    ]
    with SavedModel.create(spark, path) as model:
        if rfm_df.isEmpty():
            return
        model.put("scaling", rfm_df.agg(*scaling_stats))
        train_df = _with_feature_vector(model, rfm_df)
        fits = run_concurrently(
            spark,
            lambda seed: KMeans(k=num_segments, seed=seed, tol=0.005).fit(train_df),
            range(num_runs),
        )
        min(fits, key=lambda fit: fit.summary.trainingCost).save(model.path("centers"))


def place(rfm_df: DataFrame, path: str) -> DataFrame:
    """Assign each buyer the ``segment`` of the nearest saved centroid, including buyers unseen in training."""
    model = SavedModel.newest(rfm_df.sparkSession, path)
    if not model.has("centers"):
        return rfm_df.withColumn("segment", lit(0))
    clustered = KMeansModel.load(model.path("centers")).transform(
        _with_feature_vector(model, rfm_df)
    )
    return clustered.select(*rfm_df.columns, col("prediction").alias("segment"))


def _log_transform(col_name: str) -> Column:
    return log1p(least(col(col_name), lit(sys.float_info.max)))


def _with_feature_vector(model: SavedModel, rfm_df: DataFrame) -> DataFrame:
    scaling_stats = model.get("scaling").first().asDict()
    standardized = [
        (_log_transform(name) - mean) / stddev if stddev else lit(0.0)
        for name, (mean, stddev) in scaling_stats.items()
    ]
    return rfm_df.withColumn("features", array_to_vector(array(*standardized)))
