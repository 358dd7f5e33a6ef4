"""Predict customer churn from purchase recency, frequency and tenure.

Training labels come from applying the churn rule at several historical cutoffs, one lookback period apart. All
their outcomes are known by the actual cutoff, so no data from the prediction period leaks into training.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, exp, explode, lit, log1p, when

from cartloom.customers.churn import ChurnRule
from cartloom.entities import PERSON_ID_COL
from cartloom.models.linear import LinearModel
from cartloom.models.saved import SavedModel

TRAINING_SNAPSHOTS = 3
RECENCY_DAYS = 90
# Smoothing prior added to the observed span, so the purchase rate is defined even for a single purchase.
PRIOR_SPAN_DAYS = 60

_CHURN_MODEL = LinearModel(
    [
        "years_quiet",
        "log_quiet",
        "log_tenure",
        "log_visits",
        "log_recent_visits",
        "log_missed_visits",
    ],
    classify=True,
    fallback=0.5,
)


def train(purchase_days: DataFrame, rule: ChurnRule, path: str) -> None:
    """Train and save the churn model using purchase days before the rule's cutoff."""
    lookback = dt.timedelta(days=rule.lookback_days)
    cutoffs = [
        rule.cutoff_date - lookback * lag for lag in range(1, TRAINING_SNAPSHOTS + 1)
    ]
    snapshots = _snapshots(
        purchase_days.filter(col("day") < lit(rule.cutoff_date)), cutoffs
    )
    is_retained = col("days_to_return") < rule.lookback_days
    with SavedModel.create(purchase_days.sparkSession, path) as model:
        _CHURN_MODEL.learn(
            model, snapshots.withColumn("label", when(is_retained, 0).otherwise(1))
        )


def predict(purchase_days: DataFrame, rule: ChurnRule, path: str) -> DataFrame:
    """Return ``churn_probability`` as of the cutoff and the actual ``churned`` label for each existing customer."""
    model = SavedModel.newest(purchase_days.sparkSession, path)
    return _CHURN_MODEL.apply(
        model, _snapshots(purchase_days, [rule.cutoff_date])
    ).select(
        PERSON_ID_COL,
        col("days_to_return").isNull().cast("int").alias("churned"),
        col("prediction").alias("churn_probability"),
    )


def _snapshots(purchase_days: DataFrame, cutoffs: Sequence[dt.date]) -> DataFrame:
    """Compute point-in-time features and days to next purchase for each cutoff and customer with a prior purchase."""
    age_days = when(col("day") < col("cutoff"), datediff("cutoff", "day"))
    recency = F.min(age_days)
    tenure = F.max(age_days)
    frequency = count(age_days)
    return (
        purchase_days.withColumn("cutoff", explode(lit(list(cutoffs))))
        .groupBy(PERSON_ID_COL, "cutoff")
        .agg(
            (recency / 365).alias("years_quiet"),
            log1p(recency).alias("log_quiet"),
            log1p(tenure).alias("log_tenure"),
            log1p(frequency).alias("log_visits"),
            log1p(F.sum(exp(-age_days / RECENCY_DAYS))).alias("log_recent_visits"),
            log1p(recency * frequency / (tenure - recency + PRIOR_SPAN_DAYS)).alias(
                "log_missed_visits"
            ),
            F.min(when(age_days.isNull(), datediff("day", "cutoff"))).alias(
                "days_to_return"
            ),
        )
        .filter(col("log_quiet").isNotNull())
    )
