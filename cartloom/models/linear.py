"""Linear and logistic regression that handle missing features, unseen IDs and insufficient training data.

The target column is ``label``. IDs such as products or sellers use smoothed target encoding. The encoding
statistics are stored in tables, so they scale to any cardinality.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    expm1,
    lit,
    try_divide,
    when,
    zeroifnull,
)

from cartloom.models.saved import SavedModel
from cartloom.operators.frames import filter_not_null
from cartloom.operators.joins import lookup
from cartloom.session import checkpoint

# Just enough regularization to keep the fit solvable with constant or collinear features.
_RIDGE_PENALTY = 1e-4


@dataclass(frozen=True)
class TargetEncoder:
    """Encode ``key`` as its mean label's deviation from the global mean, smoothed by ``prior`` pseudo-counts."""

    key: str
    prior: int = 20

    @property
    def name(self) -> str:
        return f"{self.key}_effect"

    def learn(self, model: SavedModel, train_df: DataFrame) -> DataFrame:
        """Save per-key label statistics and add the leave-one-out encoding to ``train_df``."""
        model.put(
            self.name,
            train_df.groupBy(self.key).agg(
                F.sum("label").alias("_sum"), F.count("*").alias("_n")
            ),
        )
        return self._add(model, train_df, col("label"), 1)

    def apply(self, model: SavedModel, df: DataFrame) -> DataFrame:
        """Add the saved encoding to ``df``. Null and unseen keys are encoded as 0."""
        return self._add(model, df, lit(0), 0)

    def _add(
        self,
        model: SavedModel,
        df: DataFrame,
        excluded_label: Column,
        excluded_count: int,
    ) -> DataFrame:
        stats = model.get(self.name)
        global_mean = stats.agg(try_divide(F.sum("_sum"), F.sum("_n"))).scalar()
        count = col("_n") - excluded_count
        effect = (col("_sum") - excluded_label - count * global_mean) / (
            count + self.prior
        )
        return (
            lookup(df, stats, self.key)
            .withColumn(self.name, zeroifnull(effect))
            .drop("_sum", "_n")
        )


@dataclass(frozen=True)
class LinearModel:
    """Linear regression on numeric ``features``, or logistic regression on 0/1 labels if ``classify`` is set.

    Missing features are imputed with their training mean. If the label is constant, the model predicts that
    value; if there are no labels, it predicts ``fallback``.
    """

    features: Sequence[str]
    classify: bool = False
    fallback: float = 0.0

    def learn(self, model: SavedModel, train_df: DataFrame) -> None:
        columns = ("label", *self.features)
        train_df = checkpoint(
            filter_not_null(train_df, "label").select(
                *[col(name).cast("double") for name in columns]
            )
        )
        label_varies = (F.min("label") < F.max("label")).alias("varies")
        model.put(
            "means",
            train_df.agg(label_varies, *[avg(name).alias(name) for name in columns]),
        )
        means = model.get("means").first()
        if means.varies:
            # Solving the normal equations takes one pass over the data, or a few for logistic regression.
            family = "binomial" if self.classify else "gaussian"
            estimator = GeneralizedLinearRegression(
                family=family, regParam=_RIDGE_PENALTY, tol=1e-3
            )
            estimator.fit(self._vectorized(train_df, means)).save(
                model.path("estimator")
            )

    def apply(self, model: SavedModel, df: DataFrame) -> DataFrame:
        """Add the saved model's ``prediction``: the regression value or the positive-class probability."""
        means = model.get("means").first()
        if not means.varies:
            return df.withColumn(
                "prediction", lit(self.fallback if means.label is None else means.label)
            )
        estimator = GeneralizedLinearRegressionModel.load(model.path("estimator"))
        return estimator.transform(self._vectorized(df, means)).select(
            *df.columns, "prediction"
        )

    def _vectorized(self, df: DataFrame, means: Row) -> DataFrame:
        imputed = [
            coalesce(col(name).cast("double"), lit(means[name] or 0.0))
            for name in self.features
        ]
        return df.withColumn("features", array_to_vector(array(*imputed)))


def clip(value: Column, lower: float, upper: float) -> Column:
    """Clip ``value`` to ``[lower, upper]``. Unlike ``least`` and ``greatest``, this preserves nulls."""
    return when(value < lower, lower).when(value > upper, upper).otherwise(value)


def from_log_scale(prediction_col: str) -> Column:
    """Invert ``log1p``, clipping the input so the result is finite and non-negative."""
    return expm1(clip(col(prediction_col), 0.0, 700.0))
