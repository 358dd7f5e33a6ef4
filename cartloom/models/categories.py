"""Predict product categories with Gaussian naive Bayes on log-transformed numeric features.

Products are assigned to folds by id hash, and each fold is scored by a model trained on the other folds, so an
incorrect label cannot leak into its own prediction. The sufficient statistics are additive, so all models are
trained in one pass over the products. Missing features are omitted from the likelihood.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_remove,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    lit,
    log,
    log1p,
    pmod,
    sequence,
    struct,
    transform,
    xxhash64,
    zeroifnull,
)

from cartloom.entities import CATEGORY_COL
from cartloom.models.saved import SavedModel
from cartloom.operators.frames import deduplicate_by_key, filter_not_null
from cartloom.operators.joins import lookup, skew_join
from cartloom.schemas import INT, PRODUCTS
from cartloom.session import checkpoint

NUM_FOLDS = 5
FEATURE_COLUMNS = tuple(
    field.name for field in PRODUCTS.schema if field.dataType == INT
)

_MIN_VARIANCE = 1e-3
_CATEGORIES_PER_ROW = 1000


def train(products: DataFrame, path: str) -> None:
    """Fit and save each fold's category counts, feature means and pooled within-category variances."""
    moments = {
        f"{name}_{power}": F.pow(name, power)
        for name in FEATURE_COLUMNS
        for power in range(3)
    } | {"products": lit(1)}
    other_folds = array_remove(sequence(lit(0), lit(NUM_FOLDS - 1)), col("fold"))
    category_stats = checkpoint(
        filter_not_null(_build_features(products), CATEGORY_COL)
        .groupBy(CATEGORY_COL, "fold")
        .agg(*[F.sum(value).alias(name) for name, value in moments.items()])
        .withColumn("fold", explode(other_folds))
        .groupBy("fold", CATEGORY_COL)
        .agg(*[F.sum(name).alias(name) for name in moments])
    )

    fold_aggs, profile_cols = [], []
    for name in FEATURE_COLUMNS:
        count, total, sum_squares = (col(f"{name}_{power}") for power in range(3))
        variance = F.sum(sum_squares - total * total / count) / F.sum(count)
        fold_aggs.append((F.sum(total) / F.sum(count)).alias(f"{name}_usual"))
        fold_aggs.append(
            greatest(variance, lit(_MIN_VARIANCE)).alias(f"{name}_variance")
        )
        profile_cols += [
            coalesce(total / count, f"{name}_usual").alias(name),
            f"{name}_variance",
        ]

    fold_stats = category_stats.groupBy("fold").agg(
        ceil(F.count("*") / _CATEGORIES_PER_ROW).alias("shards"), *fold_aggs
    )
    shard = pmod(xxhash64(CATEGORY_COL), "shards").alias("shard")
    with SavedModel.create(products.sparkSession, path) as model:
        model.put(
            "profiles",
            lookup(category_stats, fold_stats, "fold").select(
                "fold", shard, CATEGORY_COL, "products", *profile_cols
            ),
        )


def predict(products: DataFrame, path: str) -> DataFrame:
    """Return each product's ``known_category`` and the saved model's ``predicted_category``."""
    profiles = SavedModel.newest(products.sparkSession, path).get("profiles")
    shards = profiles.groupBy("fold", "shard").agg(
        collect_list(struct("*")).alias("profiles")
    )

    def score_category(profile: Column) -> Column:
        scaled_errors = [
            F.pow(col(name) - profile[name], 2) / (2 * profile[f"{name}_variance"])
            for name in FEATURE_COLUMNS
        ]
        log_likelihood = log(profile["products"]) - sum(map(zeroifnull, scaled_errors))
        return struct(
            log_likelihood.alias("likelihood"), profile[CATEGORY_COL].alias("category")
        )

    return (
        skew_join(_build_features(products), shards, "fold", "left")
        .select(
            "product_id",
            CATEGORY_COL,
            array_max(transform("profiles", score_category)).alias("best"),
        )
        .groupBy("product_id", col(CATEGORY_COL).alias("known_category"))
        .agg(F.max("best")["category"].alias("predicted_category"))
    )


def _build_features(products: DataFrame) -> DataFrame:
    return deduplicate_by_key(
        products, "product_id", CATEGORY_COL, *FEATURE_COLUMNS
    ).select(
        "product_id",
        CATEGORY_COL,
        pmod(F.hash("product_id"), lit(NUM_FOLDS)).alias("fold"),
        *[log1p(name).alias(name) for name in FEATURE_COLUMNS],
    )
