"""Tests for the models, covering holdout accuracy, target leakage and edge-case inputs."""

import datetime as dt
import itertools
import random
import unicodedata
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit

from cartloom.models import categories, comments, queries, segments
from cartloom.models.recommendations import PRIOR_PURCHASES, recommend
from cartloom.models.saved import SavedModel
from cartloom.sales.rollups import compute_daily_totals
from cartloom.schemas import PRODUCTS, REVIEWS
from cartloom.sources.tables import Shop
from tests import brute_force
from tests.building import parse_timestamp, make_dataframe, read_shop, rows, write_shop
from tests.comparing import assert_same_rows, run_sql
from tests.small_shop import TABLES

SPLIT_TIMESTAMP = parse_timestamp("2018-06-01")
ORDER_TIMES_SQL = """(
    SELECT order_id, max(order_purchase_timestamp) AS bought, max(order_delivered_customer_date) AS arrived,
        CASE WHEN arrived >= bought THEN (epoch_us(arrived) - epoch_us(bought)) / 86400e6 END AS days
    FROM shop_orders WHERE order_id IS NOT NULL GROUP BY order_id
)"""

# Per model: reference SQL for the expected rows (excluding the prediction column) and the valid prediction range.
SCORED_ROWS = {
    "churn_prediction": (
        """
        SELECT customer_unique_id, CAST(max(order_purchase_timestamp) < '2018-07-30' AS INTEGER)
        FROM shop_orders JOIN shop_customers USING (customer_id)
        WHERE order_status = 'delivered' AND customer_unique_id IS NOT NULL
        GROUP BY customer_unique_id HAVING min(order_purchase_timestamp) < '2018-07-30'
        """,
        (0, 1),
    ),
    "low_review_prediction": (
        f"""
        SELECT order_id, CAST(min(review_score) FILTER (review_score BETWEEN 1 AND 5) <= 2 AS INTEGER)
        FROM {ORDER_TIMES_SQL} LEFT JOIN order_reviews USING (order_id)
        WHERE bought >= '2018-06-01' AND arrived IS NOT NULL GROUP BY order_id
        """,
        (0, 1),
    ),
    "comment_score_model": (
        """
        SELECT review_id, order_id, review_score FROM (SELECT DISTINCT * FROM order_reviews)
        WHERE review_comment_message IS NOT NULL AND review_creation_date >= '2018-06-01'
        """,
        (1, 5),
    ),
    "freight_model": (
        """
        SELECT order_id, order_item_id, product_id, freight_value FROM order_items
        WHERE shipping_limit_date >= '2018-06-01'
        """,
        (0, 1e308),
    ),
    "delivery_time_model": (
        f"SELECT order_id, days FROM {ORDER_TIMES_SQL} WHERE bought >= '2018-06-01'",
        (0, 1e308),
    ),
    "customer_segments": (
        """
        SELECT customer_unique_id, DATE '2018-08-29' - max(day), count(*), coalesce(sum(amount), 0)
        FROM (
            SELECT customer_unique_id, order_id, CAST(max(order_purchase_timestamp) AS DATE) AS day
            FROM shop_orders JOIN shop_customers USING (customer_id)
            WHERE order_status = 'delivered' AND order_id IS NOT NULL AND customer_unique_id IS NOT NULL
            GROUP BY customer_unique_id, order_id
        )
        LEFT JOIN (
            SELECT order_id, sum(price) AS amount FROM order_items WHERE isfinite(price) AND price > 0 GROUP BY ALL
        ) USING (order_id)
        WHERE day <= '2018-08-29' GROUP BY customer_unique_id
        """,
        (0, 4),
    ),
    "category_demand_forecast": (
        f"""
        WITH units AS (
            SELECT category, CAST(bought AS DATE) AS day, order_id
            FROM order_items JOIN {ORDER_TIMES_SQL} USING (order_id)
            JOIN (SELECT product_id, max(product_category_name) AS category FROM products GROUP BY ALL)
                USING (product_id)
        )
        SELECT category, day, count(order_id)
        FROM (
            SELECT category, DATE '2018-08-01' + CAST(unnest(range(28)) AS INTEGER) AS day
            FROM (SELECT DISTINCT category FROM units WHERE category IS NOT NULL AND day < '2018-08-01')
        )
        LEFT JOIN units USING (category, day) GROUP BY ALL
        """,
        (0, 1e308),
    ),
}


def area_under_curve(labels: pd.Series, scores: pd.Series) -> float:
    n_positive = (labels == 1).sum()
    return (
        (scores.rank()[labels == 1].sum() - n_positive * (n_positive + 1) / 2)
        / n_positive
        / (labels == 0).sum()
    )


@pytest.fixture(scope="module")
def tiny_shop(tmp_path_factory):
    """Write a dataset with rows to score but at most one training example."""
    comment = {
        "review_comment_message": "",
        "review_creation_date": parse_timestamp("2018-07-01"),
    }
    tables = {
        **TABLES,
        "shop_orders": [
            {**row, "order_delivered_customer_date": parse_timestamp("2018-10-01")}
            for row in TABLES["shop_orders"]
        ],
        "order_items": [
            {**row, "shipping_limit_date": SPLIT_TIMESTAMP}
            for row in TABLES["order_items"]
        ],
        "order_reviews": [
            comment,
            {
                **comment,
                "review_score": 1,
                "review_creation_date": parse_timestamp("2018-01-01"),
            },
        ],
    }
    return write_shop(tmp_path_factory.mktemp("tiny"), tables)


@pytest.mark.parametrize("shop", ["odd_shop", "tiny_shop", "empty_shop"])
@pytest.mark.parametrize("name", SCORED_ROWS)
def test_every_eligible_row_gets_prediction_in_range(request, spark, shop, name):
    data_dir, (sql, (lower_bound, upper_bound)) = (
        request.getfixturevalue(shop),
        SCORED_ROWS[name],
    )
    result = getattr(queries, name)(spark, data_dir).collect()
    assert_same_rows([row[:-1] for row in result], run_sql(data_dir, sql))
    assert all(lower_bound <= row[-1] <= upper_bound for row in result)


def drop_later_purchases(tables):
    orders = tables["shop_orders"]
    orders[:] = [
        row
        for row in orders
        if (row["order_purchase_timestamp"] or SPLIT_TIMESTAMP)
        < parse_timestamp("2018-07-30")
    ]


def get_orders_since_split(tables):
    purchase_times = (
        (row["order_id"], row["order_purchase_timestamp"])
        for row in tables["shop_orders"]
    )
    return {
        order_id
        for order_id, timestamp in purchase_times
        if timestamp and timestamp >= SPLIT_TIMESTAMP
    }


def spoil_recent_reviews(tables):
    holdout_order_ids = get_orders_since_split(tables)
    for row in tables["order_reviews"]:
        if row["order_id"] in holdout_order_ids:
            row["review_score"] = 1


def spoil_recent_comments(tables):
    for row in tables["order_reviews"]:
        if (
            row["review_score"]
            and (row["review_creation_date"] or SPLIT_TIMESTAMP) >= SPLIT_TIMESTAMP
        ):
            row["review_score"] = 6 - row["review_score"]


def spoil_recent_freight(tables):
    for row in tables["order_items"]:
        if (row["shipping_limit_date"] or SPLIT_TIMESTAMP) >= SPLIT_TIMESTAMP:
            row["freight_value"] = 999.0


def spoil_recent_deliveries(tables):
    holdout_order_ids = get_orders_since_split(tables)
    for row in tables["shop_orders"]:
        if row["order_id"] in holdout_order_ids:
            row.update(
                order_status="canceled",
                order_approved_at=None,
                order_delivered_carrier_date=None,
            )
            row["order_delivered_customer_date"] = parse_timestamp("2020-01-01")


@pytest.mark.parametrize(
    "name, spoil",
    [
        ("churn_prediction", drop_later_purchases),
        ("low_review_prediction", spoil_recent_reviews),
        ("comment_score_model", spoil_recent_comments),
        ("freight_model", spoil_recent_freight),
        ("delivery_time_model", spoil_recent_deliveries),
    ],
)
def test_predictions_have_no_target_leakage(spark, medium_shop, tmp_path, name, spoil):
    tables = read_shop(medium_shop)
    spoil(tables)
    original_df, perturbed_df = (
        getattr(queries, name)(spark, shop)
        for shop in (medium_shop, write_shop(tmp_path, tables))
    )
    *key_cols, _, pred_col = original_df.columns
    predictions = [
        df.orderBy(*key_cols, pred_col).toPandas()[pred_col]
        for df in (original_df, perturbed_df)
    ]
    np.testing.assert_allclose(*predictions, rtol=1e-6)


def test_churn_prediction_meets_auc_threshold(spark, large_shop):
    result = queries.churn_prediction(spark, large_shop).toPandas()
    assert area_under_curve(result.churned, result.churn_probability) >= 0.8


def test_low_review_prediction_meets_auc_threshold(spark, large_shop):
    result = queries.low_review_prediction(spark, large_shop).toPandas().dropna()
    assert area_under_curve(result.is_low, result.low_probability) >= 0.6


def test_comment_score_model_beats_mean_baseline(spark, large_shop):
    [(mean,)] = run_sql(
        large_shop,
        """
        SELECT avg(review_score) FROM (SELECT DISTINCT * FROM order_reviews)
        WHERE review_comment_message IS NOT NULL AND review_creation_date < '2018-06-01'
            AND review_score BETWEEN 1 AND 5
        """,
    )
    result = (
        queries.comment_score_model(spark, large_shop)
        .where("review_score BETWEEN 1 AND 5")
        .toPandas()
    )
    rmses = [
        np.sqrt(((result.review_score - pred) ** 2).mean())
        for pred in (result.predicted_score, mean)
    ]
    assert rmses[0] / rmses[1] <= 0.75


def test_freight_model_beats_median_baseline(spark, large_shop):
    training_rows_sql = (
        "order_items WHERE shipping_limit_date < '2018-06-01' AND freight_value >= 0"
    )
    [(median,)] = run_sql(
        large_shop, f"SELECT median(freight_value) FROM {training_rows_sql}"
    )
    result = (
        queries.freight_model(spark, large_shop).where("freight_value >= 0").toPandas()
    )
    maes = [
        (result.freight_value - pred).abs().mean()
        for pred in (result.predicted_freight, median)
    ]
    assert maes[0] / maes[1] <= 0.6


def test_delivery_time_model_beats_median_baseline(spark, large_shop):
    [(median,)] = run_sql(
        large_shop,
        f"SELECT median(days) FROM {ORDER_TIMES_SQL} WHERE arrived < '2018-06-01'",
    )
    result = queries.delivery_time_model(spark, large_shop).toPandas().dropna()
    maes = [
        (result.actual_days - pred).abs().mean()
        for pred in (result.predicted_days, median)
    ]
    assert maes[0] / maes[1] <= 0.8


def test_category_imputation_beats_majority_class_baseline(spark, large_shop):
    result = (
        queries.category_imputation(spark, large_shop)
        .toPandas()
        .dropna(subset="known_category")
    )
    baseline_accuracy = result.known_category.value_counts(normalize=True).max()
    assert (
        result.known_category == result.predicted_category
    ).mean() - baseline_accuracy >= 0.3


def test_demand_forecast_beats_seasonal_naive_baseline(spark, large_shop):
    shop = Shop(spark, large_shop)
    daily_units = Counter(
        {
            row[:2]: row.units
            for row in compute_daily_totals(
                shop.items, shop.orders, shop.products
            ).collect()
        }
    )
    abs_errors = np.zeros(2)
    for category, day, actual, forecast in queries.category_demand_forecast(
        spark, large_shop
    ).collect():
        baseline_day = day - dt.timedelta(weeks=(day.day - 1) // 7 + 1)
        abs_errors += abs(actual - forecast), abs(
            actual - daily_units[category, baseline_day]
        )
    assert abs_errors[0] / abs_errors[1] <= 0.95


def test_segments_are_compact_and_saved_model_reproduces_assignments(
    spark, large_shop, tmp_path
):
    segments_df = queries.customer_segments(spark, large_shop, str(tmp_path))
    result = segments_df.toPandas()
    features = np.log1p(result[list(segments.FEATURE_COLUMNS)].to_numpy(float))
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [features[result.segment == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == result.segment).mean() >= 0.97
    assert ((features - centroids[result.segment]) ** 2).sum() / (
        features**2
    ).sum() <= 0.36

    repeat_buyers_df = segments_df.where("frequency > 2")
    assert_same_rows(
        segments.place(repeat_buyers_df.drop("segment"), f"{tmp_path}/segment_model"),
        repeat_buyers_df,
    )


@pytest.mark.parametrize("shop", ["large_shop", "odd_shop", "tiny_shop", "empty_shop"])
def test_recommendations_are_complete_exclude_purchased_and_beat_best_sellers(
    request, spark, shop
):
    data_dir = request.getfixturevalue(shop)
    train_purchases = defaultdict(set)
    holdout_purchases = defaultdict(set)
    recs_by_customer = defaultdict(dict)
    for customer, history in brute_force.purchases(read_shop(data_dir)).items():
        for timestamp, _, products in history:
            (train_purchases if timestamp < SPLIT_TIMESTAMP else holdout_purchases)[
                customer
            ] |= products
    buyer_counts = Counter(
        product for products in train_purchases.values() for product in products
    )
    best_sellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    for customer, rank, product in queries.product_recommendations(
        spark, data_dir
    ).collect():
        recs_by_customer[customer][rank] = product

    hits = baseline_hits = 0
    for customer, products in train_purchases.items():
        baseline = [
            product
            for product in best_sellers[: len(products) + 10]
            if products and product not in products
        ][:10]
        recs = recs_by_customer.pop(customer, {})
        assert sorted(recs) == list(range(1, len(baseline) + 1)) and len(
            set(recs.values())
        ) == len(baseline)
        assert all(
            product in buyer_counts and product not in products
            for product in recs.values()
        )
        hits += not holdout_purchases[customer].isdisjoint(recs.values())
        baseline_hits += not holdout_purchases[customer].isdisjoint(baseline)
    assert not recs_by_customer
    assert shop != "large_shop" or hits > baseline_hits


def test_recommends_remaining_products_when_customer_bought_nearly_all(spark):
    reseller_df = spark.range(9000).select(
        lit("reseller").alias("customer_unique_id"), col("id").alias("product_id")
    )
    other_customer_df = spark.range(8995, 9003).select(
        lit("other").alias("customer_unique_id"), "id"
    )
    purchases_df = reseller_df.union(other_customer_df)
    result = recommend(purchases_df).where("customer_unique_id = 'reseller'")
    assert_same_rows(
        result, [("reseller", 1, 9000), ("reseller", 2, 9001), ("reseller", 3, 9002)]
    )


def test_large_overlapping_purchase_histories_avoid_pair_explosion(spark):
    """The two customers have more than a billion product pairs in common."""
    first_df, second_df = (
        spark.range(start, start + 50_000).select(
            lit(name).alias("customer_unique_id"), "id"
        )
        for start, name in enumerate(["first", "second"])
    )
    purchases_df = first_df.union(second_df).withColumnRenamed("id", "product_id")
    assert_same_rows(recommend(purchases_df), [("first", 1, 50_000), ("second", 1, 0)])


def test_recommendations_match_brute_force_scoring(spark):
    rng = random.Random(1)
    purchases = {
        (f"u{rng.randrange(25)}", int(rng.triangular(0, 60, 0))) for _ in range(300)
    }
    group_by_product = {
        product: rng.choice(["a", "a", "b", "c", None]) for product in range(60)
    }
    buyer_counts = Counter(product for _, product in purchases)
    group_sales = Counter(group_by_product[product] for _, product in purchases)
    purchase_counts = Counter(
        (customer, group_by_product[product]) for customer, product in purchases
    )
    expected = []
    for customer in {customer for customer, _ in purchases}:
        affinities = {
            group: purchase_counts[customer, group] / group_sales[group]
            + PRIOR_PURCHASES / len(purchases)
            for group in group_sales
        }
        ranked = sorted(
            (-count * affinities[group_by_product[product]], product)
            for product, count in buyer_counts.items()
        )
        candidates = [
            product for _, product in ranked if (customer, product) not in purchases
        ]
        expected += [
            (customer, rank, product) for rank, product in enumerate(candidates[:3], 1)
        ]
    groups_df = spark.createDataFrame(
        list(group_by_product.items()), "product_id long, group string"
    )
    result = recommend(
        spark.createDataFrame(
            list(purchases), "customer_unique_id string, product_id long"
        ),
        3,
        groups_df,
    )
    assert_same_rows(result, expected)


def test_category_prediction_excludes_own_label(spark, tmp_path):
    product_rows = [(f"p{i}", f"only p{i}", 2**i) for i in range(20)]
    products_df = make_dataframe(
        spark,
        PRODUCTS,
        rows("product_id product_category_name product_weight_g", *product_rows),
    )
    categories.train(products_df, str(tmp_path))
    result = categories.predict(products_df, str(tmp_path)).collect()
    assert len(result) == 20 and all(
        row.predicted_category not in (None, row.known_category) for row in result
    )


def test_category_imputation_assigns_known_category_to_every_product(spark, any_shop):
    known_categories = run_sql(
        any_shop,
        "SELECT product_id, max(product_category_name) FROM products WHERE product_id NOT NULL GROUP BY ALL",
    )
    result = queries.category_imputation(spark, any_shop).collect()
    assert_same_rows([row[:2] for row in result], known_categories)
    assert {row.predicted_category for row in result} <= {
        category for _, category in known_categories
    } - {None}


def test_comment_scoring_normalizes_case_and_accents_without_truncation(
    spark, tmp_path
):
    # The comments are synthetic.
    columns = "review_id review_score review_comment_message"
    training_rows = rows(columns, ("a", 1, "péssimo"), ("b", 5, "ótimo")) * 5
    comments.train_score_model(
        make_dataframe(spark, REVIEWS, training_rows), str(tmp_path)
    )
    text_variants = [
        "péssimo",
        unicodedata.normalize("NFD", "PÉSSIMO"),
        ". " * 30_000 + "Péssimo",
    ]
    scoring_rows = rows(
        columns, *[("bad", None, text) for text in text_variants], ("blank", None, " ")
    )
    scores = defaultdict(set)
    for row in comments.predict_scores(
        make_dataframe(spark, REVIEWS, scoring_rows), str(tmp_path)
    ).collect():
        scores[row.review_id].add(row.predicted_score)
    [negative_score], [blank_score] = scores["bad"], scores["blank"]
    assert negative_score < 2 < blank_score


def test_topic_model_recovers_synthetic_topics_by_category(spark, tmp_path):
    # Synthetic complaints: late delivery for toys, breakage for the uncategorized product.
    topic_texts = {
        "o2": "entrega atrasou semanas prazo",
        "o3": "quebrou defeito rachado frágil",
    }
    complaints = [
        (f"r{i}", order_id, 1, f"o {text}")
        for order_id, text in topic_texts.items()
        for i in range(40)
    ]
    reviews = rows(
        "review_id order_id review_score review_comment_message",
        *complaints,
        ("r", "o2", 5, "ótimo"),
    )
    shop = Shop(spark, write_shop(tmp_path, {**TABLES, "order_reviews": reviews}))
    result = comments.extract_complaint_topics(
        shop.reviews, shop.items, shop.products, topics=2
    ).where("weight > 0.7")
    actual = {
        row.product_category_name: (row.comment_count, set(row.top_words[:4]))
        for row in result.collect()
    }
    assert actual == {
        "toys": (40, set(topic_texts["o2"].split())),
        None: (40, set(topic_texts["o3"].split())),
    }


def test_topic_model_does_not_truncate_large_vocabulary(spark, tmp_path):
    # Synthetic complaints: 27,000 words occur once each, and some comments contain only these rare words.
    topic_texts = {
        "o2": "entrega atrasou semanas prazo",
        "o3": "quebrou defeito rachado frágil",
    }
    rare_words = map("".join, itertools.product("bcdfgh", repeat=6))
    texts = [*topic_texts.items()] * 2200 + [("o2", ""), ("o3", "")] * 50
    complaints = [
        (order_id, 1, " ".join([text, *itertools.islice(rare_words, 6)]))
        for order_id, text in texts
    ]
    reviews = rows("order_id review_score review_comment_message", *complaints)
    shop = Shop(spark, write_shop(tmp_path, {**TABLES, "order_reviews": reviews}))
    result = comments.extract_complaint_topics(
        shop.reviews, shop.items, shop.products, topics=2
    ).collect()
    actual = {
        row[0]: (row.comment_count, set(row.top_words[:4]))
        for row in result
        if row.weight > 0.7
    }
    assert actual == {
        "toys": (2250, set(topic_texts["o2"].split())),
        None: (2250, set(topic_texts["o3"].split())),
    }
    assert all(
        sum(row.weight for row in result if row[0] == category) == pytest.approx(1)
        for category in actual
    )


def test_topic_weights_sum_to_one_per_category(spark, any_shop):
    totals = (
        queries.complaint_topics(spark, any_shop)
        .groupBy("product_category_name")
        .sum("weight")
        .collect()
    )
    assert all(total == pytest.approx(1) for _, total in totals)


def test_failed_training_keeps_previous_model_version(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        SavedModel.newest(spark, str(tmp_path))
    with SavedModel.create(spark, str(tmp_path)) as model:
        model.put("part", spark.range(1))
    with pytest.raises(RuntimeError), SavedModel.create(spark, str(tmp_path)) as model:
        model.put("part", spark.range(2))
        raise RuntimeError
    assert SavedModel.newest(spark, str(tmp_path)).get("part").count() == 1
