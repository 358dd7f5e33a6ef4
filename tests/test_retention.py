"""Customer reports: non-default churn rules, cross-report consistency and a skewed customer ID."""

import datetime as dt
import re

import pytest
from pyspark.sql.functions import col, lit

from cartloom.customers import queries
from cartloom.customers.churn import ChurnRule
from cartloom.customers.profiles import (
    ADDRESS_COLS,
    customer_dimension,
    compute_rfm_scores,
)
from cartloom.customers.retention import compute_cohort_retention
from cartloom.definitions import sql_definition
from cartloom.functions.times import midnight
from tests.comparing import assert_same_rows, run_sql


@pytest.mark.parametrize("lookback_days", [0, 28, 100])
@pytest.mark.parametrize(
    "query", [queries.churn_daily_backfill, queries.churn_monthly_movement]
)
def test_churn_history_respects_lookback_window(
    spark, medium_shop, query, lookback_days
):
    expected = run_sql(
        medium_shop, re.sub(r"\b30\b", str(lookback_days), sql_definition(query))
    )
    assert_same_rows(
        query(spark, medium_shop, ChurnRule(lookback_days=lookback_days)), expected
    )


def test_last_backfilled_day_matches_churn_rate_for_that_date(spark, medium_shop):
    latest = max(queries.churn_daily_backfill(spark, medium_shop).collect())
    expected = [
        ("churned", latest.churned, latest.churn_rate),
        ("retained", latest.retained, 1 - latest.churn_rate),
    ]
    assert_same_rows(
        queries.churn_rate(spark, medium_shop, ChurnRule(latest.as_of_date)), expected
    )


def test_customer_id_shared_by_many_people_and_orders_avoids_join_explosion(spark):
    """Joining every person to every order would produce ten billion rows."""
    base_df = spark.range(100_000)
    id_col = col("id").cast("string")
    guest_cols = {"customer_id": lit("guest"), **dict.fromkeys(ADDRESS_COLS, lit("x"))}
    customers = base_df.withColumns({**guest_cols, "customer_unique_id": id_col})
    purchase_cols = {
        "order_status": lit("delivered"),
        "order_purchase_timestamp": midnight(dt.date(2018, 8, 1)),
    }
    orders = base_df.withColumns(
        {"order_id": id_col, "customer_id": lit("guest"), **purchase_cols}
    )
    items = base_df.withColumns({"order_id": id_col, "price": lit(2.0)})

    assert_same_rows(
        customer_dimension(customers, orders).groupBy("order_count").count(),
        [(100_000, 100_000)],
    )
    scores = (
        compute_rfm_scores(customers, orders, items)
        .drop("customer_unique_id")
        .distinct()
    )
    assert_same_rows(scores, [(28, 100_000, 200_000, 1, 1, 1)])
    expected_cohort = (dt.date(2018, 8, 1), 0, 100_000, 100_000, 1.0, 2e10, 2e5)
    assert_same_rows(
        compute_cohort_retention(customers, orders, items), [expected_cohort]
    )
