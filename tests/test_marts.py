"""Tests for the three marts, covering hand-computed expected results and invariants."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cartloom.customers import churn
from cartloom.customers.churn import ChurnRule
from cartloom.plans.marts import CHURN_MART, MARTS, SALES_MART, run_mart
from cartloom.reviews.mart import score_by_category
from cartloom.sales.mart import reconcile, sales_mart
from cartloom.settings import Settings
from cartloom.sources.tables import Shop
from cartloom.sources.warehouse import new_trial_warehouse_address
from tests.building import rows, write_shop
from tests.comparing import assert_same_rows
from tests.small_shop import EXPECTED_MARTS, TABLES, write_extracts


@pytest.fixture
def shop(spark, tmp_path):
    return Shop(spark, write_shop(tmp_path / "tables", TABLES))


@pytest.mark.parametrize("name", MARTS)
def test_job_publishes_mart_from_csv_idempotently(spark, tmp_path, capsys, name):
    settings = Settings(write_extracts(tmp_path), new_trial_warehouse_address(spark))
    for _ in range(2):
        published_df = run_mart(spark, MARTS[name], settings)
    assert_same_rows(published_df, EXPECTED_MARTS[name])
    assert published_df.columns[-1] in capsys.readouterr().out


def test_churn_job_needs_only_orders_and_customers_and_accepts_custom_rule(
    spark, tmp_path
):
    extracts = write_extracts(tmp_path, ["orders", "customers"])
    published_df = run_mart(
        spark,
        CHURN_MART,
        Settings(extracts, new_trial_warehouse_address(spark)),
        ChurnRule(dt.date(2018, 3, 1), 0),
    )
    assert_same_rows(published_df, [(7, "retained")])


def test_preview_returns_first_rows_ordered_by_key(shop):
    preview_df = SALES_MART.preview(sales_mart(shop.items, shop.orders), rows=2)
    assert [(row.order_id, row.product_id) for row in preview_df.collect()] == [
        ("o1", "p1"),
        ("o1", "p2"),
    ]


def test_review_counts_once_per_category(shop):
    expected = [("toys", 10 / 3, 3), ("audio", 3.5, 2), (None, 3.0, 1)]
    assert_same_rows(
        score_by_category(shop.items, shop.reviews, shop.products), expected
    )


def test_churn_rate_counts_unique_customers_with_purchase_timestamp(shop):
    assert_same_rows(
        churn.churn_rate(shop.customers, shop.orders),
        [("churned", 2, 0.5), ("retained", 2, 0.5)],
    )


def test_null_customer_unique_ids_yield_zero_retained_count(spark, tmp_path):
    shop = Shop(
        spark,
        write_shop(
            tmp_path, {**TABLES, "shop_customers": rows("customer_id", ("c7",))}
        ),
    )
    assert_same_rows(
        churn.build_retention_summary(shop.customers, shop.orders), [(0, "retained")]
    )


def test_longer_lookback_reduces_churn_and_all_records_are_counted(spark, medium_shop):
    shop = Shop(spark, medium_shop)
    summaries = [
        {
            row.status: row.customer_count
            for row in churn.build_retention_summary(
                shop.customers, shop.orders, rule
            ).collect()
        }
        for rule in (ChurnRule(lookback_days=days) for days in (0, 30, 365))
    ]
    assert summaries[0]["churned"] > summaries[1]["churned"] > summaries[2]["churned"]
    record_count = shop.customers.filter("customer_unique_id IS NOT NULL").count()
    assert {sum(summary.values()) for summary in summaries} == {record_count}


def test_reconciliation_totals_match_item_count_and_mart_sales(spark, medium_shop):
    shop = Shop(spark, medium_shop)
    totals_df = reconcile(shop.items, shop.orders).agg(
        F.sum("item_rows"), F.sum("mart_sales")
    )
    total_sales = (
        sales_mart(shop.items, shop.orders).agg(F.sum("total_sales")).first()[0]
    )
    assert_same_rows(totals_df, [(shop.items.count(), total_sales)])


def test_negative_lookback_is_rejected():
    with pytest.raises(ValueError, match="negative"):
        ChurnRule(lookback_days=-1)
