"""Tests that model evaluation reports match the same metrics computed row by row."""

import datetime as dt
from collections import defaultdict

import pytest

from cartloom.models import queries
from cartloom.models.evaluation import compute_calibration
from cartloom.sales.rollups import compute_daily_totals
from cartloom.sources.tables import Shop
from tests.comparing import assert_same_rows


def test_calibration_bins_include_lower_bound_and_probability_one(spark):
    rows = [(0, 0.0), (1, 0.2), (0, 0.25), (1, 0.75), (1, 1.0), (None, 0.5)]
    result_df = compute_calibration(
        spark.createDataFrame(rows, "outcome int, chance double"),
        "outcome",
        "chance",
        bands=4,
    )
    assert_same_rows(
        result_df, [(0.0, 2, 0.1, 0.5), (0.25, 1, 0.25, 0.0), (0.75, 2, 0.875, 1.0)]
    )


def test_churn_calibration_error_is_below_five_percentage_points(spark, large_shop):
    bins = queries.churn_prediction_calibration(spark, large_shop).collect()
    weighted_error = sum(row.cases * abs(row.predicted - row.observed) for row in bins)
    assert weighted_error < 0.05 * sum(row.cases for row in bins)


@pytest.mark.parametrize("shop", ["odd_shop", "empty_shop"])
def test_backtest_sums_absolute_errors_per_forecast(request, spark, shop):
    data_dir = request.getfixturevalue(shop)
    tables = Shop(spark, data_dir)
    daily_units = {
        row[:2]: row.units
        for row in compute_daily_totals(
            tables.items, tables.orders, tables.products
        ).collect()
    }
    errors = defaultdict(list)
    for start in (dt.date(2018, 6, 6), dt.date(2018, 7, 4), dt.date(2018, 8, 1)):
        last_week = {
            day.weekday(): day
            for day in (start - dt.timedelta(lag) for lag in range(1, 8))
        }
        for category, day, actual, forecast in queries.category_demand_forecast(
            spark, data_dir, start
        ).collect():
            seasonal_naive = daily_units.get((category, last_week[day.weekday()]), 0)
            errors[category, start].append(
                (actual, abs(forecast - actual), abs(seasonal_naive - actual))
            )
    expected = [
        (*key, *map(sum, zip(*daily_errors))) for key, daily_errors in errors.items()
    ]
    assert_same_rows(queries.category_demand_backtest(spark, data_dir), expected)
