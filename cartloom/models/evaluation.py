"""Model evaluation on held-out data: probability calibration and forecast backtesting."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    date_add,
    datediff,
    floor,
    least,
    lit,
    zeroifnull,
)

from cartloom.entities import CATEGORY_COL
from cartloom.models.demand import forecast
from cartloom.operators.frames import filter_not_null, union_by_name
from cartloom.session import checkpoint


def compute_calibration(
    scored: DataFrame, label_col: str, probability_col: str, bands: int = 20
) -> DataFrame:
    """Return the mean predicted probability and the observed positive rate for each probability band.

    The two match for a well-calibrated model. Rows with a null label are excluded.
    """
    band = least(floor(col(probability_col) * bands), lit(bands - 1))
    return (
        filter_not_null(scored, label_col)
        .groupBy((band / bands).alias("band_from"))
        .agg(
            count("*").alias("cases"),
            avg(probability_col).alias("predicted"),
            avg(label_col).alias("observed"),
        )
    )


def backtest_forecast(
    daily_units: DataFrame, last_start: dt.date, periods: int = 3, days: int = 28
) -> DataFrame:
    """Sum the absolute forecast error per category for each of ``periods`` consecutive windows of ``days`` days.

    ``repeat_error`` is the error of a seasonal naive baseline that repeats the week before each window.
    """
    daily = checkpoint(daily_units.select(CATEGORY_COL, "day", "units"))
    starts = [last_start - dt.timedelta(days * offset) for offset in range(periods)]
    forecasts = union_by_name(
        *[
            forecast(daily, start, days).withColumn("start", lit(start))
            for start in starts
        ]
    )
    baseline_day = date_add("start", datediff("day", "start") % 7 - 7)
    actual = col("actual_units")
    return (
        forecasts.withColumn("day", baseline_day)
        .join(daily, [CATEGORY_COL, "day"], "left")
        .groupBy(CATEGORY_COL, "start")
        .agg(
            F.sum(actual).alias("actual_units"),
            F.sum(F.abs(col("forecast_units") - actual)).alias("forecast_error"),
            F.sum(F.abs(zeroifnull("units") - actual)).alias("repeat_error"),
        )
    )
