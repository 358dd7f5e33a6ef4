"""Daily demand forecast per category: an exponentially smoothed level times marketplace-wide weekly seasonality."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    datediff,
    explode,
    floor,
    lit,
    sequence,
    when,
    zeroifnull,
)

from cartloom.entities import CATEGORY_COL
from cartloom.operators.frames import filter_not_null
from cartloom.session import checkpoint


def forecast(
    daily_units: DataFrame, start: dt.date, days: int = 28, half_life_weeks: float = 4
) -> DataFrame:
    """Return ``forecast_units`` and ``actual_units`` for ``days`` days from ``start``, fitted on earlier data.

    Smoothing over whole weeks removes day-of-week effects from the level. Seasonality is pooled across
    categories because small ones have too few units to estimate their own.
    """
    daily = checkpoint(
        filter_not_null(daily_units, CATEGORY_COL).select(CATEGORY_COL, "day", "units")
    )
    history = daily.filter(col("day") < lit(start))

    decay = 0.5 ** (1 / half_life_weeks)
    weeks_ago = floor((datediff(lit(start), "day") - 1) / 7)
    # Sum the weights of all weeks since the first sale, including weeks with no sales.
    total_weight = (1 - F.pow(decay, F.max(weeks_ago) + 1)) / (1 - decay)
    levels = history.groupBy(CATEGORY_COL).agg(
        (F.sum(col("units") * F.pow(decay, weeks_ago)) / total_weight).alias(
            "weekly_units"
        )
    )

    # Laplace smoothing prevents a short history from giving any weekday a zero share.
    weekday_shares = [
        (F.sum(when(F.weekday("day") == weekday, col("units")).otherwise(0)) + 1)
        / (F.sum("units") + 7)
        for weekday in range(7)
    ]
    seasonality = history.agg(array(*weekday_shares)).scalar()

    horizon = sequence(lit(start), date_add(lit(start), days - 1))
    return (
        levels.withColumn("day", explode(horizon))
        .join(daily, [CATEGORY_COL, "day"], "left")
        .select(
            CATEGORY_COL,
            "day",
            zeroifnull("units").alias("actual_units"),
            (col("weekly_units") * seasonality[F.weekday("day")]).alias(
                "forecast_units"
            ),
        )
    )
