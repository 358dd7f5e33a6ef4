"""Detection of daily order volume anomalies, which can indicate a missing or truncated extract."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    lit,
    percentile,
    sqrt,
    to_date,
    weekday,
    when,
)

from cartloom.entities import PURCHASED_AT_COL, purchase_times
from cartloom.operators.calendars import fill_calendar

BASELINE_WEEKS = 4


def detect_volume_anomalies(
    orders: DataFrame, ratio_threshold: float = 1.5, z_threshold: float = 4
) -> DataFrame:
    """Return days whose order count is more than ``ratio_threshold`` times above or below the weekday baseline.

    The baseline is the median for that weekday over the previous four weeks, so one outlier does not distort
    later baselines. The difference must also exceed ``z_threshold`` Poisson standard deviations, which avoids
    false positives on low-volume days.
    """
    daily_counts = (
        purchase_times(orders)
        .groupBy(to_date(PURCHASED_AT_COL).alias("day"))
        .agg(F.count("*").alias("order_count"))
    )
    baseline_window = (
        Window.partitionBy(weekday("day"))
        .orderBy("day")
        .rowsBetween(-BASELINE_WEEKS, -1)
    )
    count = col("order_count")
    baseline = col("usual_count")
    direction = when(count > baseline * ratio_threshold, "high").when(
        count * ratio_threshold < baseline, "low"
    )
    is_significant = F.abs(count - baseline) > z_threshold * sqrt(
        greatest(baseline, lit(1))
    )
    return (
        fill_calendar(daily_counts, "day")
        .withColumn(
            "usual_count",
            when(
                F.count("*").over(baseline_window) == BASELINE_WEEKS,
                percentile(count, 0.5).over(baseline_window),
            ),
        )
        .withColumn("direction", direction)
        .filter(col("direction").isNotNull() & is_significant)
    )
