"""Churn and retention over time.

Purchases are reduced to one row per person and day or month before any window function runs. This bounds
each window partition by the date range, even under heavy skew such as one person placing a third of all orders.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    datediff,
    desc,
    explode,
    expr,
    first,
    lag,
    last_day,
    lead,
    least,
    lit,
    month,
    product,
    row_number,
    sequence,
    when,
    year,
)

from cartloom.customers.attribution import compute_person_subtotals
from cartloom.customers.churn import ChurnRule
from cartloom.entities import (
    PERSON_ID_COL,
    PURCHASED_AT_COL,
    get_purchase_days,
    filter_valid_purchases,
)
from cartloom.functions.times import month_start
from cartloom.operators.calendars import (
    compute_daily_deltas,
    fill_calendar,
    cumulative_sum,
)
from cartloom.operators.frames import sum_columns


def compute_daily_churn(
    customers: DataFrame,
    orders: DataFrame,
    lookback_days: int = ChurnRule.lookback_days,
) -> DataFrame:
    """Count retained and churned people as of each historical date, using only purchases up to that date.

    Each purchase starts a retention interval that ends when the lookback expires or the next purchase occurs.
    Counting these intervals covers all days in a single pass instead of one pass per day.
    """
    day = col("day")
    person_window = Window.partitionBy(PERSON_ID_COL).orderBy("day")
    purchase_days = get_purchase_days(customers, orders).withColumns(
        {
            "is_first": lag(day).over(person_window).isNull(),
            "next_day": lead(day).over(person_window),
        }
    )
    deltas = compute_daily_deltas(
        purchase_days,
        purchases=(day, None),
        buyers=(when(col("is_first"), day), None),
        retained=(day, least("next_day", date_add(day, lookback_days + 1))),
    )
    buyers = cumulative_sum("buyers", "day")
    retained = cumulative_sum("retained", "day")
    return fill_calendar(deltas, "day", spanning=col("purchases") > 0).select(
        day.alias("as_of_date"),
        retained.alias("retained"),
        (buyers - retained).alias("churned"),
        ((buyers - retained) / buyers).alias("churn_rate"),
    )


def compute_monthly_growth_accounting(
    customers: DataFrame,
    orders: DataFrame,
    lookback_days: int = ChurnRule.lookback_days,
) -> DataFrame:
    """Count new, retained, reactivated, newly churned and still churned people at each month end.

    Rows are generated only for months in which a person is active or newly churned. Still churned people,
    the vast majority, are counted by subtracting the other groups from the cumulative number of buyers.
    """
    day = col("day")
    last_active_day = date_add(day, lookback_days)
    months = sequence(
        month_start(day),
        month_start(date_add(last_active_day, 1)),
        expr("interval 1 month"),
    )
    person_window = Window.partitionBy(PERSON_ID_COL).orderBy("month")
    is_active = col("active")
    was_active = col("was_active")
    monthly_counts = (
        get_purchase_days(customers, orders)
        .withColumn("month", explode(months))
        .groupBy(PERSON_ID_COL, "month")
        .agg(
            bool_or(last_day("month") <= last_active_day).alias("active"),
            bool_or(col("month") == month_start(day)).alias("bought"),
        )
        # Gaps are safe for lag: an active month always has a row for the next month, so a row before a gap is inactive.
        .withColumn("was_active", lag("active").over(person_window))
        .groupBy("month")
        .agg(
            count_if("bought").alias("buyers"),
            count_if(was_active.isNull()).alias("new_people"),
            count_if(was_active & is_active).alias("retained"),
            count_if(~was_active & is_active).alias("reactivated"),
            count_if(was_active & ~is_active).alias("newly_churned"),
        )
    )
    count_cols = ("new_people", "retained", "reactivated", "newly_churned")
    still_churned = cumulative_sum("new_people", "month") - sum(
        col(name) for name in count_cols
    )
    return fill_calendar(
        monthly_counts, "month", unit="month", spanning=col("buyers") > 0
    ).select(
        last_day("month").alias("month_end"),
        *count_cols,
        still_churned.alias("still_churned"),
    )


def compute_cohort_retention(
    customers: DataFrame, orders: DataFrame, items: DataFrame
) -> DataFrame:
    """Compute active people, retention and sales by month for each monthly cohort of first-time buyers."""

    def aggregate_monthly_sales(purchases: DataFrame, key: str) -> DataFrame:
        return purchases.groupBy(key, month_start(PURCHASED_AT_COL).alias("month")).agg(
            *sum_columns("sales")
        )

    order_values = items.groupBy("order_id").agg(F.sum("price").alias("sales"))
    cohort_activity = (
        compute_person_subtotals(
            customers,
            filter_valid_purchases(orders),
            aggregate_monthly_sales,
            order_values,
        )
        .groupBy(PERSON_ID_COL, "month")
        .agg(*sum_columns("sales"))
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy(PERSON_ID_COL))
        )
        .groupBy("cohort_month", "month")
        .agg(count("*").alias("active_people"), *sum_columns("sales"))
    )
    cohort_keys = ["cohort_month"]
    cohort_size = first("active_people").over(
        Window.partitionBy(*cohort_keys).orderBy("month")
    )
    month_offset = (
        12 * (year("month") - year("cohort_month"))
        + month("month")
        - month("cohort_month")
    )
    return fill_calendar(
        cohort_activity, "month", cohort_keys, unit="month", start=col("cohort_month")
    ).select(
        "cohort_month",
        month_offset.alias("month_offset"),
        cohort_size.alias("cohort_size"),
        "active_people",
        (col("active_people") / cohort_size).alias("retention"),
        "sales",
        (cumulative_sum("sales", "month", cohort_keys) / cohort_size).alias(
            "value_per_person"
        ),
    )


def compute_repurchase_survival(
    customers: DataFrame, orders: DataFrame, as_of: dt.date = ChurnRule.as_of
) -> DataFrame:
    """Compute the Kaplan-Meier curve for the days between a person's first and second purchase dates.

    People with no repeat purchase by ``as_of`` are right-censored at the number of days they were observed.
    """
    person_window = Window.partitionBy(PERSON_ID_COL).orderBy("day")
    durations = (
        get_purchase_days(customers, orders)
        .filter(col("day") <= lit(as_of))
        .withColumns(
            {
                "visit": row_number().over(person_window),
                "next_day": lead("day").over(person_window),
            }
        )
        .filter(col("visit") == 1)
        .groupBy(datediff(coalesce("next_day", lit(as_of)), "day").alias("days"))
        .agg(
            count("next_day").alias("returned"),
            count_if(col("next_day").isNull()).alias("censored"),
        )
    )
    at_risk = F.sum(col("returned") + col("censored")).over(
        Window.orderBy(desc("days"))
    )
    survival = product(1 - col("returned") / col("at_risk")).over(
        Window.orderBy("days")
    )
    return durations.withColumn("at_risk", at_risk).select(
        "days", "at_risk", "returned", "censored", survival.alias("survival")
    )
