"""Gap-filled daily and monthly time series.

These operators work on totals already aggregated to one row per group and period, so group size is bounded
by the number of periods regardless of input volume. Plain window functions are safe on such series.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    inline,
    lit,
    sequence,
    struct,
    when,
)

from cartloom.functions.amounts import sum_or_zero
from cartloom.operators.frames import union_by_name
from cartloom.session import checkpoint


def fill_calendar(
    totals: DataFrame,
    period_col: str,
    keys: Sequence[str] = (),
    unit: str = "day",
    spanning: Column | None = None,
    start: Column | None = None,
) -> DataFrame:
    """Return one row per group and ``unit`` from the first to the last period, filling missing values with 0.

    All groups share the date range of the rows matching ``spanning`` (all rows by default), and later rows
    are dropped. ``start`` is an optional expression over ``keys`` that sets a per-group start date.
    """
    totals = checkpoint(totals)
    value_cols = [name for name in totals.columns if name not in (*keys, period_col)]
    range_df = totals if spanning is None else totals.filter(spanning)
    min_date, max_date = (
        lit(day).cast("date")
        for day in range_df.agg(F.min(period_col), F.max(period_col)).first()
    )

    periods = sequence(
        min_date if start is None else start, max_date, expr(f"interval 1 {unit}")
    )
    date_spine = (
        totals.groupBy(*keys).count().select(*keys, explode(periods).alias(period_col))
    )
    return (
        union_by_name(totals.filter(col(period_col) <= max_date), date_spine)
        .groupBy(*keys, period_col)
        .agg(*[sum_or_zero(name).alias(name) for name in value_cols])
    )


def cumulative_sum(
    amount: Column | str, period_col: str, keys: Sequence[str] = ()
) -> Column:
    """Return the running total of ``amount`` per group, up to and including the current period."""
    window = Window.partitionBy(*keys).orderBy(period_col)
    return F.sum(amount).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def compute_daily_deltas(
    df: DataFrame, **intervals: tuple[Column, Column | None]
) -> DataFrame:
    """Count interval starts minus interval ends per ``day``, for each named interval type.

    An interval is a half-open ``[start, end)`` pair of dates; a null or ``None`` end means it is unbounded.
    Intervals with a null start or non-positive length are ignored. The running total of the deltas gives the
    number of active intervals on each day, without exploding intervals into one row per day.
    """
    deltas = []
    for name, (start, end) in intervals.items():
        end = lit(None).cast("date") if end is None else end
        is_valid = start.isNotNull() & (end.isNull() | (end > start))
        for day, delta in ((start, 1), (end, -1)):
            deltas.append(
                struct(
                    when(is_valid, day).alias("day"),
                    lit(name).alias("kind"),
                    lit(delta).alias("step"),
                )
            )
    return (
        df.select(inline(array(*deltas)))
        .filter(col("day").isNotNull())
        .groupBy("day")
        .agg(
            *[
                sum_or_zero(when(col("kind") == name, col("step"))).alias(name)
                for name in intervals
            ]
        )
    )
