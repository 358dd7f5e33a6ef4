"""Running totals, row numbers, lag/lead and exact quantiles over groups of any size.

A regular window processes each group in one task. Here rows are range-partitioned evenly, so a large group
spans many partitions. Windows run within each partition, and a summary supplies the values carried over
partition boundaries. Ranges are contiguous, so only a partition's first and last group can cross a boundary:
the summary has at most two rows per shuffle partition, regardless of data size.

``order`` must be unique within a group, since range partitioning cannot split ties.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from cartloom.session import checkpoint

Order = Sequence[Column | str]

_PARTITION_ID_COL = "_chunk"
_SEGMENT_COL = "_piece"


def with_running_totals(
    rows: DataFrame, keys: Sequence[str], order: Order, **amounts: Column
) -> DataFrame:
    """Add a running total ``<name>`` and a group total ``<name>_total`` for each of ``amounts``.

    Amounts must not be null. If ``keys`` is empty, all rows form one group.
    """
    partitioned = _range_partition(rows, keys, order)
    segments = partitioned.groupBy(*keys, _PARTITION_ID_COL).agg(
        *[F.sum(value).alias(name) for name, value in amounts.items()]
    )
    cross_window = _cross_partition_window(keys)
    local_window = _within_partition_window(keys, order)

    carryover, output_cols = {}, {}
    for name, value in amounts.items():
        offset_col = f"_{name}_before"
        other_total_col = f"_{name}_elsewhere"
        carryover[offset_col] = F.sum(name).over(_cumulative_frame(cross_window)) - col(
            name
        )
        carryover[other_total_col] = F.sum(name).over(
            _unbounded_frame(cross_window)
        ) - col(name)
        output_cols[name] = F.sum(value).over(
            _cumulative_frame(local_window)
        ) + zeroifnull(offset_col)
        output_cols[f"{name}_total"] = F.sum(value).over(
            _unbounded_frame(local_window)
        ) + zeroifnull(other_total_col)
    return (
        _with_partition_carryover(partitioned, segments, keys, carryover)
        .withColumns(output_cols)
        .drop(_PARTITION_ID_COL, *carryover)
    )


def with_row_number(rows: DataFrame, keys: Sequence[str], order: Order) -> DataFrame:
    """Add ``position``, the 1-based row number within the group, and ``position_total``, the group size."""
    return with_running_totals(rows, keys, order, position=lit(1))


def with_lag_and_lead(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], value: Column
) -> DataFrame:
    """Add ``position`` and the lag (``previous``) and lead (``following``) of ``value``, in ascending ``order``."""
    partitioned = _range_partition(rows, keys, order)
    segments = partitioned.groupBy(*keys, _PARTITION_ID_COL).agg(
        count("*").alias("_rows"),
        min_by(value, struct(*order)).alias("_first"),
        max_by(value, struct(*order)).alias("_last"),
    )
    cross_window = _cross_partition_window(keys)
    local_window = _within_partition_window(keys, order)
    carryover = {
        "_rows_before": F.sum("_rows").over(_cumulative_frame(cross_window))
        - col("_rows"),
        "_before": lag("_last").over(cross_window),
        "_after": lead("_first").over(cross_window),
    }
    row_number = F.row_number().over(local_window)
    is_last = lead(_PARTITION_ID_COL).over(local_window).isNull()
    output_cols = {
        "position": row_number + zeroifnull("_rows_before"),
        "previous": when(row_number == 1, col("_before")).otherwise(
            lag(value).over(local_window)
        ),
        "following": when(is_last, col("_after")).otherwise(
            lead(value).over(local_window)
        ),
    }
    return (
        _with_partition_carryover(partitioned, segments, keys, carryover)
        .withColumns(output_cols)
        .drop(_PARTITION_ID_COL, *carryover)
    )


def value_at_quantile(value: str, quantile: Fraction) -> Column:
    """Return an aggregate over numbered rows that selects ``value`` at position ``ceil(quantile * group size)``."""
    reaches_quantile = (
        col("position") * quantile.denominator
        >= col("position_total") * quantile.numerator
    )
    return F.min(when(reaches_quantile, col(value)))


def exact_quantiles(
    rows: DataFrame, keys: Sequence[str], value: str, **quantiles: Fraction
) -> DataFrame:
    """Compute exact quantiles of ``value`` per group, returning ``value_count`` and one column per quantile.

    Values are counted before sorting, so even a very frequent value takes only one row.
    """
    counts = rows.filter(col(value).isNotNull()).groupBy(*keys, value).count()
    return (
        with_running_totals(counts, keys, [value], position=col("count"))
        .groupBy(*keys)
        .agg(
            F.sum("count").alias("value_count"),
            *[
                value_at_quantile(value, quantile).alias(name)
                for name, quantile in quantiles.items()
            ],
        )
    )


def top_n_per_group(
    rows: DataFrame, keys: Sequence[str], order: Order, n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their ``position``.

    Spark applies the limit in each task before the shuffle, so skewed groups are reduced early.
    """
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("position", position).filter(col("position") <= n)


def _range_partition(rows: DataFrame, keys: Sequence[str], order: Order) -> DataFrame:
    # Range boundaries come from a random sample; checkpoint to keep them stable across later reads.
    return checkpoint(
        rows.repartitionByRange(*keys, *order).withColumn(
            _PARTITION_ID_COL, spark_partition_id()
        )
    )


def _with_partition_carryover(
    partitioned: DataFrame,
    segments: DataFrame,
    keys: Sequence[str],
    carryover: Mapping[str, Column],
) -> DataFrame:
    """Add the ``carryover`` columns for groups that span multiple partitions. Other groups get nulls."""
    segment_key = struct(*keys, _PARTITION_ID_COL)
    boundary_segments = (
        segments.withColumns(
            {
                **carryover,
                "_pieces": count("*").over(
                    _unbounded_frame(_cross_partition_window(keys))
                ),
            }
        )
        .filter(col("_pieces") > 1)
        .select(segment_key.alias(_SEGMENT_COL), *carryover)
    )
    return (
        partitioned.withColumn(_SEGMENT_COL, segment_key)
        .join(broadcast(boundary_segments), _SEGMENT_COL, "left")
        .drop(_SEGMENT_COL)
    )


def _cross_partition_window(keys: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy(_PARTITION_ID_COL)


def _within_partition_window(keys: Sequence[str], order: Order) -> WindowSpec:
    return Window.partitionBy(_PARTITION_ID_COL, *keys).orderBy(*order)


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
