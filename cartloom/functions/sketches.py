"""Helpers for building and merging sketches."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    floor,
    hll_sketch_agg,
    spark_partition_id,
    when,
    xxhash64,
)

# 2^14 registers: at most 16 KB per sketch, with a standard error of 0.8%.
_HLL_PRECISION = 14
_TASKS_PER_MERGE_BUCKET = 512


def distinct_sketch(value: Column) -> Column:
    """Aggregate the non-null values into a HyperLogLog sketch.

    Values are hashed first to support any data type and to count empty strings, which the sketch would skip.
    """
    return hll_sketch_agg(when(value.isNotNull(), xxhash64(value)), _HLL_PRECISION)


def merge_bucket() -> Column:
    """Return an extra grouping key for merging sketches in two stages.

    Every input task emits a sketch. Without bucketing, a single reducer could receive sketches from a million tasks.
    """
    return floor(spark_partition_id() / _TASKS_PER_MERGE_BUCKET).alias("lane")
