"""Helpers for measuring the shuffle write size of Spark jobs."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass
class ShuffleMetrics:
    bytes: int = 0


@contextmanager
def shuffled(spark: SparkSession) -> Iterator[ShuffleMetrics]:
    """Measure shuffle bytes written inside the block. The yielded metrics are populated when the block exits."""
    metrics = ShuffleMetrics()
    bytes_before = _get_shuffle_bytes_written(spark)
    yield metrics
    metrics.bytes = _get_shuffle_bytes_written(spark) - bytes_before


def _get_shuffle_bytes_written(spark: SparkSession) -> int:
    metrics = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .metricsSystem()
        .getSourcesByName("executor")
        .head()
    )
    return metrics.metricRegistry().counter("shuffleBytesWritten").getCount()
