"""Small helpers for building and combining DataFrames."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit
from pyspark.sql.types import StructType

from cartloom.session import SHUFFLE_PARTITIONS_SETTING


def empty(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame with ``schema`` that the optimizer recognizes as empty."""
    null_cols = [lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(1).select(*null_cols).filter(lit(False))


def labels(spark: SparkSession, name: str, values: Iterable) -> DataFrame:
    """Return one row per value, so that reports can include labels with no matching data."""
    return spark.range(1, numPartitions=1).select(
        explode(lit(list(values))).alias(name)
    )


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def filter_not_null(rows: DataFrame, *columns: str) -> DataFrame:
    """Keep rows where all ``columns`` are non-null. Unlike ``dropna``, this is pushed down to the file scan."""
    return rows.filter(
        reduce(lambda a, b: a & b, (col(name).isNotNull() for name in columns))
    )


def spread(rows: DataFrame, *key: str) -> DataFrame:
    """Repartition by ``key`` with a fixed count, so AQE cannot coalesce small partitions that are about to grow."""
    return rows.repartition(
        int(rows.sparkSession.conf.get(SHUFFLE_PARTITIONS_SETTING)), *key
    )


def sum_columns(*columns: str) -> list[Column]:
    """Return a sum expression for each of ``columns``, aliased to the original name."""
    return [F.sum(name).alias(name) for name in columns]


def deduplicate_by_key(rows: DataFrame, key: str, *columns: str) -> DataFrame:
    """Return one row per non-null ``key``, with the maximum non-null value of each of ``columns``."""
    return (
        filter_not_null(rows, key)
        .groupBy(key)
        .agg(*[F.max(name).alias(name) for name in columns])
    )
