"""Comparing two versions of a table row by row, such as a published mart and its rebuild."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from cartloom.functions.amounts import is_close
from cartloom.operators.frames import stack
from cartloom.schemas import DOUBLE

OUTCOMES = ("same", "changed", "added", "removed")


def differences(old: DataFrame, new: DataFrame, key: Sequence[str]) -> DataFrame:
    """Each key of either table with its ``outcome``, and every other column as ``old_*`` and ``new_*``.

    Nulls equal each other, in keys too, and doubles may differ by their summation error. A key that both
    tables have is ``changed`` if either lists it more than once. It takes one aggregation and no join, so
    repeated keys cannot multiply.
    """
    values = [name for name in new.columns if name not in key]
    sides = {"old": old, "new": new}
    prefixed = [
        rows.select(
            *key,
            lit(1).alias(side),
            *[col(name).alias(f"{side}_{name}") for name in values],
        )
        for side, rows in sides.items()
    ]
    paired = [f"{side}_{name}" for name in values for side in sides]
    per_key = (
        stack(*prefixed)
        .groupBy(*key)
        .agg(
            *[count(side).alias(side) for side in sides],
            *[F.max(name).alias(name) for name in paired],
        )
    )

    def agrees(name: str) -> Column:
        before = col(f"old_{name}")
        after = col(f"new_{name}")
        return (
            is_close(before, after)
            if new.schema[name].dataType == DOUBLE
            else before.eqNullSafe(after)
        )

    is_same = reduce(and_, map(agrees, values), col("old") + col("new") == 2)
    outcome = (
        when(col("old") == 0, "added")
        .when(col("new") == 0, "removed")
        .when(is_same, "same")
        .otherwise("changed")
    )
    return per_key.select(*key, outcome.alias("outcome"), *paired)


def outcome_counts() -> list[Column]:
    """Aggregates over ``differences``: the number of keys with each outcome."""
    return [count_if(col("outcome") == outcome).alias(outcome) for outcome in OUTCOMES]
