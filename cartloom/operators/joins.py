"""Equi-joins that let Spark split hot keys across many tasks."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, floor, lit, struct

from cartloom.functions.times import epoch_micros

# Set to false when the inputs are bucketed and have no hot keys, so joins can reuse their partitioning.
SPLIT_HOT_KEYS_SETTING = "spark.cartloom.splitHotKeys"

_KEY_DIGEST_COL = "_key_digest"
_KEY_COL = "_key"


def skew_join(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    nulls_match: bool = False,
) -> DataFrame:
    """Perform ``left.join(right, on, how)`` on a join key that may be heavily skewed.

    Adaptive query execution (AQE) splits a skewed join partition only if both sides come directly from a
    shuffle and nothing downstream relies on the join's partitioning. A side that was just aggregated by the
    join key, as most lookup tables are, silently disables this. Adding a hash of the key to the join keys
    gives the join its own partitioning, so skew handling always applies. Sides that Spark finds to be
    small are still broadcast. In an outer, semi or anti join, the skewed side must be ``left``.

    A plain join is cheaper when both sides have one row per key.
    """
    keys = [on] if isinstance(on, str) else list(on)
    extra_keys = {}
    if left.sparkSession.conf.get(SPLIT_HOT_KEYS_SETTING, "true").lower() != "false":
        # Seed the hash so that consecutive joins on the same key do not share a partitioning.
        extra_keys[_KEY_DIGEST_COL] = F.hash(lit(",".join(right.columns)), *keys)
    if nulls_match:
        extra_keys[_KEY_COL] = struct(*keys)
        joined = left.withColumns(extra_keys).join(
            right.withColumns(extra_keys).drop(*keys), list(extra_keys), how
        )
    else:
        joined = left.withColumns(extra_keys).join(
            right.withColumns(extra_keys), [*extra_keys, *keys], how
        )
    return joined.drop(*extra_keys)


def lookup(
    rows: DataFrame, lookup_table: DataFrame, on: str | Sequence[str]
) -> DataFrame:
    """Left join ``rows`` to ``lookup_table``, which must have one row per key. Unmatched rows get nulls."""
    return skew_join(rows, lookup_table, on, "left")


def interval_join(
    earlier: DataFrame,
    later: DataFrame,
    on: str,
    start_col: str,
    time_col: str,
    span: dt.timedelta,
) -> DataFrame:
    """Join rows with the same key where ``time_col`` is between ``start_col`` and ``start_col + span``, inclusive.

    Timestamps are bucketed into periods of length ``span``, and the bucket is added to the join key. Each row
    is therefore compared with two buckets of the other side rather than its key's entire history.
    """
    span_micros = span // dt.timedelta(microseconds=1)

    def time_bucket(column: str):
        return floor(epoch_micros(column).cast("decimal(20,0)") / span_micros).cast(
            "long"
        )

    bucketed = earlier.withColumn(
        "_period", explode(array(time_bucket(start_col), time_bucket(start_col) + 1))
    )
    pairs = skew_join(
        bucketed, later.withColumn("_period", time_bucket(time_col)), [on, "_period"]
    )
    return pairs.filter(
        col(time_col).between(col(start_col), col(start_col) + lit(span))
    ).drop("_period")
