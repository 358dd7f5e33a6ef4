"""Expressions for prices, freight and other floating-point amounts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, greatest, lit

# Prices at or above this limit are data errors, and too large to sum exactly in cents.
PRICE_CEILING = 1e9


def is_finite(amount: Column | str) -> Column:
    """Check whether ``amount`` is neither NaN nor infinite. Null input returns null."""
    return F.abs(amount) < float("inf")


def is_close(left: Column, right: Column, tolerance: float = 1e-9) -> Column:
    """Check null-safe equality within ``tolerance``, allowing for floating-point error from summation order."""
    abs_diff = F.abs(left - right)
    scale = greatest(F.abs(left), F.abs(right), lit(1.0))
    return left.eqNullSafe(right) | coalesce(
        is_finite(abs_diff) & (abs_diff <= tolerance * scale), lit(False)
    )


def is_plausible_price(price: Column) -> Column:
    """Check whether ``price`` is strictly between zero and ``PRICE_CEILING``."""
    return (price > 0) & (price < PRICE_CEILING)


def to_cents(amount: Column) -> Column:
    """Cast ``amount`` to decimal for exact sums, rounding its decimal representation half up to two places."""
    return amount.cast("decimal(18,2)")


def sum_or_zero(amount: Column | str) -> Column:
    """Sum ``amount``, returning 0 instead of null when there are no non-null values."""
    return coalesce(F.sum(amount), lit(0))
