"""Address standardization, so spelling variants do not split a city or state in geographic reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    lpad,
    min_by,
    regexp_replace,
    struct,
    trim,
    when,
)

from cartloom.entities import PERSON_ID_COL
from cartloom.functions.text import fold, upper
from cartloom.operators.joins import lookup

ZIP_DIGITS = 5


def standardize_addresses(customers: DataFrame) -> DataFrame:
    """Standardize the address of each customer row and flag changed rows as ``corrected``.

    Short numeric zip prefixes are left-padded with zeros, and states are trimmed and uppercased. City names
    that differ only in case, spacing or Unicode form map to their most frequent spelling, with ties broken
    by the lexicographically smallest.
    """
    zip_prefix = col("customer_zip_code_prefix")
    city = col("customer_city")
    state = col("customer_state")
    # Aggregate first so normalization runs once per distinct spelling instead of once per row.
    spelling_counts = (
        customers.filter(city.isNotNull())
        .groupBy(city)
        .count()
        .withColumn("town", trim(regexp_replace(fold(city), " +", " ")))
    )
    canonical_cities = spelling_counts.groupBy("town").agg(
        min_by(city, struct(-col("count"), city)).alias("usual")
    )
    standardized_cols = {
        "customer_zip_code_prefix": when(
            zip_prefix.rlike(rf"\A[0-9]{{1,{ZIP_DIGITS}}}\z"),
            lpad(zip_prefix, ZIP_DIGITS, "0"),
        ).otherwise(zip_prefix),
        "customer_city": col("usual"),
        "customer_state": upper(trim(state)),
    }
    return lookup(
        customers,
        lookup(spelling_counts, canonical_cities, "town").select(city, "usual"),
        "customer_city",
    ).select(
        "customer_id",
        PERSON_ID_COL,
        *[expr.alias(name) for name, expr in standardized_cols.items()],
        (array(*standardized_cols) != array(*standardized_cols.values())).alias(
            "corrected"
        ),
    )
