"""Deterministic sampling of people and all their related rows, for developing and testing jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, lit, shiftrightunsigned, xxhash64

from cartloom.customers.attribution import compute_person_subtotals
from cartloom.entities import PERSON_ID_COL
from cartloom.functions.amounts import sum_or_zero
from cartloom.operators.frames import union_by_name, sum_columns
from cartloom.operators.joins import lookup, skew_join
from cartloom.schemas import CUSTOMERS, ITEMS, ORDERS, REVIEWS, Dataset
from cartloom.sources.extracts import Source
from cartloom.sources.store import replace_table


def is_sampled(person_id: Column, fraction: float, seed: int) -> Column:
    """Sample by hashing only the ID and seed, so membership is stable across reruns and independent of other rows."""
    uniform = shiftrightunsigned(xxhash64(lit(seed), person_id), 11) / float(2**53)
    return person_id.isNotNull() & (uniform < fraction)


def write_sample(
    source: Source, output_dir: str, fraction: float = 0.1, seed: int = 1
) -> DataFrame:
    """Write the sampled people's customer, order, item and review rows, and return row counts per person.

    Table schemas are preserved, and a row shared by two sampled people is written only once.
    """

    def write_matching_rows(
        dataset: Dataset, parent_df: DataFrame, join_key: str
    ) -> DataFrame:
        matched = skew_join(
            source.read(dataset),
            parent_df.select(join_key).distinct(),
            join_key,
            "left_semi",
        )
        return replace_table(
            matched.select(*dataset.columns), f"{output_dir}/{dataset.table}"
        )

    sampled = source.read(CUSTOMERS).filter(
        is_sampled(col(PERSON_ID_COL), fraction, seed)
    )
    customers = replace_table(sampled, f"{output_dir}/{CUSTOMERS.table}")
    orders = write_matching_rows(ORDERS, customers, "customer_id")
    return count_rows_per_person(
        customers,
        orders,
        write_matching_rows(ITEMS, orders, "order_id"),
        write_matching_rows(REVIEWS, orders, "order_id"),
    )


def count_rows_per_person(
    customers: DataFrame, orders: DataFrame, items: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Count the customer, order, item and review rows for each person."""
    customer_counts = customers.groupBy(PERSON_ID_COL, "customer_id").agg(
        count("*").alias("customer_rows")
    )
    order_counts = orders.groupBy("customer_id").agg(count("*").alias("order_rows"))
    detail_counts = (
        union_by_name(
            items.select("order_id", lit(1).alias("item")),
            reviews.select("order_id", lit(1).alias("review")),
        )
        .groupBy("order_id")
        .agg(count("item").alias("item_rows"), count("review").alias("review_rows"))
    )
    subtotals = compute_person_subtotals(
        customers,
        orders,
        lambda df, key: df.groupBy(key).agg(*sum_columns("item_rows", "review_rows")),
        detail_counts,
    )
    count_cols = ("customer_rows", "order_rows", "item_rows", "review_rows")
    return (
        union_by_name(lookup(customer_counts, order_counts, "customer_id"), subtotals)
        .groupBy(PERSON_ID_COL)
        .agg(*[sum_or_zero(name).alias(name) for name in count_cols])
    )
