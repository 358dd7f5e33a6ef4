"""Checks on the typed tables: primary keys, referential integrity, column profiles and order timelines."""

from __future__ import annotations

from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    array_size,
    col,
    datediff,
    explode,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    struct,
    when,
)

from cartloom.entities import (
    APPROVED_AT_COL,
    CATEGORY_COL,
    DELIVERED_AT_COL,
    ESTIMATED_DELIVERY_COL,
    PURCHASED_AT_COL,
    SHIPPED_AT_COL,
)
from cartloom.functions.amounts import sum_or_zero
from cartloom.functions.sketches import distinct_sketch, merge_bucket
from cartloom.operators.frames import union_by_name
from cartloom.schemas import (
    CUSTOMERS,
    EXTRACTS,
    ITEMS,
    ORDERS,
    PRODUCTS,
    REVIEWS,
    TRANSLATIONS,
    Dataset,
)
from cartloom.sources.extracts import Source
from cartloom.sources.store import replace_table

# Accepted values for order_status.
VALID_STATUSES = (
    "created",
    "approved",
    "invoiced",
    "processing",
    "shipped",
    "delivered",
    "canceled",
    "unavailable",
)

PRIMARY_KEYS = (
    (ORDERS, ("order_id",)),
    (ITEMS, ("order_id", "order_item_id")),
    (CUSTOMERS, ("customer_id",)),
    (PRODUCTS, ("product_id",)),
    (REVIEWS, ("review_id", "order_id")),
)


class ReferentialCheck(NamedTuple):
    """A check that each value in ``source`` also occurs in the same column of ``target``."""

    name: str
    source: Dataset
    target: Dataset


REFERENTIAL_CHECKS = {
    "order_id": (
        ReferentialCheck("unknown_order", ITEMS, ORDERS),
        ReferentialCheck("unknown_order", REVIEWS, ORDERS),
        ReferentialCheck("no_items", ORDERS, ITEMS),
    ),
    "product_id": (ReferentialCheck("unknown_product", ITEMS, PRODUCTS),),
    "customer_id": (ReferentialCheck("unknown_customer", ORDERS, CUSTOMERS),),
    CATEGORY_COL: (ReferentialCheck("untranslated", PRODUCTS, TRANSLATIONS),),
}


def check_key_integrity(source: Source) -> DataFrame:
    """Run primary key and referential checks, returning ``failures`` and ``table_rows`` per table and check."""
    return union_by_name(
        *[
            _check_primary_key(source.read(dataset), dataset, key_cols)
            for dataset, key_cols in PRIMARY_KEYS
        ],
        *[
            _check_references(source, column, checks)
            for column, checks in REFERENTIAL_CHECKS.items()
        ],
    )


def profile_columns(source: Source) -> DataFrame:
    """Compute row, null and approximate distinct counts for every column, in one pass over each extract."""
    return union_by_name(
        *[_profile_table(source.read(dataset), dataset.table) for dataset in EXTRACTS]
    )


def get_timeline_violations() -> Column:
    """Return an array of the rule names that an order row violates. Null timestamps are never out of sequence."""
    status = col("order_status")
    rules = {
        "approved_before_purchase": col(APPROVED_AT_COL) < col(PURCHASED_AT_COL),
        "carrier_before_approval": col(SHIPPED_AT_COL) < col(APPROVED_AT_COL),
        "delivered_before_carrier": col(DELIVERED_AT_COL) < col(SHIPPED_AT_COL),
        "estimate_before_purchase": datediff(ESTIMATED_DELIVERY_COL, PURCHASED_AT_COL)
        < 0,
        "no_purchase_time": col(PURCHASED_AT_COL).isNull(),
        "delivered_without_date": (status == "delivered")
        & col(DELIVERED_AT_COL).isNull(),
        "unknown_status": status.isNull() | ~status.isin(*VALID_STATUSES),
    }
    return array_remove(
        array(
            *[
                when(is_violated, name).otherwise("")
                for name, is_violated in rules.items()
            ]
        ),
        "",
    )


def quarantine_orders(orders: DataFrame, output_dir: str) -> DataFrame:
    """Write each order row to ``checked`` or ``quarantine``, and return violation counts per order and rule."""
    flagged_orders = orders.withColumn("broken_rules", get_timeline_violations())
    is_valid = array_size("broken_rules") == 0
    replace_table(
        flagged_orders.filter(is_valid).drop("broken_rules"), f"{output_dir}/checked"
    )
    return (
        replace_table(flagged_orders.filter(~is_valid), f"{output_dir}/quarantine")
        .select("order_id", explode("broken_rules").alias("rule"))
        .groupBy("order_id", "rule")
        .agg(F.count("*").alias("row_count"))
    )


def _check_primary_key(
    df: DataFrame, dataset: Dataset, key_cols: tuple[str, ...]
) -> DataFrame:
    per_key = (
        df.groupBy(*dataset.columns)
        .count()
        .groupBy(*key_cols)
        .agg(F.sum("count").alias("rows"), F.count("*").alias("variants"))
    )
    has_null_key = reduce(or_, (col(name).isNull() for name in key_cols))
    failure_counts = {
        "null_key": when(has_null_key, col("rows")),
        "repeated_row": col("rows") - col("variants"),
        "conflicting_key": when(~has_null_key & (col("variants") > 1), 1),
    }
    return _aggregate_to_rows(
        per_key,
        [
            _build_check_result(dataset, name, count, "rows")
            for name, count in failure_counts.items()
        ],
    )


def _check_references(
    source: Source, column: str, checks: tuple[ReferentialCheck, ...]
) -> DataFrame:
    """Run all referential checks on ``column`` from one aggregation of per-table value counts, without a join."""
    tables = {
        dataset.table: dataset
        for check in checks
        for dataset in (check.source, check.target)
    }
    counts = (
        union_by_name(
            *[
                source.read(dataset).select(column, lit(1).alias(table))
                for table, dataset in tables.items()
            ]
        )
        .groupBy(column)
        .agg(*[F.count(table).alias(table) for table in tables])
    )

    def count_orphans(check: ReferentialCheck) -> Column:
        return when(
            col(column).isNotNull() & (col(check.target.table) == 0),
            col(check.source.table),
        )

    return _aggregate_to_rows(
        counts,
        [
            _build_check_result(
                check.source, check.name, count_orphans(check), check.source.table
            )
            for check in checks
        ],
    )


def _build_check_result(
    dataset: Dataset, check_name: str, failure_count: Column, row_count_col: str
) -> Column:
    return struct(
        lit(dataset.table).alias("table_name"),
        lit(check_name).alias("check_name"),
        sum_or_zero(failure_count).alias("failures"),
        sum_or_zero(row_count_col).alias("table_rows"),
    )


def _profile_table(df: DataFrame, table: str) -> DataFrame:
    bucket_stats = df.groupBy(merge_bucket()).agg(
        F.count("*").alias("rows"),
        *[F.count(name).alias(f"{name}_filled") for name in df.columns],
        *[distinct_sketch(col(name)).alias(f"{name}_sketch") for name in df.columns],
    )
    profiles = [
        struct(
            lit(table).alias("table_name"),
            lit(name).alias("column_name"),
            sum_or_zero("rows").alias("row_count"),
            sum_or_zero(col("rows") - col(f"{name}_filled")).alias("null_count"),
            hll_sketch_estimate(hll_union_agg(f"{name}_sketch")).alias(
                "approx_distinct"
            ),
        )
        for name in df.columns
    ]
    return _aggregate_to_rows(bucket_stats, profiles)


def _aggregate_to_rows(df: DataFrame, aggregates: list[Column]) -> DataFrame:
    """Run a global aggregation and return one row per struct in ``aggregates``, even if ``df`` is empty."""
    return df.agg(array(*aggregates).alias("results")).select(inline("results"))
