"""The sales mart: price and freight per order, product and seller.

Each item row is joined to every row of its order, regardless of status. Inputs are not deduplicated, so a
duplicate order row double counts its items; ``reconcile`` reports the impact on the totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, max_by, struct, when

from cartloom.functions.amounts import sum_or_zero
from cartloom.operators.frames import labels, filter_not_null, union_by_name
from cartloom.operators.joins import skew_join
from cartloom.schemas import DOUBLE, TEXT, schema_of
from cartloom.session import checkpoint

LINE_KEY = ("order_id", "product_id", "seller_id")
MART_KEY = (*LINE_KEY, "customer_id", "order_status")
TOTALS = ("total_sales", "total_freight")
AVERAGES = ("avg_sales", "avg_freight")
MART_SCHEMA = schema_of(
    **dict.fromkeys(MART_KEY, TEXT), **dict.fromkeys(TOTALS + AVERAGES, DOUBLE)
)

OUTCOMES = ("no_order_id", "unknown_order", "once", "multiplied")


def join_items_with_orders(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Return the mart's detail rows: each item joined to the customer and status of every matching order row."""
    return skew_join(
        items, orders.select("order_id", "customer_id", "order_status"), "order_id"
    )


def order_lines(items: DataFrame) -> DataFrame:
    """Compute totals and averages per order, product and seller. Also supports streaming DataFrames."""
    return (
        filter_not_null(items, "order_id")
        .groupBy(*LINE_KEY)
        .agg(
            F.sum("price").alias("total_sales"),
            F.sum("freight_value").alias("total_freight"),
            avg("price").alias("avg_sales"),
            avg("freight_value").alias("avg_freight"),
        )
    )


def count_order_variants(orders: DataFrame) -> DataFrame:
    """Count the extract's rows per order, customer and status as ``copies``."""
    return (
        filter_not_null(orders, "order_id")
        .groupBy("order_id", "customer_id", "order_status")
        .agg(count("*").alias("copies"))
    )


def build_mart_rows(
    lines: DataFrame, variants: DataFrame, *extra_cols: str
) -> DataFrame:
    """Join the results of ``order_lines`` and ``count_order_variants`` into mart rows, keeping any ``extra_cols``.

    Duplicate order rows scale the totals but not the averages.
    """
    totals = [(col(name) * col("copies")).alias(name) for name in TOTALS]
    return skew_join(lines, variants, "order_id").select(
        *MART_KEY, *totals, *AVERAGES, *extra_cols
    )


def sales_mart(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute total and average price and freight per order, product, seller, customer and status.

    Both sides are pre-aggregated, so the join produces rows at the mart's grain. An order with a million
    items and a million duplicate rows requires processing two million rows, not their Cartesian product.
    """
    return build_mart_rows(order_lines(items), count_order_variants(orders))


def reconcile(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Report item counts and source versus mart amounts, grouped by how often the mart counts each item."""
    per_order = items.groupBy("order_id").agg(
        count("*").alias("item_rows"),
        F.sum("price").alias("sales"),
        F.sum("freight_value").alias("freight"),
    )
    order_row_counts = orders.groupBy("order_id").agg(count("*").alias("copies"))
    outcome = (
        when(col("order_id").isNull(), "no_order_id")
        .when(col("copies").isNull(), "unknown_order")
        .when(col("copies") == 1, "once")
        .otherwise("multiplied")
    )
    classified = per_order.join(order_row_counts, "order_id", "left").withColumn(
        "outcome", outcome
    )
    return (
        union_by_name(classified, labels(items.sparkSession, "outcome", OUTCOMES))
        .groupBy("outcome")
        .agg(
            sum_or_zero("item_rows").alias("item_rows"),
            sum_or_zero("sales").alias("source_sales"),
            sum_or_zero(col("sales") * col("copies")).alias("mart_sales"),
            sum_or_zero("freight").alias("source_freight"),
            sum_or_zero(col("freight") * col("copies")).alias("mart_freight"),
        )
    )


def compute_restatement(
    items: DataFrame, orders: DataFrame, changes: DataFrame
) -> DataFrame:
    """Compute, per status, the orders and sales that applying the change log would remove from and add to the mart.

    All existing rows of a changed order are replaced by its latest change, or removed if that change is a delete.
    """
    latest_changes = changes.groupBy("order_id").agg(
        max_by(
            struct("is_deleted", "order_status"), struct("changed_at", "change_id")
        ).alias("change")
    )
    changed_orders = checkpoint(
        latest_changes.join(
            items.groupBy("order_id").agg(F.sum("price").alias("sales")), "order_id"
        )
    )
    existing_orders = orders.groupBy("order_id", "order_status").agg(
        count("*").alias("copies")
    )
    removals = skew_join(existing_orders, changed_orders, "order_id").select(
        "order_status",
        lit(1).alias("orders_out"),
        (col("sales") * col("copies")).alias("sales_out"),
    )
    additions = changed_orders.filter(~col("change.is_deleted")).select(
        "change.order_status", lit(1).alias("orders_in"), col("sales").alias("sales_in")
    )
    metric_cols = ("orders_out", "orders_in", "sales_out", "sales_in")
    return (
        union_by_name(removals, additions)
        .groupBy("order_status")
        .agg(*[sum_or_zero(name).alias(name) for name in metric_cols])
    )
