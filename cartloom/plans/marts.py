"""The three mart jobs: read the extracts, overwrite a warehouse table, read it back and show a preview."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cartloom.customers import churn
from cartloom.customers.churn import ChurnRule
from cartloom.quality.differences import diff_tables
from cartloom.reviews import mart as reviews
from cartloom.sales import mart as sales
from cartloom.schemas import CUSTOMERS, ITEMS, ORDERS, PRODUCTS, REVIEWS
from cartloom.settings import Settings
from cartloom.sources.extracts import Source
from cartloom.sources.warehouse import Warehouse

PREVIEW_ROWS = 10


@dataclass(frozen=True)
class Mart:
    """A warehouse table and how to build it. ``control`` is a SQL expression whose sum is used to reconcile a load."""

    name: str
    table: str
    key: tuple[str, ...]
    control: str
    build: Callable[[Source, ChurnRule], DataFrame]
    split_by: str | None = None

    def publish(
        self, source: Source, warehouse: Warehouse, rule: ChurnRule = ChurnRule()
    ) -> DataFrame:
        """Overwrite the mart's table and read it back from the warehouse."""
        warehouse.replace(self.table, self.build(source, rule), self.split_by)
        return self.read(warehouse)

    def read(self, warehouse: Warehouse) -> DataFrame:
        return warehouse.read(self.table, self.split_by)

    def preview(self, published: DataFrame, rows: int = PREVIEW_ROWS) -> DataFrame:
        """Return the first rows ordered by key, so runs can be compared. Unlike ``show``, this scans all rows."""
        return published.orderBy(*self.key).limit(rows)


SALES_MART = Mart(
    name="sales",
    table="sales_freight_mart",
    key=sales.MART_KEY,
    control="total_sales",
    build=lambda source, _: sales.sales_mart(source.read(ITEMS), source.read(ORDERS)),
    split_by="order_id",
)
REVIEW_MART = Mart(
    name="review",
    table="review_score_mart",
    key=reviews.MART_KEY,
    control="avg_review_score",
    build=lambda source, _: reviews.review_mart(
        source.read(ITEMS), source.read(REVIEWS), source.read(PRODUCTS)
    ),
    split_by="order_id",
)
CHURN_MART = Mart(
    name="churn",
    table="churn_retention_summary",
    key=("status",),
    control="if(status = 'churned', customer_count, 0)",
    build=lambda source, rule: churn.build_retention_summary(
        source.read(CUSTOMERS), source.read(ORDERS), rule
    ),
)
MARTS = {mart.name: mart for mart in (SALES_MART, REVIEW_MART, CHURN_MART)}


def run_mart(
    spark: SparkSession, mart: Mart, settings: Settings, rule: ChurnRule = ChurnRule()
) -> DataFrame:
    """Run one mart job end to end. The job is idempotent, so rerun it to recover from a failure at any point."""
    published = mart.publish(
        settings.open_extracts(spark), settings.open_warehouse(spark), rule
    )
    published.show(PREVIEW_ROWS)
    return published


def compare_mart(
    spark: SparkSession, mart: Mart, settings: Settings, rule: ChurnRule = ChurnRule()
) -> DataFrame:
    """Return a row-level diff of the published table against a fresh build, without writing to the warehouse."""
    rebuilt = mart.build(settings.open_extracts(spark), rule)
    return diff_tables(mart.read(settings.open_warehouse(spark)), rebuilt, mart.key)
