"""Incrementally update the orders table and the sales mart from the change log."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, percentile_approx, struct
from pyspark.sql.types import StructType

from cartloom.functions.times import epoch_micros, from_epoch_micros
from cartloom.operators.frames import filter_not_null
from cartloom.operators.keys import KeySet
from cartloom.sales.mart import MART_SCHEMA, sales_mart
from cartloom.schemas import CHANGES, ORDERS
from cartloom.sources.store import UpsertTable

_STORED_SCHEMA = StructType(
    [field for field in CHANGES.schema if field.name != "received_at"]
)


def split_into_arrival_batches(
    changes: DataFrame, num_batches: int
) -> Iterator[DataFrame]:
    """Split the change log by ``received_at`` into up to ``num_batches`` batches of roughly equal size.

    Changes with the same timestamp stay in one batch. A log with two distinct timestamps yields at least two batches.
    """
    received_micros = epoch_micros("received_at")
    fractions = [batch / num_batches for batch in range(num_batches)]
    quantiles, max_micros = changes.agg(
        percentile_approx(received_micros, fractions), F.max(received_micros)
    ).first()
    if max_micros is None:
        return
    starts = sorted(
        set(quantiles)
        if len(set(quantiles)) == num_batches
        else {*quantiles, max_micros}
    )
    boundaries = [from_epoch_micros(start) for start in starts[1:]]
    for start, end in zip([None, *boundaries], [*boundaries, None]):
        batch = (
            changes if start is None else changes.filter(col("received_at") >= start)
        )
        yield batch if end is None else batch.filter(col("received_at") < end)


class OrderStore:
    """The stored orders table.

    Records the last change applied to each order, including tombstones for deletes. Only newer changes are applied,
    so batches may arrive out of order or be replayed, and an interrupted run can simply be rerun.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.table = UpsertTable(spark, folder, _STORED_SCHEMA, ["order_id"])

    def load(self, orders: DataFrame) -> None:
        """Load the initial orders snapshot, including duplicates, unless the table is already initialized."""
        cdc_defaults = {"change_id": None, "changed_at": None, "is_deleted": False}
        self.table.load(
            orders.withColumns(
                {
                    name: lit(value).cast(_STORED_SCHEMA[name].dataType)
                    for name, value in cdc_defaults.items()
                }
            )
        )

    def merge(self, changes: DataFrame) -> None:
        """Upsert each order's latest change, replacing all of its stored rows only if the change is newer."""
        sequence_key = struct("changed_at", "change_id")
        latest_changes = changes.groupBy("order_id").agg(
            max_by(struct(*_STORED_SCHEMA.fieldNames()), sequence_key).alias("change"),
            F.max(sequence_key).alias("offered"),
        )
        stored = self.table.read(among=KeySet(changes, ["order_id"]))
        applied_changes = filter_not_null(stored, "change_id").select(
            "order_id", sequence_key.alias("taken")
        )
        updates = latest_changes.join(applied_changes, "order_id", "left").filter(
            col("taken").isNull() | (col("offered") > col("taken"))
        )
        self.table.upsert((self.table.version() or 0) + 1, updates.select("change.*"))

    def read(self) -> DataFrame:
        """Read the current orders, excluding deleted ones."""
        return _exclude_deleted(self.table.read())


class IncrementalSalesMart:
    """The stored sales mart, updated from an ``OrderStore`` one version at a time."""

    def __init__(self, spark: SparkSession, folder: str):
        self.table = UpsertTable(spark, folder, MART_SCHEMA, ["order_id"])

    def catch_up(self, items: DataFrame, order_store: OrderStore) -> None:
        """Run the initial load if needed, then recompute only the orders changed in each unprocessed version.

        Only the changed orders' ``items`` are shuffled. Write them with ``cluster_by_bucket`` on order ID to scan less too.
        """
        if self.table.version() is None:
            self.table.load(
                sales_mart(items, _exclude_deleted(order_store.table.read(before=1)))
            )
        for version in range(
            self.table.version() + 1, (order_store.table.version() or 0) + 1
        ):
            changed_orders = order_store.table.written_at(version)
            affected_items = KeySet(changed_orders, ["order_id"]).sift(items)
            self.table.upsert(
                version,
                sales_mart(affected_items, _exclude_deleted(changed_orders)),
                cleared=changed_orders,
            )

    def read(self) -> DataFrame:
        """Read the current mart."""
        return self.table.read()


def _exclude_deleted(stored: DataFrame) -> DataFrame:
    return stored.filter(~col("is_deleted")).select(*ORDERS.columns)
