"""Streaming jobs for order items."""

from __future__ import annotations

from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from cartloom.sales.mart import (
    LINE_KEY,
    MART_SCHEMA,
    build_mart_rows,
    order_lines,
    count_order_variants,
)
from cartloom.schemas import ITEMS
from cartloom.sources.store import AppendOnlyTable, UpsertTable
from cartloom.streaming.job import StaticLookupTable, StreamJob, deduplicate_stream


class ItemLoad(StreamJob):
    """Appends deduplicated item rows to a table, with no time limit on duplicate detection."""

    def start(self, items: DataFrame) -> StreamingQuery:
        return self._start(deduplicate_stream(items), self._items.write)

    def read(self) -> DataFrame:
        return self._items.all()

    @cached_property
    def _items(self) -> AppendOnlyTable:
        return AppendOnlyTable(
            self.spark, f"{self.folder}/items", ITEMS.schema, ["order_id"]
        )


class LiveSalesMart(StreamJob):
    """Incrementally updates the sales mart to match a batch rebuild. Late-arriving items are never dropped.

    Spark's state store holds the running sums, so each micro-batch joins and upserts only the changed groups.
    """

    def start(self, items: DataFrame, orders: DataFrame) -> StreamingQuery:
        return self._start(
            order_lines(items),
            partial(
                self._store, StaticLookupTable(count_order_variants(orders), "order_id")
            ),
        )

    def read(self) -> DataFrame:
        return self._mart.read()

    def _store(
        self, order_variants: StaticLookupTable, version: int, lines: DataFrame
    ) -> None:
        self._mart.upsert(
            version, build_mart_rows(lines, order_variants.for_join(lines))
        )

    @cached_property
    def _mart(self) -> UpsertTable:
        return UpsertTable(self.spark, f"{self.folder}/mart", MART_SCHEMA, LINE_KEY)
