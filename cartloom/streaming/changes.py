"""Streaming jobs over order change events."""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    date_from_unix_date,
    isnull,
    lit,
    struct,
    to_date,
    unix_date,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from cartloom.delivery.history import state_after_change
from cartloom.delivery.progress import CANCELED_STATUSES
from cartloom.entities import ESTIMATED_DELIVERY_COL
from cartloom.functions.times import hour_start, midnight, watermark_time
from cartloom.operators.frames import filter_not_null, union_by_name, sum_columns
from cartloom.schemas import CHANGES, LONG, TEXT, TIMESTAMP, schema_of
from cartloom.sources.store import AppendOnlyTable, UpsertTable, VersionedTable
from cartloom.streaming.job import StreamJob, deduplicate_stream

_HOUR_STATE_KEY = ("hour_start", "state")
_DEADLINE_SCHEMA = schema_of(order_id=TEXT, deadline=TIMESTAMP, closed_at=TIMESTAMP)


class HourlyStatusCounts(StreamJob):
    """Counts deduplicated changes per hour and state.

    Changes must arrive in ``received_at`` order. Those received more than ``ALLOWED_DELAY`` after their
    event time go to ``late_rows``, so deduplication state only needs to be retained for that long.
    """

    ALLOWED_DELAY = dt.timedelta(days=7)

    def start(self, changes: DataFrame) -> StreamingQuery:
        is_late = col("received_at") > col("changed_at") + lit(self.ALLOWED_DELAY)
        # Late rows use received_at to pass the watermark and keep all columns to avoid being mistaken for duplicates.
        events = self._watermarked(
            changes, when(is_late, col("received_at")).otherwise(col("changed_at"))
        )
        late_row = when(is_late, struct(*CHANGES.columns)).alias("late_row")
        events = events.select(
            "event_time",
            "order_id",
            "changed_at",
            state_after_change().alias("state"),
            late_row,
        )
        # Spark uses the minimum of multiple watermarks. This branch emits no rows, but prevents a
        # future-dated change from advancing the global watermark past on-time changes.
        received_times = self._watermarked(changes, col("received_at")).select(
            "event_time"
        )
        watermark_guard = received_times.filter(unix_micros("event_time") < 0)
        return self._start(
            deduplicate_stream(union_by_name(events, watermark_guard)), self._store
        )

    def read(self) -> DataFrame:
        return self._counts.read()

    def late_rows(self) -> DataFrame:
        """Return the changes that arrived too late to be counted."""
        return self._late.all()

    def _watermarked(self, changes: DataFrame, event_time: Column) -> DataFrame:
        # Add one second so the watermark does not drop a change that is exactly ALLOWED_DELAY late.
        delay = f"{int(self.ALLOWED_DELAY.total_seconds()) + 1} seconds"
        return changes.withColumn(
            "event_time", watermark_time(event_time)
        ).withWatermark("event_time", delay)

    def _store(self, version: int, batch: DataFrame) -> None:
        self._late.write(
            version, filter_not_null(batch, "late_row").select("late_row.*")
        )
        events = batch.filter(isnull("late_row")).select(
            hour_start("changed_at").alias("hour_start"),
            "state",
            lit(1).alias("event_count"),
        )
        existing_counts = self._counts.rows_of(events, before=version)
        self._counts.upsert(
            version,
            union_by_name(existing_counts, events)
            .groupBy(*_HOUR_STATE_KEY)
            .agg(*sum_columns("event_count")),
        )

    @cached_property
    def _counts(self) -> UpsertTable:
        schema = schema_of(hour_start=TIMESTAMP, state=TEXT, event_count=LONG)
        return UpsertTable(self.spark, f"{self.folder}/counts", schema, _HOUR_STATE_KEY)

    @cached_property
    def _late(self) -> AppendOnlyTable:
        return AppendOnlyTable(
            self.spark, f"{self.folder}/late", CHANGES.schema, ["order_id"]
        )


class OverdueAlerts(StreamJob):
    """Alerts on orders still open after their first estimated delivery date. Late changes are never dropped.

    The clock is the maximum event time across all orders. Each batch raises alerts for newly passed deadlines,
    even for orders with no new changes, and re-evaluates the orders it contains, which may retract an alert.
    """

    def start(self, changes: DataFrame) -> StreamingQuery:
        delivery_estimate = when(
            col(ESTIMATED_DELIVERY_COL).isNotNull(),
            struct("changed_at", "change_id", ESTIMATED_DELIVERY_COL),
        )
        is_closed = col("is_deleted") | col("order_status").isin(
            "delivered", *CANCELED_STATUSES
        )
        orders = changes.groupBy("order_id").agg(
            midnight(
                date_add(to_date(F.min(delivery_estimate)[ESTIMATED_DELIVERY_COL]), 1)
            ).alias("deadline"),
            F.min(when(is_closed, col("changed_at"))).alias("closed_at"),
            F.max("changed_at").alias("changed_at"),
        )
        return self._start(orders, self._store)

    def read(self) -> DataFrame:
        return self._alerts.read()

    def _store(self, version: int, changed_orders: DataFrame) -> None:
        previous_clock = self._clock.latest(before=version)
        clock = self._clock.write(
            version,
            union_by_name(previous_clock, changed_orders).agg(
                F.max("changed_at").alias("changed_at")
            ),
        )
        self._orders.upsert(version, changed_orders)

        deadline = col("deadline")
        closed_at = col("closed_at")
        is_overdue = (deadline <= _start_of_day(clock)) & (
            closed_at.isNull() | (closed_at >= deadline)
        )
        newly_overdue = self._orders.rows_where(
            is_overdue & (deadline > _start_of_day(previous_clock)), before=version
        )
        alert_candidates = union_by_name(
            newly_overdue.join(changed_orders, "order_id", "left_anti"), changed_orders
        )
        self._alerts.upsert(
            version,
            alert_candidates.filter(is_overdue),
            cleared=self._alerts.rows_of(changed_orders, before=version),
        )

    @cached_property
    def _clock(self) -> VersionedTable:
        return VersionedTable(
            self.spark, f"{self.folder}/clock", schema_of(changed_at=TIMESTAMP)
        )

    @cached_property
    def _orders(self) -> UpsertTable:
        return UpsertTable(
            self.spark, f"{self.folder}/orders", _DEADLINE_SCHEMA, ["order_id"]
        )

    @cached_property
    def _alerts(self) -> UpsertTable:
        return UpsertTable(
            self.spark, f"{self.folder}/alerts", _DEADLINE_SCHEMA, ["order_id"]
        )


def _start_of_day(clock: DataFrame) -> Column:
    """Truncate the clock to midnight, as deadlines have day granularity. Return a literal to enable file skipping."""
    return midnight(
        date_from_unix_date(
            lit(clock.agg(unix_date(F.max(to_date("changed_at")))).first()[0])
        )
    )
