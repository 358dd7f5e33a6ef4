"""Streaming jobs that track orders per person. Late orders are never dropped."""

from __future__ import annotations

import datetime as dt
from functools import cached_property, partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, to_date, when
from pyspark.sql.streaming import StreamingQuery

from cartloom.customers.churn import LAST_PURCHASE_COL, ChurnRule, status_label
from cartloom.entities import (
    PERSON_ID_COL,
    PURCHASED_AT_COL,
    filter_valid_purchases,
    get_record_person_mapping,
)
from cartloom.functions.times import midnight
from cartloom.operators.frames import deduplicate_by_key, union_by_name
from cartloom.operators.joins import skew_join
from cartloom.operators.keys import KeySet
from cartloom.schemas import LONG, TEXT, TIMESTAMP, schema_of
from cartloom.session import checkpoint
from cartloom.sources.store import AppendOnlyTable, UpsertTable
from cartloom.streaming.job import StaticLookupTable, StreamJob


class LiveChurnStatus(StreamJob):
    """Tracks each buyer's last purchase. Churn status is derived at read time, so any as-of date can be used."""

    def start(self, orders: DataFrame, customers: DataFrame) -> StreamingQuery:
        person_lookup = StaticLookupTable(
            get_record_person_mapping(customers), "customer_id"
        )
        return self._start(
            _get_purchase_times(orders), partial(self._store, person_lookup)
        )

    def read(self, rule: ChurnRule = ChurnRule()) -> DataFrame:
        return self._people.read().withColumn("status", status_label(rule.flag()))

    def _store(
        self, person_lookup: StaticLookupTable, version: int, batch: DataFrame
    ) -> None:
        latest_by_customer = deduplicate_by_key(
            batch, "customer_id", PURCHASED_AT_COL
        ).withColumnRenamed(PURCHASED_AT_COL, LAST_PURCHASE_COL)
        person_purchases = skew_join(
            person_lookup.for_join(batch), latest_by_customer, "customer_id"
        )
        latest_by_person = checkpoint(
            deduplicate_by_key(person_purchases, PERSON_ID_COL, LAST_PURCHASE_COL)
        )
        existing_purchases = self._people.rows_of(
            latest_by_person, before=version
        ).withColumnRenamed(LAST_PURCHASE_COL, "known")
        is_newer = col("known").isNull() | (col(LAST_PURCHASE_COL) > col("known"))
        self._people.upsert(
            version,
            latest_by_person.join(existing_purchases, PERSON_ID_COL, "left").filter(
                is_newer
            ),
        )

    @cached_property
    def _people(self) -> UpsertTable:
        schema = schema_of(customer_unique_id=TEXT, last_purchase_date=TIMESTAMP)
        return UpsertTable(self.spark, f"{self.folder}/people", schema, [PERSON_ID_COL])


class ActivitySessions(StreamJob):
    """Groups each person's purchases into sessions, split by inactivity longer than ``GAP``.

    Spark's session windows would need a watermark, which drops late orders. Instead, each batch merges its
    new purchase times into each person's stored sessions, which may extend a session or merge two.
    """

    GAP = dt.timedelta(days=ChurnRule.lookback_days)

    def start(self, orders: DataFrame, customers: DataFrame) -> StreamingQuery:
        person_lookup = StaticLookupTable(
            get_record_person_mapping(customers), "customer_id"
        )
        return self._start(
            _get_purchase_times(orders), partial(self._store, person_lookup)
        )

    def read(self) -> DataFrame:
        """Return all sessions. ``churned_at`` is set once the latest purchase overall is past the session's expiry."""
        max_event_time = self._times.all().agg(F.max(PURCHASED_AT_COL)).scalar()
        expires_at = col("spell_end") + lit(self.GAP)
        return self._spells.read().withColumn(
            "churned_at", when(expires_at < max_event_time, expires_at)
        )

    def _store(
        self, person_lookup: StaticLookupTable, version: int, batch: DataFrame
    ) -> None:
        new_times = self._times.write(
            version, self._unseen_times(person_lookup, version, batch)
        )
        # Same-day purchases always share a session, so pre-aggregate to one row per person and calendar day.
        daily_intervals = new_times.groupBy(
            PERSON_ID_COL, to_date(PURCHASED_AT_COL).alias("day")
        ).agg(
            F.min(PURCHASED_AT_COL).alias("spell_start"),
            F.max(PURCHASED_AT_COL).alias("spell_end"),
            count("*").alias("purchase_count"),
        )
        self._spells.upsert(
            version,
            self._unite(
                union_by_name(
                    self._spells.rows_of(new_times, before=version), daily_intervals
                )
            ),
        )

    def _unseen_times(
        self, person_lookup: StaticLookupTable, version: int, batch: DataFrame
    ) -> DataFrame:
        person_purchases = skew_join(
            batch.distinct(), person_lookup.for_join(batch), "customer_id"
        )
        purchase_times = checkpoint(
            person_purchases.select(PERSON_ID_COL, PURCHASED_AT_COL).distinct()
        )
        # A literal bound lets the scan use Parquet statistics to skip data before the batch's earliest date.
        earliest_date = batch.agg(F.min(to_date(PURCHASED_AT_COL))).first()[0]
        existing_times = self._times.all(
            before=version, among=KeySet(purchase_times, [PERSON_ID_COL])
        )
        return purchase_times.join(
            existing_times.filter(col(PURCHASED_AT_COL) >= midnight(earliest_date)),
            [PERSON_ID_COL, PURCHASED_AT_COL],
            "left_anti",
        )

    def _unite(self, intervals: DataFrame) -> DataFrame:
        person_window = Window.partitionBy(PERSON_ID_COL).orderBy("spell_start")
        previous_expiry = F.max("spell_end").over(
            person_window.rowsBetween(Window.unboundedPreceding, -1)
        ) + lit(self.GAP)
        return (
            intervals.withColumn("breaks", col("spell_start") > previous_expiry)
            .withColumn("spell", count_if("breaks").over(person_window))
            .groupBy(PERSON_ID_COL, "spell")
            .agg(
                F.min("spell_start").alias("spell_start"),
                F.max("spell_end").alias("spell_end"),
                F.sum("purchase_count").alias("purchase_count"),
            )
        )

    @cached_property
    def _times(self) -> AppendOnlyTable:
        schema = schema_of(customer_unique_id=TEXT, order_purchase_timestamp=TIMESTAMP)
        return AppendOnlyTable(
            self.spark, f"{self.folder}/purchase_times", schema, [PERSON_ID_COL]
        )

    @cached_property
    def _spells(self) -> UpsertTable:
        schema = schema_of(
            customer_unique_id=TEXT,
            spell_start=TIMESTAMP,
            spell_end=TIMESTAMP,
            purchase_count=LONG,
        )
        return UpsertTable(self.spark, f"{self.folder}/spells", schema, [PERSON_ID_COL])


def _get_purchase_times(orders: DataFrame) -> DataFrame:
    return filter_valid_purchases(orders).select("customer_id", PURCHASED_AT_COL)
