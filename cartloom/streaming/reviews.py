"""Streaming jobs for reviews. Late-arriving reviews are never dropped."""

from __future__ import annotations

import datetime as dt
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, create_map, explode, lit
from pyspark.sql.streaming import StreamingQuery

from cartloom.entities import (
    ANSWERED_AT_COL,
    CATEGORY_COL,
    DELIVERED_AT_COL,
    review_sort_key,
    filter_delivered_orders,
    has_low_score,
    has_valid_score,
    get_order_categories,
)
from cartloom.operators.frames import filter_not_null, union_by_name, sum_columns
from cartloom.operators.joins import interval_join, skew_join
from cartloom.operators.keys import KeySet
from cartloom.schemas import INT, LONG, TEXT, TIMESTAMP, schema_of
from cartloom.sources.store import AppendOnlyTable, UpsertTable, VersionedTable
from cartloom.streaming.job import StaticLookupTable, StreamJob, deduplicate_stream

_REVIEW_KEY = ("order_id", "review_id")
_AGGREGATE_COLUMNS = ("review_count", "low_count", "score_sum")
_MATCH_SCHEMA = schema_of(
    order_id=TEXT,
    delivered_at=TIMESTAMP,
    review_id=TEXT,
    review_score=INT,
    answered_at=TIMESTAMP,
)


class LiveCategoryScores(StreamJob):
    """Maintains review score aggregates per category as reviews are added and updated.

    Each review's current score is stored with its previous score. A micro-batch adds the current score to the
    order's categories and retracts the previous one, so totals are updated incrementally, never recomputed.
    """

    def start(
        self, reviews: DataFrame, items: DataFrame, products: DataFrame
    ) -> StreamingQuery:
        valid_reviews = (
            filter_not_null(reviews, "order_id")
            .filter(has_valid_score())
            .select(*_REVIEW_KEY, "review_score", ANSWERED_AT_COL)
        )
        return self._start(
            valid_reviews,
            partial(
                self._store,
                StaticLookupTable(get_order_categories(items, products), "order_id"),
            ),
        )

    def read(self) -> DataFrame:
        avg_score = col("score_sum") / col("review_count")
        return self._totals.latest().select(
            CATEGORY_COL,
            "review_count",
            "low_count",
            avg_score.alias("avg_review_score"),
        )

    def _store(
        self, categories: StaticLookupTable, version: int, batch: DataFrame
    ) -> None:
        self._standing.upsert(version, self._revisions(version, batch))
        signed_scores = explode(
            create_map(lit(1), "review_score", lit(-1), "replaced_score")
        )
        changelog = self._standing.written_at(version).select(
            "order_id", signed_scores.alias("sign", "review_score")
        )
        sign = col("sign")
        order_deltas = (
            filter_not_null(changelog, "review_score")
            .groupBy("order_id")
            .agg(
                F.sum(sign).alias("review_count"),
                F.sum(sign * has_low_score().cast("int")).alias("low_count"),
                F.sum(sign * col("review_score")).alias("score_sum"),
            )
        )
        category_deltas = skew_join(
            categories.for_join(batch), order_deltas, "order_id"
        )
        totals = union_by_name(self._totals.latest(before=version), category_deltas)
        self._totals.write(
            version, totals.groupBy(CATEGORY_COL).agg(*sum_columns(*_AGGREGATE_COLUMNS))
        )

    def _revisions(self, version: int, batch: DataFrame) -> DataFrame:
        """Return the reviews that ``batch`` inserts or updates, each with its previous score."""
        stored = self._standing.rows_of(batch, before=version)
        return (
            union_by_name(batch, stored.withColumn("stood", review_sort_key()))
            .groupBy(*_REVIEW_KEY)
            .agg(
                F.max(review_sort_key()).alias("stands"), F.max("stood").alias("stood")
            )
            .filter(~col("stands").eqNullSafe(col("stood")))
            .select(
                *_REVIEW_KEY,
                "stands.*",
                col("stood.review_score").alias("replaced_score"),
            )
        )

    @cached_property
    def _standing(self) -> UpsertTable:
        schema = schema_of(
            order_id=TEXT,
            review_id=TEXT,
            review_score=INT,
            review_answer_timestamp=TIMESTAMP,
            replaced_score=INT,
        )
        return UpsertTable(self.spark, f"{self.folder}/reviews", schema, _REVIEW_KEY)

    @cached_property
    def _totals(self) -> VersionedTable:
        schema = schema_of(
            product_category_name=TEXT, **dict.fromkeys(_AGGREGATE_COLUMNS, LONG)
        )
        return VersionedTable(self.spark, f"{self.folder}/scores", schema)


class DeliveryReviews(StreamJob):
    """Joins deliveries to the reviews answered within ``SPAN`` of them, regardless of arrival order.

    A stream-stream outer join would need a watermark, which would drop late rows and delay the newest
    deliveries. Instead, matches are append-only and unmatched deliveries are computed at read time.
    """

    SPAN = dt.timedelta(days=14)

    def start(self, orders: DataFrame, reviews: DataFrame) -> StreamingQuery:
        deliveries = filter_not_null(
            filter_delivered_orders(orders), "order_id", DELIVERED_AT_COL
        ).select("order_id", col(DELIVERED_AT_COL).alias("delivered_at"))
        answered_reviews = filter_not_null(reviews, "order_id", ANSWERED_AT_COL).select(
            "order_id",
            "review_id",
            "review_score",
            col(ANSWERED_AT_COL).alias("answered_at"),
        )
        return self._start(
            deduplicate_stream(union_by_name(deliveries, answered_reviews)), self._store
        )

    def read(self) -> DataFrame:
        """Return all matches, plus unmatched deliveries with null review columns."""
        end_version = max(self._matches.versions(), default=0) + 1
        matches = self._matches.all(before=end_version)
        join_keys = ["order_id", "delivered_at"]
        deliveries = self._events.all(before=end_version).filter(_is_delivery())
        return union_by_name(
            matches,
            deliveries.join(
                matches.select(*join_keys).distinct(), join_keys, "left_anti"
            ),
        )

    def _store(self, version: int, batch: DataFrame) -> None:
        new = self._events.write(version, batch)
        old = self._events.all(before=version, among=KeySet(new, ["order_id"]))
        self._matches.write(
            version,
            union_by_name(
                self._match(new, union_by_name(old, new)), self._match(old, new)
            ),
        )

    def _match(self, left_events: DataFrame, right_events: DataFrame) -> DataFrame:
        deliveries = left_events.filter(_is_delivery()).select(
            "order_id", "delivered_at"
        )
        reviews = right_events.filter(~_is_delivery()).drop("delivered_at")
        return interval_join(
            deliveries, reviews, "order_id", "delivered_at", "answered_at", self.SPAN
        )

    @cached_property
    def _events(self) -> AppendOnlyTable:
        return AppendOnlyTable(
            self.spark, f"{self.folder}/events", _MATCH_SCHEMA, ["order_id"]
        )

    @cached_property
    def _matches(self) -> AppendOnlyTable:
        return AppendOnlyTable(
            self.spark, f"{self.folder}/matches", _MATCH_SCHEMA, ["order_id"]
        )


def _is_delivery() -> Column:
    return col("delivered_at").isNotNull()
