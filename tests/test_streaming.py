"""Streaming jobs on synthetic late, duplicate and out-of-order rows.

Every scenario using the `landing` fixture runs twice: without failures, and with the job killed after every write.
"""

import itertools
import os
import time

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from cartloom.schemas import CHANGES, CUSTOMERS, ITEMS, ORDERS, PRODUCTS, REVIEWS
from cartloom.sources import files
from cartloom.streaming.changes import HourlyStatusCounts, OverdueAlerts
from cartloom.streaming.customers import ActivitySessions, LiveChurnStatus
from cartloom.streaming.job import csv_stream, parquet_stream
from cartloom.streaming.reviews import DeliveryReviews, LiveCategoryScores
from cartloom.streaming.sales import ItemLoad, LiveSalesMart
from tests.building import make_arrow_table, parse_timestamp, make_dataframe, rows
from tests.comparing import assert_same_rows
from tests.small_shop import EXPECTED_MARTS, TABLES

KILL_MESSAGE = "killed by the test"


class StreamingJobHarness:
    """Writes input files and runs a job, restarting it as a new instance until all files are processed."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.folder = folder
        self.numbers = itertools.count()

    def stream(self, dataset, reader=parquet_stream):
        (self.folder / dataset.name).mkdir(exist_ok=True)
        return reader(self.spark, str(self.folder / dataset.name), dataset)

    def table(self, dataset):
        return make_dataframe(self.spark, dataset, TABLES[dataset.table])

    def land(self, dataset, records):
        pq.write_table(
            make_arrow_table(dataset, records),
            self.folder / dataset.name / f"{next(self.numbers)}.parquet",
        )

    def run(self, job_class, *inputs):
        while True:
            job = job_class(self.spark, str(self.folder / "job"), state_partitions=2)
            try:
                self.query = job.start(*inputs)
                self.query.awaitTermination()
                return job
            except StreamingQueryException as error:
                assert KILL_MESSAGE in str(error)


@pytest.fixture(params=["undisturbed", "killed"])
def landing(request, spark, tmp_path, monkeypatch):
    def inject_failure(*_):
        raise RuntimeError(KILL_MESSAGE)

    if request.param == "killed":
        monkeypatch.setattr(files, "touch", inject_failure)
    return StreamingJobHarness(spark, tmp_path)


def purchases(*values):
    delivered_orders = [
        (customer_id, "delivered", parse_timestamp(timestamp))
        for customer_id, timestamp in values
    ]
    return rows("customer_id order_status order_purchase_timestamp", *delivered_orders)


def changes(*values):
    return [
        {
            "change_id": change_id,
            "order_id": order_id,
            "changed_at": parse_timestamp(changed_at),
            "received_at": parse_timestamp(received_at),
            "is_deleted": status == "deleted",
            "order_status": None if status == "deleted" else status,
            "order_estimated_delivery_date": estimated_delivery
            and parse_timestamp(estimated_delivery),
        }
        for change_id, order_id, changed_at, received_at, status, estimated_delivery in values
    ]


def test_item_load_deduplicates_resent_rows(landing):
    stream = landing.stream(ITEMS, csv_stream)
    (landing.folder / ITEMS.name / "1.csv").write_text(
        "header\n" + "o1,1,p1,s1,2018-01-02,10,1\n" * 2
    )
    landing.run(ItemLoad, stream)
    resent_csv = 'HEADER\r\n"o1","1","p1","s1","2018-01-02 00:00:00","10.00","1",x\r\n\r\no\r2,,,,never,"1,5"\r\no\r2\r\n'
    (landing.folder / ITEMS.name / "2.csv").write_text(resent_csv)
    expected = [
        ("o1", "1", "p1", "s1", parse_timestamp("2018-01-02"), 10.0, 1.0),
        ("o\r2", None, None, None, None, None, None),
    ]
    assert_same_rows(landing.run(ItemLoad, stream).read(), expected)


def test_backdated_file_is_loaded_and_untuned_session_uses_rocksdb_state_store(
    spark, tmp_path
):
    harness = StreamingJobHarness(spark.newSession(), tmp_path)
    stream = harness.stream(ITEMS, csv_stream)
    restored_path = tmp_path / ITEMS.name / "restored.csv"
    (tmp_path / ITEMS.name / "fresh.csv").write_text("header\no1,,,,1234\n")
    harness.run(ItemLoad, stream)
    restored_path.write_text("header\no2,,,,0000\n")
    os.utime(restored_path, (0, time.time() - 365 * 86400))
    stored_df = harness.run(ItemLoad, stream).read()
    assert_same_rows(
        stored_df.select("order_id", "shipping_limit_date"),
        [("o1", None), ("o2", None)],
    )
    assert any(
        "rocksdb" in metric
        for metric in harness.query.lastProgress["stateOperators"][0]["customMetrics"]
    )
    assert (
        harness.spark.conf.get("spark.sql.streaming.stateStore.providerClass", None)
        is None
    )


def test_live_sales_mart_matches_batch_mart(landing):
    inputs = landing.stream(ITEMS), landing.table(ORDERS)
    for start in (1, 0):
        landing.land(ITEMS, TABLES["order_items"][start::2])
        job = landing.run(LiveSalesMart, *inputs)
    assert_same_rows(job.read(), EXPECTED_MARTS["sales"])


def test_review_revision_updates_score_and_stale_row_is_ignored(landing):
    inputs = landing.stream(REVIEWS), landing.table(ITEMS), landing.table(PRODUCTS)
    columns = "order_id review_id review_score review_answer_timestamp"
    landing.land(
        REVIEWS,
        rows(
            columns,
            ("o1", None, 1, parse_timestamp("2018-01-02")),
            ("o2", "r", 4, parse_timestamp("2018-01-02")),
        ),
    )
    assert_same_rows(
        landing.run(LiveCategoryScores, *inputs).read(),
        [("toys", 2, 1, 2.5), ("audio", 1, 1, 1.0)],
    )

    second_batch = [
        ("o1", None, 5, parse_timestamp("2018-01-03")),
        ("o1", None, 10, parse_timestamp("2018-01-04")),
        ("o2", "r", 1, None),
        ("o2", "r", 3, parse_timestamp("2018-01-02")),
        ("o3", "r", 2, None),
    ]
    landing.land(REVIEWS, rows(columns, *second_batch))
    expected = [("toys", 2, 0, 4.0), ("audio", 1, 0, 5.0), (None, 1, 1, 2.0)]
    assert_same_rows(landing.run(LiveCategoryScores, *inputs).read(), expected)


def test_older_purchase_does_not_overwrite_latest_purchase(landing):
    inputs = landing.stream(ORDERS), landing.table(CUSTOMERS)
    landing.land(
        ORDERS,
        purchases(("c1", "2018-07-30"), ("c3", "2018-01-01"), ("c7", "2018-01-01")),
    )
    landing.run(LiveChurnStatus, *inputs)
    landing.land(ORDERS, purchases(("c2", "2017-01-01"), ("c3", "2018-07-29 23:59:59")))
    expected = [
        ("u1", parse_timestamp("2018-07-30"), "retained"),
        ("u2", parse_timestamp("2018-07-29 23:59:59"), "churned"),
    ]
    assert_same_rows(landing.run(LiveChurnStatus, *inputs).read(), expected)


def test_late_purchase_merges_two_sessions(landing):
    inputs = landing.stream(ORDERS), landing.table(CUSTOMERS)
    landing.land(ORDERS, purchases(("c1", "2018-01-01"), ("c1", "2018-03-02")))
    separate_sessions = [
        (
            "u1",
            parse_timestamp("2018-01-01"),
            parse_timestamp("2018-01-01"),
            1,
            parse_timestamp("2018-01-31"),
        ),
        ("u1", parse_timestamp("2018-03-02"), parse_timestamp("2018-03-02"), 1, None),
    ]
    assert_same_rows(landing.run(ActivitySessions, *inputs).read(), separate_sessions)

    landing.land(
        ORDERS,
        purchases(
            ("c2", "2018-01-31"), ("c2", "2018-03-02"), ("c2", "2018-04-01 00:00:01")
        ),
    )
    merged_sessions = [
        (
            "u1",
            parse_timestamp("2018-01-01"),
            parse_timestamp("2018-03-02"),
            3,
            parse_timestamp("2018-04-01"),
        ),
        (
            "u1",
            parse_timestamp("2018-04-01 00:00:01"),
            parse_timestamp("2018-04-01 00:00:01"),
            1,
            None,
        ),
    ]
    assert_same_rows(landing.run(ActivitySessions, *inputs).read(), merged_sessions)


def test_joins_deliveries_and_reviews_in_either_arrival_order(landing):
    inputs = landing.stream(ORDERS), landing.stream(REVIEWS)
    day = parse_timestamp("2018-01-01")

    def process_batch(delivered_ids, review_rows):
        order_rows = [(order_id, "delivered", day) for order_id in delivered_ids]
        landing.land(
            ORDERS,
            rows("order_id order_status order_delivered_customer_date", *order_rows),
        )
        landing.land(
            REVIEWS, rows("order_id review_score review_answer_timestamp", *review_rows)
        )
        return landing.run(DeliveryReviews, *inputs).read()

    unmatched_df = process_batch(["o1", "o3"], [("o2", 0, day)])
    assert_same_rows(
        unmatched_df, [("o1", day, None, None, None), ("o3", day, None, None, None)]
    )
    matched_df = process_batch(
        ["o1", "o2"],
        [
            ("o1", 5, parse_timestamp("2018-01-15")),
            ("o2", 0, day),
            ("o3", 1, parse_timestamp("2018-01-15 00:00:01")),
        ],
    )
    expected = [
        ("o1", day, None, 5, parse_timestamp("2018-01-15")),
        ("o2", day, None, 0, day),
        ("o3", day, None, None, None),
    ]
    assert_same_rows(matched_df, expected)


def test_deduplicates_changes_quarantines_late_rows_and_evicts_expired_state(landing):
    stream = landing.stream(CHANGES)
    batches = [
        changes(
            (1, "o1", "2018-01-01 10:15", "2018-01-01 10:16", "created", None),
            (2, "o2", "2019-01-01 00:00", "2018-01-02 00:00", "deleted", None),
            (3, "o3", "2018-01-08 10:15", "2018-01-08 10:15", None, None),
        ),
        changes(
            (4, "o1", "2018-01-01 10:15", "2018-01-08 10:15", "created", None),
            (5, "o4", "2018-01-01 10:15", "2018-01-08 10:15", "created", None),
            (6, "o5", "2018-01-01 10:15", "2018-01-08 10:15:01", "created", None),
            (7, "o2", "2019-01-01 00:00", "2018-06-01 00:00", "deleted", None),
        ),
    ]
    for batch in batches:
        landing.land(CHANGES, batch)
        job = landing.run(HourlyStatusCounts, stream)

    expected = [
        (parse_timestamp("2018-01-01 10"), "created", 2),
        (parse_timestamp("2018-01-08 10"), None, 1),
        (parse_timestamp("2019-01-01"), "deleted", 1),
    ]
    assert_same_rows(job.read(), expected)
    assert_same_rows(
        job.late_rows(), make_dataframe(landing.spark, CHANGES, [batches[1][2]])
    )
    [state_metrics] = landing.query.lastProgress["stateOperators"]
    assert (state_metrics["numRowsTotal"], state_metrics["numShufflePartitions"]) == (
        1,
        2,
    )


def test_advancing_time_raises_alerts_for_idle_orders_and_late_rows_retract_them(
    landing,
):
    stream = landing.stream(CHANGES)

    def process_batch(*values):
        landing.land(CHANGES, changes(*values))
        return landing.run(OverdueAlerts, stream).read()

    initial_alerts = process_batch(
        (1, "o1", "2018-01-01", "2018-01-01", "created", "2018-01-09"),
        (2, "o2", "2018-01-01", "2018-01-01", "created", "2018-01-09"),
        (3, "o2", "2018-01-09 23:59:59", "2018-01-10", "shipped", "2018-02-01"),
    )
    assert initial_alerts.isEmpty()
    raised_alerts = process_batch(
        (4, "o3", "2018-01-10", "2018-01-10", "created", None)
    )
    assert_same_rows(
        raised_alerts,
        [
            ("o1", parse_timestamp("2018-01-10"), None),
            ("o2", parse_timestamp("2018-01-10"), None),
        ],
    )
    corrected_alerts = process_batch(
        (5, "o1", "2018-01-09", "2018-01-20", "delivered", None),
        (6, "o2", "2018-01-10", "2018-01-20", "deleted", None),
    )
    assert_same_rows(
        corrected_alerts,
        [("o2", parse_timestamp("2018-01-10"), parse_timestamp("2018-01-10"))],
    )
