"""Tests for failure recovery in the refresh, monthly backfill and change data capture (CDC) jobs."""

import dataclasses
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from cartloom.plans import queries
from cartloom.plans.backfill import MonthlySalesMart
from cartloom.plans.marts import CHURN_MART, MARTS, REVIEW_MART, SALES_MART
from cartloom.plans.order_changes import (
    IncrementalSalesMart,
    OrderStore,
    split_into_arrival_batches,
)
from cartloom.plans.refresh import refresh
from cartloom.schemas import CHANGES
from cartloom.sources import files
from cartloom.sources.tables import Shop
from cartloom.sources.warehouse import open_warehouse, new_trial_warehouse_address
from tests.building import parse_timestamp, make_dataframe, write_shop
from tests.comparing import assert_matches_reference_sql, assert_same_rows
from tests.small_shop import EXPECTED_MARTS, TABLES

CONTROL_TOTALS = [("sales", 5, 50.0), ("review", 7, 20.0), ("churn", 2, 3.0)]


class SimulatedJobFailure(Exception):
    """Raised to simulate a job being killed."""


def stop(*_):
    raise SimulatedJobFailure


@pytest.fixture
def shop(spark, tmp_path):
    return Shop(spark, write_shop(tmp_path / "tables", TABLES))


def test_restarted_refresh_builds_only_unfinished_marts(spark, shop, tmp_path):
    warehouse = open_warehouse(spark, new_trial_warehouse_address(spark))
    run_dir = str(tmp_path / "run")
    failing_marts = {
        name: dataclasses.replace(mart, build=stop) for name, mart in MARTS.items()
    }
    with pytest.raises(SimulatedJobFailure):
        refresh(
            spark,
            shop,
            warehouse,
            run_dir,
            [SALES_MART, failing_marts["review"], CHURN_MART],
        )

    assert_same_rows(
        refresh(
            spark,
            shop,
            warehouse,
            run_dir,
            [failing_marts["sales"], REVIEW_MART, failing_marts["churn"]],
        ),
        CONTROL_TOTALS,
    )
    for name, mart in MARTS.items():
        assert_same_rows(mart.read(warehouse), EXPECTED_MARTS[name])


def test_restarted_backfill_completes_missing_months(
    spark, shop, tmp_path, monkeypatch
):
    mart = MonthlySalesMart(spark, str(tmp_path / "mart"))
    original_touch = files.touch
    with monkeypatch.context() as patch, pytest.raises(SimulatedJobFailure):
        patch.setattr(
            files,
            "touch",
            lambda spark, path: (
                stop() if "2018-07" in path else original_touch(spark, path)
            ),
        )
        mart.backfill(shop.items, shop.orders, months_per_pass=2)
    finished_months = mart.finished_months()
    assert (
        sorted(finished_months) == ["2018-01", "2018-02", "2018-03"]
        and mart.read().count() == 2
    )

    mart.backfill(shop.items, shop.orders)
    assert finished_months.items() <= mart.finished_months().items()
    assert_same_rows(mart.read().drop("purchase_month"), EXPECTED_MARTS["sales"])


def test_rebuild_overwrites_only_requested_month_partitions(spark, shop, tmp_path):
    mart = MonthlySalesMart(spark, str(tmp_path / "mart"))
    mart.backfill(shop.items, shop.orders)
    july_partition = Path(tmp_path, "mart", "purchase_month=2018-07")
    files_before = sorted(july_partition.rglob("*"))

    corrected_items_df = shop.items.filter("order_id <> 'o4'").withColumn(
        "price", col("price") * 2
    )
    mart.rebuild(corrected_items_df, shop.orders, ["2018-01", "2018-08"])
    assert_same_rows(
        mart.summary(), [("2018-01", 2, 1, 70.0, 7.0), ("2018-07", 2, 2, 8.0, 4.5)]
    )
    assert sorted(july_partition.rglob("*")) == files_before
    with pytest.raises(ValueError, match="yyyy-MM"):
        mart.rebuild(corrected_items_df, shop.orders, ["2018-1"])


def test_arrival_batches_contain_each_change_exactly_once(spark, odd_shop):
    changes_df = Shop(spark, odd_shop).changes
    batches = [
        [row.received_at for row in batch.collect()]
        for batch in split_into_arrival_batches(changes_df, 4)
    ]
    assert sum(map(len, batches)) == changes_df.count() and len(batches) == 4
    assert all(
        max(earlier) < min(later) for earlier, later in zip(batches, batches[1:])
    )


@pytest.mark.parametrize(
    "micros, sizes", [(range(1, 10), [2, 3, 4]), ([1] * 8 + [2], [8, 1]), ([5, 5], [2])]
)
def test_single_day_change_log_splits_between_distinct_timestamps(spark, micros, sizes):
    changes_df = make_dataframe(
        spark,
        CHANGES,
        [
            {"received_at": parse_timestamp(f"2017-10-15 00:30:00.{micro:06d}")}
            for micro in micros
        ],
    )
    assert [
        batch.count() for batch in split_into_arrival_batches(changes_df, 3)
    ] == sizes


def test_cdc_handles_out_of_order_and_duplicate_batches_with_lagging_mart(
    spark, odd_shop, tmp_path
):
    shop = Shop(spark, odd_shop)
    order_store = OrderStore(spark, str(tmp_path / "orders"))
    mart = IncrementalSalesMart(spark, str(tmp_path / "mart"))
    order_store.table.compact_every = mart.table.compact_every = 2
    order_store.load(shop.orders)
    first_batch, second_batch, third_batch = split_into_arrival_batches(shop.changes, 3)
    order_store.merge(third_batch)
    mart.catch_up(shop.items, order_store)
    for batch in (first_batch, third_batch, second_batch, first_batch):
        order_store.merge(batch)
    for _ in range(2):
        mart.catch_up(shop.items, order_store)

    assert order_store.table.written_at(order_store.table.version()).isEmpty()
    assert_matches_reference_sql(order_store.read(), queries.orders_upsert, odd_shop)
    assert_matches_reference_sql(mart.read(), queries.sales_mart_incremental, odd_shop)
    assert mart.table.written_at(1).join(third_batch, "order_id", "left_anti").isEmpty()


def test_incremental_job_is_idempotent(spark, odd_shop, tmp_path):
    for _ in range(2):
        result = queries.sales_mart_incremental(spark, odd_shop, str(tmp_path))
    assert_matches_reference_sql(result, queries.sales_mart_incremental, odd_shop)
