"""Tests for the physical plan properties that determine query performance at scale."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, rand, when

from cartloom.customers.queries import churn_counts
from cartloom.operators import keys
from cartloom.operators.joins import SPLIT_HOT_KEYS_SETTING, lookup
from cartloom.plans import backfill
from cartloom.reviews.mart import review_mart
from cartloom.sales.mart import order_lines, sales_mart
from cartloom.sales.queries import sales_and_freight, top_products_per_category
from cartloom.sources.queries import scan_orders
from cartloom.sources.store import UpsertTable
from cartloom.sources.tables import Shop
from cartloom.streaming.job import StaticLookupTable
from tests.comparing import assert_same_rows, get_query_plan


def test_status_filter_is_pushed_down_and_each_table_is_scanned_once(
    spark, medium_shop
):
    plan = get_query_plan(churn_counts(spark, medium_shop))
    assert "EqualTo(order_status,delivered)" in plan
    assert re.findall(r"ReadSchema: struct<(.*)>", plan) == [
        "customer_id:string,customer_unique_id:string",
        "customer_id:string,order_status:string,order_purchase_timestamp:timestamp_ntz",
    ]


def test_sales_mart_prunes_unused_columns(spark, medium_shop):
    assert re.findall(
        r"ReadSchema: struct<(.*)>",
        get_query_plan(sales_and_freight(spark, medium_shop)),
    ) == [
        "order_id:string,product_id:string,seller_id:string,price:double,freight_value:double",
        "order_id:string,customer_id:string,order_status:string",
    ]


def test_line_based_scan_avoids_shuffle_and_parses_once(spark, medium_shop):
    plan = get_query_plan(
        scan_orders(spark, medium_shop).filter("order_status = 'delivered'")
    )
    assert (
        "Exchange" not in plan
        and plan.count("from_csv") == 1
        and "EqualTo(dataset,orders)" in plan
    )


def test_top_products_applies_window_group_limit_before_shuffle(spark, medium_shop):
    assert re.search(
        r"row_number\(\), 10, Partial",
        get_query_plan(top_products_per_category(spark, medium_shop)),
    )


def test_lookup_splits_skewed_partition_when_plain_join_does_not(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "40",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        }
    )
    ids_df = spark.range(90_000, numPartitions=8)
    facts_df = ids_df.select(
        when(rand(1) < 1 / 3, 0).otherwise(col("id")).alias("key"),
        rand(2).alias("amount"),
    )
    dim_df = ids_df.groupBy((col("id") / 2).cast("long").alias("key")).agg(
        F.max("id").alias("tag")
    )

    def uses_skew_join(joined_df):
        totals_df = joined_df.groupBy("key", "tag").sum("amount")
        totals_df.collect()
        return "skew=true" in get_query_plan(totals_df)

    assert uses_skew_join(lookup(facts_df, dim_df, "key")) and not uses_skew_join(
        facts_df.join(dim_df, "key", "left")
    )


def test_hot_key_on_both_sides_avoids_join_explosion(spark):
    """A naive many-to-many join of these rows would produce a trillion pairs."""
    id_cols = {
        name: lit("x")
        for name in ("order_id", "product_id", "seller_id", "customer_id", "review_id")
    }
    numeric_cols = {
        "price": lit(2.0),
        "freight_value": lit(1.0),
        "review_score": lit(4),
    }
    string_cols = {
        "order_status": lit("delivered"),
        "product_category_name": lit("toys"),
    }
    duplicates_df = spark.range(1_000_000).withColumns(
        {**id_cols, **numeric_cols, **string_cols}
    )
    assert_same_rows(
        sales_mart(duplicates_df, duplicates_df),
        [("x", "x", "x", "x", "delivered", 2e12, 1e12, 2.0, 1.0)],
    )
    assert_same_rows(
        review_mart(duplicates_df, duplicates_df, duplicates_df),
        [("x", "x", "x", "x", "toys", 4.0)],
    )


def test_bucketed_inputs_avoid_shuffle_when_hot_key_splitting_is_disabled(
    spark, configure, medium_shop, tmp_path
):
    configure(
        {SPLIT_HOT_KEYS_SETTING: "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    shop = Shop(spark, medium_shop)
    for table_name, df in (
        ("bucketed_items", shop.items),
        ("bucketed_orders", shop.orders),
    ):
        df.write.bucketBy(4, "order_id").saveAsTable(
            table_name, path=str(tmp_path / table_name)
        )
    mart_df = sales_mart(spark.table("bucketed_items"), spark.table("bucketed_orders"))
    assert "Exchange" not in get_query_plan(mart_df)
    assert_same_rows(mart_df, sales_and_freight(spark, medium_shop))


@pytest.mark.parametrize("broadcast_rows", [keys.BROADCAST_ROWS, 0])
def test_small_batch_lookup_prunes_buckets_and_avoids_shuffle_when_broadcast(
    spark, many_partitions, monkeypatch, tmp_path, broadcast_rows
):
    monkeypatch.setattr(keys, "BROADCAST_ROWS", broadcast_rows)
    source_df = spark.range(50_000)
    batch_df = spark.range(3)
    table = UpsertTable(spark, str(tmp_path), source_df.schema, ["id"])
    table.load(source_df)
    for result in (
        StaticLookupTable(source_df, "id").near(batch_df),
        table.read(among=keys.KeySet(batch_df, ["id"])),
    ):
        plan = get_query_plan(result)
        assert re.search(r"PushedFilters: .*In\(_bucket", plan) and (
            ") Exchange" in plan
        ) == (not broadcast_rows)
        assert_same_rows(result, batch_df)


def test_month_rebuild_filters_items_before_aggregation(
    spark, many_partitions, medium_shop, monkeypatch, tmp_path
):
    shop, captured = Shop(spark, medium_shop), []
    monkeypatch.setattr(
        backfill,
        "order_lines",
        lambda items: captured.append(items) or order_lines(items),
    )
    backfill.MonthlySalesMart(spark, str(tmp_path)).rebuild(
        shop.items, shop.orders, ["2017-06"]
    )
    [items_df] = captured
    assert (
        ") Exchange" not in get_query_plan(items_df)
        and 0 < items_df.count() < shop.items.count() / 10
    )
