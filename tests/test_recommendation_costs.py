"""Recommendation shuffle costs, large orders and deep rankings. All IDs are synthetic."""

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, md5, pmod

from cartloom.entities import PERSON_ID_COL, PURCHASED_AT_COL
from cartloom.models import recommendations
from cartloom.models.recommendations import get_purchased_products, recommend
from cartloom.schemas import CUSTOMERS, ITEMS, ORDERS
from tests.building import parse_timestamp, make_dataframe, rows
from tests.comparing import assert_same_rows
from tests.shuffles import shuffled


def test_purchases_are_not_reshuffled_per_step_or_per_candidate(spark, many_partitions):
    person = col("id") % 5000
    product = pmod(F.hash("id"), 200)
    id_cols = [md5(column.cast("string")) for column in (person, product)]
    purchases_df = (
        spark.range(20_000)
        .select(*id_cols)
        .toDF(PERSON_ID_COL, "product_id")
        .distinct()
    )
    with shuffled(spark) as shuffle_metrics:
        assert len(recommend(purchases_df).collect()) == 50_000
    assert 0 < shuffle_metrics.bytes < 600 * 20_000


def test_recommends_low_ranked_products_without_broadcast(spark, monkeypatch):
    monkeypatch.setattr(recommendations, "BROADCAST_OFFERS", 0)
    held_out_ids = [3, 63, 64, 99]
    purchases = [
        ("most", product) for product in range(100) if product not in held_out_ids
    ]
    purchases += [("few", product) for product in held_out_ids]
    groups = spark.range(100).select(
        col("id").alias("product_id"), lit("all").alias("group")
    )
    result = recommend(
        spark.createDataFrame(purchases, f"{PERSON_ID_COL} string, product_id long"),
        3,
        groups,
    )
    expected = {"most": [3, 63, 64], "few": [0, 1, 2]}
    assert_same_rows(
        result,
        [
            (person, *ranked)
            for person in expected
            for ranked in enumerate(expected[person], 1)
        ],
    )


def test_deduplicates_products_in_large_and_small_orders(spark):
    customers = make_dataframe(
        spark, CUSTOMERS, rows(f"customer_id {PERSON_ID_COL}", ("c", "u"))
    )
    order_rows = [
        (order_id, "c", "delivered", parse_timestamp("2018-01-01"))
        for order_id in ("long", "short")
    ]
    orders = make_dataframe(
        spark,
        ORDERS,
        rows(f"order_id customer_id order_status {PURCHASED_AT_COL}", *order_rows),
    )
    item_rows = [("long", "a")] * 1500 + [
        ("long", "b"),
        ("short", "c"),
        ("short", "c"),
        ("short", None),
    ]
    items = make_dataframe(spark, ITEMS, rows("order_id product_id", *item_rows))
    assert_same_rows(
        get_purchased_products(customers, orders, items, dt.date(2018, 6, 1)),
        [("u", product) for product in "abc"],
    )
