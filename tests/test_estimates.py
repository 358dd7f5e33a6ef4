"""Tests that sketches and sampling match exact results within their documented error bounds."""

import bisect
import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, rand

from cartloom.customers.queries import customer_sample
from cartloom.customers.sampling import is_sampled
from cartloom.quality.queries import column_profile
from cartloom.sales import queries as sales
from cartloom.sales.sketches import estimate_best_sellers, estimate_distinct_buyers
from cartloom.schemas import EXTRACTS
from cartloom.sources.store import read_table
from cartloom.sources.tables import Shop
from tests.building import read_shop
from tests.comparing import assert_same_rows, run_sql

parametrize_shops = pytest.mark.parametrize(
    "shop", ["large_shop", "odd_shop", "empty_shop"], indirect=True
)


@pytest.fixture
def shop(request):
    return request.getfixturevalue(request.param)


def is_within_tolerance(estimate, exact):
    return abs(estimate - exact) <= max(0.05 * exact, 2) if exact else estimate == 0


@parametrize_shops
def test_column_profile(spark, shop):
    tables = read_shop(shop)
    profile = column_profile(spark, shop).collect()
    assert_same_rows(
        [row[:2] for row in profile],
        [(dataset.table, name) for dataset in EXTRACTS for name in dataset.columns],
    )
    for row in profile:
        values = [record[row.column_name] for record in tables[row.table_name]]
        assert (row.row_count, row.null_count) == (len(values), values.count(None))
        assert is_within_tolerance(
            row.approx_distinct,
            len({repr(value) for value in values if value is not None}),
        )


@parametrize_shops
def test_distinct_buyers_are_estimated_from_stored_sketches(spark, shop, tmp_path):
    exact = run_sql(
        shop,
        """
        SELECT product_category_name, CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS month,
            count(DISTINCT customer_unique_id)
        FROM shop_orders JOIN shop_customers USING (customer_id)
        JOIN order_items USING (order_id) JOIN products USING (product_id)
        WHERE order_status = 'delivered' AND order_purchase_timestamp IS NOT NULL
            AND customer_unique_id IS NOT NULL AND product_category_name IS NOT NULL
        GROUP BY CUBE (product_category_name, month) HAVING count(*) > 0
        """,
    )
    result = sales.approx_buyers(spark, shop, str(tmp_path)).collect()
    assert_same_rows([row[:2] for row in result], [row[:2] for row in exact])
    estimates = {row[:2]: row.approx_buyers for row in result}
    assert all(
        is_within_tolerance(estimates[category, month], buyers)
        for category, month, buyers in exact
    )
    assert_same_rows(
        estimate_distinct_buyers(read_table(spark, f"{tmp_path}/buyer_sketches")),
        result,
    )


@parametrize_shops
def test_quantile_rank_error_is_within_half_a_percentage_point(spark, shop):
    exact = run_sql(
        shop,
        """
        SELECT category, measure, list(value ORDER BY value)
        FROM (UNPIVOT order_items ON price, freight_value INTO NAME measure VALUE value)
        LEFT JOIN (SELECT product_id, max(product_category_name) AS category FROM products GROUP BY ALL)
            USING (product_id)
        WHERE isfinite(value) GROUP BY ALL
        """,
    )
    estimates = defaultdict(list)
    for row in (
        sales.approx_price_freight_quantiles(spark, shop).orderBy("pct").collect()
    ):
        estimates[row.product_category_name, row.measure].append(row)
    assert len(estimates) == len(exact)
    for category, measure, values in exact:
        rows = estimates[category, measure]
        assert [row.pct for row in rows] == [25, 50, 75, 90, 99] and rows == sorted(
            rows, key=lambda row: row.estimate
        )
        for row in rows:
            lower_rank = bisect.bisect_left(values, row.estimate)
            upper_rank = bisect.bisect_right(values, row.estimate)
            assert row.value_count == len(values) and lower_rank < upper_rank
            assert (
                100 * lower_rank / len(values) - 0.5
                <= row.pct
                <= 100 * upper_rank / len(values) + 0.5
            )


def assert_finds_best_sellers(result_df, items_df):
    best_sellers = result_df.collect()
    for kind in ("product", "seller"):
        units = Counter(
            dict(
                items_df.dropna(subset=f"{kind}_id")
                .groupBy(f"{kind}_id")
                .count()
                .collect()
            )
        )
        rows, total = [row for row in best_sellers if row.kind == kind], units.total()
        assert {key for key, count in units.items() if count >= 0.002 * total} <= {
            row.id for row in rows
        }
        for row in rows:
            assert row.total_units == total and units[row.id] >= 0.001 * total
            assert abs(row.approx_units - units[row.id]) <= 0.001 * total


@parametrize_shops
def test_best_sellers(spark, shop):
    assert_finds_best_sellers(
        sales.approx_best_sellers(spark, shop), Shop(spark, shop).items
    )


def test_best_sellers_when_cardinality_exceeds_sketch_capacity(spark):
    skewed_id = floor(F.pow(200_000, rand(1))).cast("string")
    items_df = spark.range(400_000).select(
        skewed_id.alias("product_id"), col("id").cast("string").alias("seller_id")
    )
    assert_finds_best_sellers(estimate_best_sellers(items_df), items_df)


@parametrize_shops
def test_sample_selects_ten_percent_of_customers_and_their_related_rows(
    spark, shop, tmp_path
):
    tables = read_shop(shop)
    result = customer_sample(spark, shop, str(tmp_path)).collect()
    unique_ids = {row["customer_unique_id"] for row in tables["shop_customers"]} - {
        None
    }
    assert abs(len(result) - len(unique_ids) / 10) <= 1 + 1.5 * math.sqrt(
        len(unique_ids)
    )

    join_keys = {
        "shop_customers": "customer_unique_id",
        "shop_orders": "customer_id",
        "order_items": "order_id",
        "order_reviews": "order_id",
    }
    indices_by_key = defaultdict(set)
    sampled_indices = defaultdict(set)
    for table, key in join_keys.items():
        for index, row in enumerate(tables[table]):
            indices_by_key[table, row[key]].add(index)

    def find_child_rows(parent_table, parent_indices, child_table):
        key_values = {
            tables[parent_table][index][join_keys[child_table]]
            for index in parent_indices
        } - {None}
        return {
            index
            for value in key_values
            for index in indices_by_key[child_table, value]
        }

    for unique_id, *counts in result:
        customers = indices_by_key["shop_customers", unique_id]
        orders = find_child_rows("shop_customers", customers, "shop_orders")
        related = [
            customers,
            orders,
            *(
                find_child_rows("shop_orders", orders, table)
                for table in ("order_items", "order_reviews")
            ),
        ]
        assert counts == [len(indices) for indices in related]
        for table, indices in zip(join_keys, related):
            sampled_indices[table] |= indices
    for table in join_keys:
        expected = [tables[table][index].values() for index in sampled_indices[table]]
        assert_same_rows(
            read_table(spark, f"{tmp_path}/customer_sample/{table}"), expected
        )


def test_sampling_depends_only_on_id_and_seed(spark):
    def get_sampled_ids(df, seed):
        return {
            row.id
            for row in df.filter(
                is_sampled(col("id").cast("string"), 0.1, seed)
            ).collect()
        }

    small_df = spark.range(1000)
    large_df = spark.range(5000).repartition(7)
    assert (
        get_sampled_ids(small_df, 1)
        == {key for key in get_sampled_ids(large_df, 1) if key < 1000}
        != get_sampled_ids(small_df, 2)
    )
