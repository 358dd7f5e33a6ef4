"""Shuffle costs of processing large batches and reading their updates. All IDs are synthetic."""

import pytest
from pyspark.sql.functions import col, sha2

from cartloom.operators import keys
from cartloom.sources import store
from cartloom.sources.store import UpsertTable
from cartloom.streaming.job import StaticLookupTable
from tests.comparing import assert_same_rows, get_query_plan
from tests.shuffles import shuffled


def test_reading_updates_shuffles_them_once(spark, many_partitions, tmp_path):
    df = spark.range(20_000).select(
        sha2(col("id").cast("string"), 512).alias("key"), "id"
    )
    table = UpsertTable(spark, str(tmp_path), df.schema, ["key"])
    for version in (1, 2):
        table.upsert(version, df.filter(col("id") % 2 == version - 1))
    with shuffled(spark) as baseline_metrics:
        expected = df.repartition("key").collect()
    with shuffled(spark) as shuffle_metrics:
        result = table.read().collect()
    assert sorted(result) == sorted(expected)
    assert 0 < shuffle_metrics.bytes < 1.5 * baseline_metrics.bytes


@pytest.mark.parametrize("hot_key_rows", [0, 2, 100])
def test_upserts_and_deletes_are_independent_of_hot_key_threshold(
    spark, monkeypatch, tmp_path, hot_key_rows
):
    monkeypatch.setattr(store, "HOT_KEY_ROWS", hot_key_rows)

    def make_df(*values):
        return spark.createDataFrame(list(values), "key string, value int")

    table = UpsertTable(spark, str(tmp_path), make_df().schema, ["key"])
    table.load(make_df(("kept", 0), ("kept", 0), ("gone", 0), (None, 0)))
    table.upsert(1, make_df((None, 1), ("gone", 1), ("gone", 1), ("new", 1)))
    table.upsert(
        2,
        make_df((None, 2), (None, 2), ("new", 2)),
        cleared=make_df(("gone", None), (None, None)),
    )
    assert_same_rows(
        table.read(), [("kept", 0), ("kept", 0), (None, 2), (None, 2), ("new", 2)]
    )


def test_static_lookup_table_is_not_shuffled_before_join(
    spark, many_partitions, monkeypatch
):
    monkeypatch.setattr(keys, "BROADCAST_ROWS", 10)
    table = StaticLookupTable(spark.range(100), "id")
    for batch_size, expected_count in ((3, 3), (50, 100)):
        lookup_df = table.for_join(spark.range(batch_size))
        assert ") Exchange" not in get_query_plan(lookup_df)
        assert_same_rows(lookup_df, spark.range(expected_count))
