"""Publishing to a database (Derby, embedded in the test JVM) and to a folder."""

import re
from types import SimpleNamespace
from unittest.mock import MagicMock

import pytest
from pyspark.sql.functions import (
    assert_true,
    col,
    date_add,
    lit,
    md5,
    nullif,
    spark_partition_id,
)

from cartloom.plans.queries import jdbc_overwrite
from cartloom.schemas import EXTRACTS
from cartloom.settings import WAREHOUSE_ENV_VAR
from cartloom.sources.tables import Shop
from cartloom.sources.warehouse import (
    JdbcWarehouse,
    open_warehouse,
    new_trial_warehouse_address,
)
from tests.comparing import assert_same_rows


@pytest.fixture
def database(spark):
    return open_warehouse(spark, new_trial_warehouse_address(spark))


@pytest.fixture(params=["database", "folder"])
def warehouse(request, spark, tmp_path):
    return open_warehouse(
        spark,
        (
            new_trial_warehouse_address(spark)
            if request.param == "database"
            else str(tmp_path)
        ),
    )


def list_tables(database):
    subquery = "(SELECT TABLENAME FROM SYS.SYSTABLES WHERE TABLETYPE = 'T') t"
    return [
        row[0].lower()
        for row in database.spark.read.jdbc(database.url, subquery).collect()
    ]


@pytest.mark.parametrize("dataset", EXTRACTS, ids=lambda dataset: dataset.name)
def test_edge_case_rows_round_trip_unchanged(spark, warehouse, odd_shop, dataset):
    source_df = Shop(spark, odd_shop).read(dataset)
    warehouse.replace("copy", source_df, split_by=dataset.columns[0])
    assert_same_rows(warehouse.read("copy", split_by=dataset.columns[0]), source_df)
    assert warehouse.read("copy").dtypes == source_df.dtypes


def test_replace_overwrites_data_and_schema(spark, warehouse):
    warehouse.replace("mart", spark.range(5))
    warehouse.replace(
        "mart", spark.range(2).select(col("id").cast("string").alias("name"))
    )
    assert_same_rows(warehouse.read("mart").filter("name = '1'"), [("1",)])


def test_failed_job_leaves_published_table_unchanged(spark, warehouse):
    warehouse.replace("mart", spark.range(2))
    with pytest.raises(Exception, match="stopped"):
        warehouse.replace(
            "mart",
            spark.range(9).filter(assert_true(col("id") < 8, "stopped").isNull()),
        )
    assert_same_rows(warehouse.read("mart"), [(0,), (1,)])


def test_read_is_partitioned_across_connections(spark, database):
    database.replace(
        "mart", spark.range(800).select(md5(col("id").cast("string")).alias("order_id"))
    )
    partition_sizes = (
        database.read("mart", split_by="order_id")
        .groupBy(spark_partition_id())
        .count()
        .collect()
    )
    assert (
        len(partition_sizes) == database.connections
        and max(row["count"] for row in partition_sizes) < 150
    )


def test_arbitrary_string_ids_are_read_in_balanced_partitions(spark, database):
    id_formats = ["Order {} X", "it's #{} ", "é{}\\", "z{}" + "z" * 300]
    ids = [
        (id_formats[index % 4 if index < 40 else 0].format(index),)
        for index in range(800)
    ]
    source_df = spark.createDataFrame([*ids, (None,), ("",), (" ",)], "order_id string")
    database.replace("Mixed_Case", source_df, split_by="order_id")
    partitioned_df = database.read("mixed_CASE", split_by="order_id")
    partition_sizes = [
        row["count"]
        for row in partitioned_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert len(partition_sizes) == database.connections and max(partition_sizes) < 120
    assert_same_rows(partitioned_df, source_df)


def test_queries_publish_to_configured_warehouse_and_warn_when_unset(
    spark, odd_shop, monkeypatch, caplog
):
    jdbc_overwrite(spark, odd_shop)
    assert "throwaway" in caplog.text
    address = new_trial_warehouse_address(spark)
    monkeypatch.setenv(WAREHOUSE_ENV_VAR, address)
    jdbc_overwrite(spark, odd_shop)
    assert_same_rows(
        open_warehouse(spark, address).read("shop_orders"), Shop(spark, odd_shop).orders
    )


@pytest.mark.parametrize("renaming_fails", [False, True])
def test_replace_issues_expected_postgresql_statements(
    spark, monkeypatch, renaming_fails
):
    """A mock connection records the statements. The JDBC URL is a dummy value."""
    calls = []
    connection = MagicMock()
    jvm = MagicMock()

    def execute(statement):
        calls.append(re.sub(r"cartloom_(load|index)_\w+", r"\1", statement))
        if renaming_fails and "RENAME" in statement:
            raise ConnectionError

    jvm.java.sql.DriverManager.getConnection.return_value = connection
    connection.commit, connection.rollback = lambda: calls.append(
        "COMMIT"
    ), lambda: calls.append("ROLLBACK")
    connection.createStatement().executeUpdate = execute
    connection.createStatement().executeQuery().getLong.return_value = 3
    connection.getMetaData().storesUpperCaseIdentifiers.return_value = False
    connection.getMetaData().getTables().next.side_effect = [True, True, False]
    connection.getMetaData().getTables().getString.side_effect = [
        "public",
        "sales",
        "public",
        "sales_other",
    ]
    monkeypatch.setattr(
        JdbcWarehouse,
        "_load",
        lambda _, __, df: calls.append([row.id for row in df.collect()]),
    )

    warehouse = open_warehouse(
        SimpleNamespace(_jvm=jvm), "jdbc:postgresql://db.invalid/marts"
    )
    try:
        warehouse.replace(
            "Public.Sales",
            spark.createDataFrame(zip("cab"), "id string"),
            split_by="id",
        )
    except ConnectionError:
        assert renaming_fails
    index_sql = ['CREATE INDEX index ON public.load ("id")', "COMMIT"]
    swap_sql = ["DROP TABLE public.sales", "ALTER TABLE public.load RENAME TO sales"]
    assert calls == [
        ["a", "b", "c"],
        "COMMIT",
        *index_sql,
        *swap_sql,
        "ROLLBACK" if renaming_fails else "COMMIT",
    ]


@pytest.mark.parametrize("column", ["number", "day", "unknown"])
def test_read_is_range_partitioned_on_numeric_and_date_columns(spark, database, column):
    number = nullif(col("id").cast("int"), lit(7))
    columns = {
        "number": number,
        "day": date_add(lit("2018-01-01"), number),
        "unknown": lit(None).cast("int"),
    }
    source_df = spark.range(80).withColumns(columns)
    database.replace("mart", source_df, split_by=column)
    partitioned_df = database.read("mart", split_by=column)
    assert partitioned_df.rdd.getNumPartitions() == (
        1 if column == "unknown" else database.connections
    )
    assert_same_rows(partitioned_df, source_df)


def test_same_table_name_in_different_schemas_does_not_collide(spark, warehouse):
    row_counts = {"mart": 1, "teamxa.mart": 2, "team_a.mart": 3}
    for table, row_count in [*row_counts.items(), ("team_a.mart", 4)]:
        warehouse.replace(table, spark.range(row_count))
    assert [warehouse.read(table).count() for table in row_counts] == [1, 2, 4]


def test_orphaned_staging_table_is_dropped_by_next_load(spark, database, monkeypatch):
    database.replace("mart", spark.range(1))
    database.replace("mart_other", spark.range(1))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(JdbcWarehouse, "_swap_in", lambda *_: 1 / 0)
        database.replace("mart", spark.range(2))
    assert database.read("mart").count() == 1 and len(list_tables(database)) == 3

    database.replace("mart", spark.range(3))
    assert database.read("mart").count() == 3 and sorted(list_tables(database)) == [
        "mart",
        "mart_other",
    ]


@pytest.mark.parametrize("spoiled_loads, published", [(1, 4), (3, 1)])
def test_duplicates_from_task_retries_are_never_published(
    spark, database, monkeypatch, spoiled_loads, published
):
    database.replace("mart", spark.range(1))
    original_load = JdbcWarehouse._load
    faulty_attempts = iter(range(spoiled_loads))

    def load_with_duplicates(self, table, df):
        original_load(
            self,
            table,
            df if next(faulty_attempts, None) is None else df.union(df.limit(2)),
        )

    monkeypatch.setattr(JdbcWarehouse, "_load", load_with_duplicates)
    try:
        database.replace("mart", spark.range(4))
    except RuntimeError:
        assert spoiled_loads == database.load_attempts
    assert_same_rows(database.read("mart"), spark.range(published))


@pytest.mark.parametrize(
    "name", ["märt", "mart; DROP TABLE x", "../mart", "m" * 64, ""]
)
def test_rejects_unsafe_table_names(spark, warehouse, name):
    with pytest.raises(ValueError, match="table name"):
        warehouse.replace(name, spark.range(1))


def test_credentials_are_in_connection_properties_but_not_in_repr(spark):
    # The JDBC URL and password are dummy values.
    warehouse = open_warehouse(
        spark,
        "jdbc:postgresql://db.invalid/marts?password=in-url",
        "loader",
        "not-real",
    )
    assert (
        warehouse.properties["password"] == "not-real"
        and warehouse.properties["stringtype"] == "unspecified"
    )
    assert "not-real" not in repr(warehouse) and "in-url" not in repr(warehouse)
