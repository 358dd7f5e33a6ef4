"""Tests that every query with a reference SQL definition returns exactly the same result as that SQL."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from cartloom.definitions import sql_definition
from cartloom.registry import discover_queries
from tests.comparing import assert_matches_reference_sql, get_query_plan
from tests.conftest import MANY_PARTITIONS_CONF, SHOP_FIXTURES

QUERIES_WITH_SQL = {
    name: query for name, query in discover_queries().items() if sql_definition(query)
}


@pytest.fixture(scope="module", params=SHOP_FIXTURES)
def checks(request, spark):
    """Check the selected queries on one shop and yield their futures. The jobs are small enough to run concurrently."""
    data_dir = request.getfixturevalue(request.param)
    session = spark.newSession()
    if request.param == "odd_shop":
        for key, value in MANY_PARTITIONS_CONF.items():
            session.conf.set(key, value)

    def check_query(query):
        result_df = query(session, data_dir)
        assert_matches_reference_sql(result_df, query, data_dir)
        assert not re.search(
            "EvalPython|InPandas|InArrow|CartesianProduct|NestedLoopJoin",
            get_query_plan(result_df),
        )

    selected = {
        test.callspec.params["name"]
        for test in request.session.items
        if test.module is request.module
    }
    with ThreadPoolExecutor(5) as pool:
        yield {
            name: pool.submit(check_query, query)
            for name, query in QUERIES_WITH_SQL.items()
            if name in selected
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql_without_python_udfs_or_non_equi_joins(
    checks, name
):
    checks[name].result()
