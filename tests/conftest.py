"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from cartloom.session import build_session
from cartloom.settings import WAREHOUSE_ENV_VAR
from tests.building import write_shop
from tests.odd_shop import generate_edge_case_tables

SHOP_FIXTURES = ["medium_shop", "odd_shop", "empty_shop"]
MANY_PARTITIONS_CONF = {
    "spark.sql.shuffle.partitions": "7",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    # Prevent tests from publishing to a warehouse that the developer has configured.
    os.environ.pop(WAREHOUSE_ENV_VAR, None)
    conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "6g",
        # The suite runs thousands of tiny jobs, all too short to benefit from the optimizing JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.shuffle.partitions": "4",
        # This zone has a DST gap from 00:00 to 01:00 on 2017-10-15, which exposes any time zone dependence.
        "spark.sql.session.timeZone": "America/Sao_Paulo",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
    }
    # Retry failed tasks once to mimic a cluster.
    session = build_session("cartloom tests", "local[8,2]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict], None]]:
    """Override session settings for the duration of one test."""
    original_conf = {}

    def set_conf(settings: dict) -> None:
        for name, value in settings.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def many_partitions(configure: Callable[[dict], None]) -> None:
    """Disable auto-broadcast joins and partition coalescing so small inputs are shuffled like large ones."""
    configure(MANY_PARTITIONS_CONF)


@pytest.fixture(scope="session")
def medium_shop() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def large_shop() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))


@pytest.fixture(scope="session")
def odd_shop(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_shop(tmp_path_factory.mktemp("odd"), generate_edge_case_tables(seed=1))


@pytest.fixture(scope="session")
def empty_shop(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_shop(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=SHOP_FIXTURES)
def any_shop(request: pytest.FixtureRequest) -> str:
    """Parametrize over typical, edge-case and empty tables. Edge cases run without auto-broadcast or coalescing."""
    if request.param == "odd_shop":
        request.getfixturevalue("many_partitions")
    return request.getfixturevalue(request.param)
