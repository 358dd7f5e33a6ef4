"""Spark session defaults and shared storage for intermediate results."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar
from urllib.parse import urlparse

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
# Parquet options for ID-heavy data, which compresses poorly with the default codec.
COMPRESSION_OPTIONS = {"compression": "zstd"}

# These can be set only before a session starts.
_STARTUP_CONF = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Iterative jobs and micro-batches reuse more plans than the default codegen cache can hold.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Each streaming query clones the session, and isolated sessions would recompile the same code.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
_TUNING_CONF = {
    # Skew is measured by compressed size, and the rows of a hot key compress far better than the others.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    # Prefer shuffled hash join to sort-merge join when every partition on one side is within this size at runtime.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Sketches are grouped by category and month; above this group count, a task falls back to sorting its input.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
}
# Streams that accept arbitrarily late data accumulate more state than fits on the JVM heap.
ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    app_name: str = "cartloom",
    master: str | None = None,
    conf: Mapping[str, str] | None = None,
) -> SparkSession:
    """Start a tuned session. Sizing (executors, memory, shuffle partitions) is left to ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**_STARTUP_CONF, **(conf or {})}
    )
    return tune((builder.master(master) if master else builder).getOrCreate())


def tune(spark: SparkSession) -> SparkSession:
    """Apply the default tuning settings without overriding explicitly configured values."""
    for name, value in get_unset_settings(
        spark, _TUNING_CONF | ROCKSDB_STATE_STORE_CONF
    ).items():
        spark.conf.set(name, value)
    return spark


def get_unset_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> dict[str, str]:
    """Return the entries of ``settings`` that are not explicitly configured on the session."""
    return {
        name: value
        for name, value in settings.items()
        if spark.conf.get(name, None) is None
    }


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply ``settings``, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether all tasks run in the driver JVM."""
    return spark.sparkContext.master.split("[")[0] == "local"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a session confined to one machine may fall back to a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="cartloom-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique, application-scoped path in the shared directory, safe to delete after the application ends."""
    return f"{get_shared_folder(spark)}/cartloom/{spark.sparkContext.applicationId}/{prefix}-{uuid.uuid4().hex}"


def resolve_output_path(spark: SparkSession, output_dir: str | None, name: str) -> str:
    """Return the path for output ``name`` under ``output_dir``, or a scratch path if no directory is given."""
    return (
        f"{output_dir.rstrip('/')}/{name}"
        if output_dir
        else new_scratch_path(spark, name)
    )


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so it survives executor loss."""
    sc = df.sparkSession.sparkContext
    shared_dir = get_shared_folder(df.sparkSession)
    if urlparse(shared_dir).path not in (sc.getCheckpointDir() or ""):
        sc.setCheckpointDir(shared_dir)
    return df.checkpoint()


def materialize(df: DataFrame, options: Mapping[str, str] | None = None) -> DataFrame:
    """Write ``df`` to scratch Parquet files and read it back, enabling accurate size statistics and column pruning.

    Use this instead of ``checkpoint`` in iterative jobs: a checkpoint inherits its plan's size estimate,
    which each self-join squares. ``options`` are passed to the Parquet writer.
    """
    path = new_scratch_path(df.sparkSession, "rows")
    df.write.options(**(options or {})).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def run_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``func`` to a small number of items in a thread pool so their independent Spark jobs run concurrently."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]
