"""Shared support for streaming jobs: sources, checkpointing and exactly-once writes.

A job writes batch ``n`` as version ``n + 1`` of its tables and reads only earlier versions. When Spark
replays a batch after a restart, committed writes are skipped and the rest see the same prior state as on
the first attempt, so no data is lost or duplicated.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from cartloom.operators.frames import empty
from cartloom.operators.keys import BUCKET_COL, KeySet, cluster_by_bucket
from cartloom.schemas import Dataset
from cartloom.session import (
    COMPRESSION_OPTIONS,
    SHUFFLE_PARTITIONS_SETTING,
    ROCKSDB_STATE_STORE_CONF,
    checkpoint,
    configured,
    get_unset_settings,
    materialize,
)
from cartloom.sources.extracts import CsvFormat, stream_csv

# By default Spark ignores files over a week older than the newest, which would skip restored or mirrored files.
_MAX_FILE_AGE = "3650000d"


def parquet_stream(
    spark: SparkSession, path: str, dataset: Dataset, files_per_batch: int | None = None
) -> DataFrame:
    """Stream rows from Parquet files as they arrive at ``path``."""
    return (
        _build_stream_reader(spark, files_per_batch)
        .schema(dataset.schema)
        .parquet(path)
    )


def csv_stream(
    spark: SparkSession,
    path: str,
    dataset: Dataset,
    files_per_batch: int | None = None,
    csv_format: CsvFormat = CsvFormat(),
) -> DataFrame:
    """Stream typed rows from CSV extracts at ``path``, parsed line by line. Use ``CsvIntake`` for other formats."""
    return stream_csv(
        _build_stream_reader(spark, files_per_batch), path, dataset, csv_format
    )


def stream_file_paths(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the paths of files arriving at ``path`` without reading their contents."""
    schema = "path string, modificationTime timestamp, length long, content binary"
    return (
        _build_stream_reader(spark, files_per_batch)
        .format("binaryFile")
        .schema(schema)
        .load(path)
        .select("path")
    )


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all ``queries`` to terminate. On the first failure, stop the others and raise its error."""
    active_queries = list(queries)
    try:
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in active_queries:
            query.stop()


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Deduplicate ``stream``, emitting each row only in the batch where it first arrives.

    ``dropDuplicates`` would shuffle every duplicate of a row to one task, whereas an aggregation combines
    them before the shuffle. A row is new if its first and last batch timestamps are equal. State is
    retained indefinitely unless one of the columns has a watermark.
    """
    return (
        stream.withColumn("_batch_time", current_timestamp())
        .groupBy(*stream.columns)
        .agg((F.min("_batch_time") == F.max("_batch_time")).alias("_is_new"))
        .filter("_is_new")
        .drop("_is_new")
    )


class StaticLookupTable:
    """A lookup table that is fixed while a job runs. It is materialized once so a batch can read just its keys."""

    def __init__(self, rows: DataFrame, *key: str):
        self._key = key
        self._stored = materialize(cluster_by_bucket(rows, key), COMPRESSION_OPTIONS)

    def near(self, batch: DataFrame) -> DataFrame:
        """Return all rows matching the join keys in ``batch``, possibly with a few false positives."""
        return KeySet(batch, self._key).sift(self._stored)

    def for_join(self, batch: DataFrame) -> DataFrame:
        """Return prefiltered rows for a small batch, or all rows for a large one, whose join shuffles them anyway."""
        keys = KeySet(batch, self._key)
        return (
            self._stored.drop(BUCKET_COL)
            if keys.sifts_by_shuffle
            else keys.sift(self._stored)
        )


class StreamJob(ABC):
    """Base class for streaming jobs that keep their checkpoint and tables under ``folder``.

    A job processes all available files and stops, or runs at the trigger interval ``every`` (e.g. "1 minute").
    Restarting with the same folder resumes from the checkpoint. ``state_partitions`` defaults to the session's
    number of shuffle partitions and cannot change after the first run. State is stored in RocksDB unless the
    session already configures a state store provider.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        every: str | None = None,
        state_partitions: int | None = None,
    ):
        self.spark = spark
        self.folder = folder
        self.every = every
        self.state_partitions = state_partitions

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the stored result as of the last committed batch."""

    def _start(
        self, stream: DataFrame, write_batch: Callable[[int, DataFrame], object]
    ) -> StreamingQuery:
        """Start a query that calls ``write_batch(version, batch)`` on each batch's new or changed rows."""

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            # Checkpoint so the state update runs exactly once, however often the batch is read. The union
            # rebinds the batch to the job's session, since a stateful stream's session has AQE disabled.
            write_batch(
                batch_id + 1, empty(self.spark, batch.schema).union(checkpoint(batch))
            )

        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        writer = (
            stream.writeStream.outputMode("update")
            .foreachBatch(process_batch)
            .trigger(**trigger)
        )
        partition_conf = (
            {SHUFFLE_PARTITIONS_SETTING: str(self.state_partitions)}
            if self.state_partitions
            else {}
        )
        # A streaming query copies the session's configuration when it starts.
        with configured(
            self.spark,
            get_unset_settings(self.spark, ROCKSDB_STATE_STORE_CONF) | partition_conf,
        ):
            return writer.start(checkpointLocation=f"{self.folder}/checkpoint")


def _build_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    reader = spark.readStream.options(
        recursiveFileLookup=True, maxFileAge=_MAX_FILE_AGE
    )
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )
