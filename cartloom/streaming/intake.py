"""Streaming ingestion of CSV extracts with multiline records or columns mapped by each file's header.

These files cannot be parsed line by line. Instead, their paths are streamed and each micro-batch is parsed by
the batch CSV reader. The typed rows are written to Parquet, which downstream jobs read as a stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cartloom.schemas import Dataset
from cartloom.sources import files
from cartloom.sources.extracts import CsvFormat, read_records
from cartloom.sources.store import new_attempt_name
from cartloom.streaming.job import StreamJob, parquet_stream, stream_file_paths


class CsvIntake(StreamJob):
    """Ingests each incoming file exactly once, producing the same typed rows as a batch job.

    Each batch is written to a staging folder, then renamed into the output folder. Downstream jobs never see a
    partial batch, provided ``folder`` is on storage with atomic directory renames (HDFS has them, S3 does not).
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        dataset: Dataset,
        csv_format: CsvFormat,
        every: str | None = None,
    ):
        super().__init__(spark, folder, every)
        self.dataset = dataset
        self.csv_format = csv_format
        self._rows = f"{folder}/rows"

    def start(self, path: str, files_per_batch: int | None = None) -> StreamingQuery:
        files.make_folder(self.spark, self._rows)
        return self._start(
            stream_file_paths(self.spark, path, files_per_batch), self._store
        )

    def stream(self, files_per_batch: int | None = None) -> DataFrame:
        """Return a stream of the ingested rows. Call ``start`` first."""
        return parquet_stream(self.spark, self._rows, self.dataset, files_per_batch)

    def read(self) -> DataFrame:
        return self.spark.read.schema(self.dataset.schema).parquet(
            self._rows, recursiveFileLookup=True
        )

    def _store(self, version: int, new_files: DataFrame) -> None:
        paths = [files.escape_glob(row.path) for row in new_files.collect()]
        target_path = f"{self._rows}/{version:09d}"
        if paths and not files.exists(self.spark, target_path):
            staging_path = f"{self.folder}/attempts/{new_attempt_name(version)}"
            read_records(
                self.spark, paths, self.dataset, self.csv_format
            ).write.parquet(staging_path)
            files.rename(self.spark, staging_path, target_path)
