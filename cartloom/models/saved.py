"""Versioned model storage. Training writes a new version, and scoring reads the latest committed one."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cartloom.sources import files
from cartloom.sources.store import (
    SUCCESS_MARKER,
    new_attempt_name,
    list_committed_folders,
    version_of,
)


@dataclass(frozen=True)
class SavedModel:
    """A folder of artifacts for one trained model: Parquet tables and estimators in Spark ML's native format."""

    spark: SparkSession
    folder: str

    @classmethod
    @contextmanager
    def create(cls, spark: SparkSession, path: str) -> Iterator[SavedModel]:
        """Create a new version under ``path`` and commit it only if the ``with`` block succeeds."""
        version = (
            max(map(version_of, list_committed_folders(spark, path)), default=0) + 1
        )
        model = cls(spark, f"{path}/version={new_attempt_name(version)}")
        yield model
        files.touch(spark, model.path(SUCCESS_MARKER))

    @classmethod
    def newest(cls, spark: SparkSession, path: str) -> SavedModel:
        folders = list_committed_folders(spark, path)
        if not folders:
            raise FileNotFoundError(f"No trained model at {path}")
        return cls(spark, folders[-1])

    def path(self, artifact: str) -> str:
        return f"{self.folder}/{artifact}"

    def has(self, artifact: str) -> bool:
        return files.exists(self.spark, self.path(artifact))

    def put(self, artifact: str, df: DataFrame) -> None:
        df.write.parquet(self.path(artifact))

    def get(self, artifact: str) -> DataFrame:
        return self.spark.read.parquet(self.path(artifact))
