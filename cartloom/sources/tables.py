"""The marketplace's typed tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cartloom import schemas
from cartloom.schemas import Dataset
from cartloom.sources.store import list_committed_folders


@dataclass(frozen=True)
class Shop:
    """Reads the tables under ``data_dir`` with their declared schemas.

    Each table is either a ``<table>.parquet`` file or folder, or a versioned table ``<table>`` written by a job.
    """

    spark: SparkSession
    data_dir: str

    def path(self, dataset: Dataset) -> str:
        committed_folders = list_committed_folders(
            self.spark, f"{self.data_dir}/{dataset.table}"
        )
        return (
            committed_folders[-1]
            if committed_folders
            else f"{self.data_dir}/{dataset.table}.parquet"
        )

    def read(self, dataset: Dataset) -> DataFrame:
        return self.spark.read.schema(dataset.schema).parquet(self.path(dataset))

    @property
    def orders(self) -> DataFrame:
        return self.read(schemas.ORDERS)

    @property
    def items(self) -> DataFrame:
        return self.read(schemas.ITEMS)

    @property
    def customers(self) -> DataFrame:
        return self.read(schemas.CUSTOMERS)

    @property
    def products(self) -> DataFrame:
        return self.read(schemas.PRODUCTS)

    @property
    def reviews(self) -> DataFrame:
        return self.read(schemas.REVIEWS)

    @property
    def translations(self) -> DataFrame:
        return self.read(schemas.TRANSLATIONS)

    @property
    def changes(self) -> DataFrame:
        return self.read(schemas.CHANGES)

    @property
    def lines(self) -> DataFrame:
        return self.read(schemas.LINES)
