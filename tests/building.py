"""Helpers for building small test inputs from Python rows. Omitted columns default to null."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from cartloom.schemas import Dataset
from tests.comparing import TABLES

parse_timestamp = dt.datetime.fromisoformat


def rows(columns: str, *values: tuple) -> list[dict]:
    """Build row dicts from space-separated column names and one tuple per row."""
    return [dict(zip(columns.split(), row, strict=True)) for row in values]


def make_arrow_table(dataset: Dataset, records: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(records), to_arrow_schema(dataset.schema))


def make_dataframe(
    spark: SparkSession, dataset: Dataset, records: Iterable[dict]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(dataset, records), dataset.schema)


def write_shop(data_dir: Path, tables: Mapping[str, Iterable[dict]]) -> str:
    """Write every table to Parquet and return the directory. Tables missing from ``tables`` are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for dataset in TABLES:
        pq.write_table(
            make_arrow_table(dataset, tables.get(dataset.table, [])),
            data_dir / f"{dataset.table}.parquet",
        )
    return str(data_dir)


def read_shop(data_dir: str) -> dict[str, list[dict]]:
    return {
        dataset.table: pq.read_table(
            Path(data_dir, f"{dataset.table}.parquet")
        ).to_pylist()
        for dataset in TABLES
    }


def make_landed_lines(dataset: str, file_name: str, content: str) -> list[dict]:
    """Split a file's content into landing table rows, one per line."""
    return [
        {
            "dataset": dataset,
            "file_name": file_name,
            "line_no": line_no,
            "line_text": line,
        }
        for line_no, line in enumerate(content.removesuffix("\n").split("\n"), start=1)
    ]
