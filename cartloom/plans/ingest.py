"""Ingest a folder of CSV extracts into the tables used by reports, checks and models."""

from __future__ import annotations

from cartloom.schemas import DATASETS, LINES, Dataset
from cartloom.session import run_concurrently
from cartloom.sources.extracts import CsvFiles
from cartloom.sources.store import replace_table


def ingest(extracts: CsvFiles, folder: str) -> list[str]:
    """Write a typed table for each dataset that has files, plus a table of raw lines. Return the table names."""
    available_datasets = [dataset for dataset in DATASETS if extracts.paths(dataset)]
    if not available_datasets:
        raise FileNotFoundError(f"No extracts in {extracts.folder}")

    def write_table(dataset: Dataset) -> str:
        rows = (
            extracts.lines(*available_datasets)
            if dataset is LINES
            else extracts.read(dataset)
        )
        replace_table(rows, f"{folder}/{dataset.table}")
        return dataset.table

    return run_concurrently(extracts.spark, write_table, [*available_datasets, LINES])
