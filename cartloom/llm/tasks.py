"""Helpers for running this package's vectorized code in Spark tasks, on Arrow batches of bounded size."""

from __future__ import annotations

import functools
import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from importlib import resources

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from cartloom.operators.frames import spread
from cartloom.session import new_scratch_path
from cartloom.sources import files

Batches = Iterable[pa.RecordBatch]
Schema = str | pa.Schema

# Intermediate arrays use about 20 times as much memory as the input text.
BATCH_BYTES = 4 << 20

_ROWS_PER_BATCH = 1000

_shipped_contexts: set[SparkContext] = set()
_ship_lock = threading.Lock()


def map_batches(
    rows: DataFrame, func: Callable[..., Batches], schema: Schema, **kwargs
) -> DataFrame:
    """Apply ``func(batches, **kwargs)`` to the Arrow batches of each partition."""
    ship_library(rows.sparkSession)
    return rows.mapInArrow(functools.partial(func, **kwargs), _to_spark_schema(schema))


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    func: Callable[..., pa.Table],
    schema: Schema,
    **kwargs,
) -> DataFrame:
    """Group by ``keys`` and apply ``func(table, **kwargs)`` to each group. The caller must bound the group sizes."""
    ship_library(rows.sparkSession)
    return (
        spread(rows, *keys)
        .groupBy(*keys)
        .applyInArrow(lambda table: func(table, **kwargs), _to_spark_schema(schema))
    )


def ship_library(spark: SparkSession) -> None:
    """Distribute this library to Python workers so they can import it without having it installed."""
    with _ship_lock:
        if spark.sparkContext not in _shipped_contexts:
            path = f"{new_scratch_path(spark, 'library')}.zip"
            files.write_bytes(spark, path, _zip_library())
            spark.sparkContext.addPyFile(files.to_qualified_uri(spark, path))
            _shipped_contexts.add(spark.sparkContext)


def rebatch_by_bytes(
    batches: Batches, column: str, target_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows in order, ending each batch with the row at which ``column`` reaches ``target_bytes`` in total.

    Rows are never split, no batch is empty, and every row counts as at least one byte.
    """
    buffer, remaining_bytes = [], target_bytes
    for batch in batches:
        end_offsets = np.cumsum(
            np.maximum(pc.binary_length(batch[column]).fill_null(0).to_numpy(), 1),
            dtype=np.int64,
        )
        start, consumed_bytes = 0, 0
        while start < len(end_offsets):
            stop = min(
                int(np.searchsorted(end_offsets, consumed_bytes + remaining_bytes)) + 1,
                len(end_offsets),
            )
            buffer.append(batch.slice(start, stop - start))
            remaining_bytes -= end_offsets[stop - 1] - consumed_bytes
            start = stop
            consumed_bytes = end_offsets[stop - 1]
            if remaining_bytes <= 0:
                yield pa.concat_batches(buffer)
                buffer, remaining_bytes = [], target_bytes
    if buffer:
        yield pa.concat_batches(buffer)


def rows_of(batches: Batches) -> Iterator[dict]:
    """Yield the rows of ``batches`` as dicts, converting them in small chunks."""
    for batch in batches:
        for start in range(0, batch.num_rows, _ROWS_PER_BATCH):
            yield from batch.slice(start, _ROWS_PER_BATCH).to_pylist()


def to_batches(
    rows: Iterable[dict], schema: pa.Schema, largest_col: str
) -> Iterator[pa.RecordBatch]:
    """Convert ``rows`` to Arrow batches of bounded size, estimating the size from ``largest_col``."""
    buffer, size = [], 0
    for row in rows:
        buffer.append(row)
        size += len(row[largest_col] or "")
        if size >= BATCH_BYTES or len(buffer) >= _ROWS_PER_BATCH:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, size = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)


def _to_spark_schema(schema: Schema) -> str | StructType:
    return schema if isinstance(schema, str) else from_arrow_schema(schema)


def _zip_library() -> bytes:
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w", zipfile.ZIP_DEFLATED) as archive:
        folders = [("cartloom", resources.files("cartloom"))]
        for prefix, folder in folders:
            for entry in folder.iterdir():
                if entry.is_dir():
                    folders.append((f"{prefix}/{entry.name}", entry))
                elif entry.name.endswith(".py"):
                    archive.writestr(f"{prefix}/{entry.name}", entry.read_bytes())
    return content.getvalue()
