"""Store a corpus as entropy-coded token ids, sorted by ``doc_id``, in a format that supports parallel decoding.

Directory layout:

- ``frequencies.bin``: the corpus-wide frequency table, one little-endian uint32 per token id.
- ``tokens-*.rans``: concatenated independent blocks, see ``token_blocks``. File names sort in corpus order.
- ``checkpoints``: a Parquet table with one row per block: ``file``, ``offset``, ``length``, first and last
  ``doc_id``, ``n_tokens``, and ``start``, its global token offset. It is written last and marks the output complete.
"""

from __future__ import annotations

import math
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, make_valid_utf8, xxhash64

from cartloom.llm import arrays, token_blocks
from cartloom.llm.rans import FrequencyTable
from cartloom.llm.storage import FileWriter, RangeReader, prepare_output_folder
from cartloom.llm.tasks import Batches, rebatch_by_bytes, map_batches, rows_of
from cartloom.llm.tokenizing import Encoder, encoder_for
from cartloom.operators.frames import spread
from cartloom.operators.ordered import with_running_totals
from cartloom.session import SHUFFLE_PARTITIONS_SETTING, materialize
from cartloom.sources import files

_FREQUENCIES_FILE = "frequencies.bin"
_CHECKPOINTS_DIR = "checkpoints"

_STAGED_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "tokens": pa.binary(),
        "token": pa.int32(),
        "uses": pa.int64(),
    }
)
_BLOCKS_SCHEMA = pa.schema(
    {"file": pa.string()}
    | dict.fromkeys(
        ["offset", "length", "first_doc_id", "last_doc_id", "n_tokens"], pa.int64()
    )
)


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    block_tokens: int = 1 << 20,
    file_tokens: int = 1 << 27,
) -> None:
    """Tokenize every row of ``docs``, append ``end_id`` to each, and write the ids to the new directory ``path``.

    Null or empty text produces only ``end_id``. Duplicate rows are preserved. Null ``doc_id`` values sort last, and
    ties are broken by content hash, so the output is deterministic. A block is closed after the document that
    brings it to ``block_tokens``; documents are never split. Empty input produces a readable, empty dataset.
    Columns other than ``doc_id`` and ``text`` are ignored.
    """
    spark = docs.sparkSession
    folder = prepare_output_folder(spark, path)
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    vocabulary_size = max(Encoder(definition).vocabulary_size, end_id + 1)
    token_dtype = np.dtype("<u2" if vocabulary_size <= 1 << 16 else "<u4")

    texts = docs.select(
        col("doc_id").cast("long"), make_valid_utf8("text").alias("text")
    )
    task_kwargs = {
        "definition": spark.sparkContext.broadcast(definition),
        "end_id": end_id,
        "width": token_dtype,
    }
    staged = materialize(
        map_batches(texts, _tokenize, _STAGED_SCHEMA, **task_kwargs),
        {"compression": "zstd"},
    )
    counts = _count_tokens(staged, vocabulary_size)
    frequency_table = FrequencyTable.from_counts(counts)
    files.write_bytes(
        spark,
        f"{path}/{_FREQUENCIES_FILE}",
        frequency_table.frequencies.astype("<u4").tobytes(),
    )

    sort_keys = [asc_nulls_last("doc_id"), "content"]
    sorted_docs = (
        staged.filter(col("tokens").isNotNull())
        .select("doc_id", xxhash64("tokens").alias("content"), "tokens")
        .repartitionByRange(
            max(
                int(spark.conf.get(SHUFFLE_PARTITIONS_SETTING)),
                math.ceil(counts.sum() / file_tokens),
            ),
            *sort_keys,
        )
        .sortWithinPartitions(*sort_keys)
    )
    task_kwargs = {"folder": folder, "width": token_dtype, "block_tokens": block_tokens}
    blocks = materialize(
        map_batches(sorted_docs, _write_blocks, _BLOCKS_SCHEMA, **task_kwargs)
    )
    with_running_totals(blocks, [], ["file", "offset"], stop=col("n_tokens")).select(
        *blocks.columns, (col("stop") - col("n_tokens")).alias("start")
    ).write.parquet(f"{path}/{_CHECKPOINTS_DIR}")


def read_tokens(
    spark: SparkSession, path: str, block_filter: Column | None = None
) -> DataFrame:
    """Return ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32`` and ``ids`` for each document stored at ``path``.

    ``block_filter`` is a predicate on the checkpoints table, used to resume from a position or fetch a range of ids
    without decoding other blocks. A corrupt block raises ``DamagedBlock``.
    """
    return _read_token_files(spark, path, block_filter, with_ids=True)


def verify_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Decode and validate every block like ``read_tokens``, but omit the ``ids`` column from the result."""
    return _read_token_files(spark, path, None, with_ids=False)


def _read_token_files(
    spark: SparkSession, path: str, block_filter: Column | None, with_ids: bool
) -> DataFrame:
    checkpoints = spark.read.parquet(f"{path}/{_CHECKPOINTS_DIR}")
    if block_filter is not None:
        checkpoints = checkpoints.filter(block_filter)
    partitioned = spread(checkpoints, "file", "offset").sortWithinPartitions(
        "file", "offset"
    )
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long" + (
        ", ids array<int>" if with_ids else ""
    )
    return map_batches(
        partitioned,
        _read_blocks,
        schema,
        folder=files.to_qualified_uri(spark, path),
        with_ids=with_ids,
    )


def _count_tokens(staged: DataFrame, vocabulary_size: int) -> np.ndarray:
    """Count occurrences of each token id in the corpus. Collects at most one row per id to the driver."""
    totals = (
        staged.filter(col("token").isNotNull())
        .groupBy("token")
        .agg(F.sum("uses").alias("uses"))
        .toArrow()
    )
    counts = np.zeros(vocabulary_size, np.int64)
    counts[totals["token"].to_numpy()] = totals["uses"].to_numpy()
    return counts


def _tokenize(
    batches: Batches, definition: Broadcast, end_id: int, width: np.dtype
) -> Batches:
    """Yield one ``tokens`` row per document, then one row per ``token`` with its partition-level count in ``uses``."""
    encoder = encoder_for(definition.value)
    counts = np.zeros(max(encoder.vocabulary_size, end_id + 1), np.int64)
    for batch in rebatch_by_bytes(batches, "text"):
        ids, lengths = encoder.encode(batch["text"])
        ids = np.insert(ids.astype(width), np.cumsum(lengths), end_id)
        counts += np.bincount(ids, minlength=len(counts))
        nulls = pa.nulls(batch.num_rows)
        tokens = arrays.to_binaries(ids, (lengths + 1) * width.itemsize)
        yield pa.record_batch([batch["doc_id"], tokens, nulls, nulls], _STAGED_SCHEMA)
    seen_ids = np.flatnonzero(counts)
    yield pa.record_batch(
        [pa.nulls(len(seen_ids)), pa.nulls(len(seen_ids)), seen_ids, counts[seen_ids]],
        _STAGED_SCHEMA,
    )


def _write_blocks(
    batches: Batches, folder: str, width: np.dtype, block_tokens: int
) -> Batches:
    with RangeReader(folder) as reader:
        frequency_table = _read_frequency_table(reader)
    writer, entries = None, []
    for batch in rebatch_by_bytes(batches, "tokens", block_tokens * width.itemsize):
        data, byte_lengths = arrays.from_binaries(batch["tokens"])
        block = token_blocks.Block(
            batch["doc_id"], byte_lengths // width.itemsize, data.view(width)
        )
        writer = writer or FileWriter(folder)
        doc_id_range = {
            "first_doc_id": block.doc_ids[0].as_py(),
            "last_doc_id": block.doc_ids[-1].as_py(),
        }
        entries.append(
            writer.append(token_blocks.pack(block, frequency_table))
            | doc_id_range
            | {"n_tokens": len(block.tokens)}
        )
    if writer:
        file_name = writer.finish(
            f"tokens-{TaskContext.get().partitionId():08d}-{{}}.rans"
        )
        yield pa.RecordBatch.from_pylist(
            [entry | {"file": file_name} for entry in entries], _BLOCKS_SCHEMA
        )


def _read_blocks(batches: Batches, folder: str, with_ids: bool) -> Batches:
    with RangeReader(folder) as reader:
        frequency_table = _read_frequency_table(reader)
        for entry in rows_of(batches):
            block = token_blocks.unpack(
                reader.read(entry["file"], entry["offset"], entry["length"]),
                frequency_table,
            )
            offsets = arrays.offsets(block.lengths)
            columns = {
                "doc_id": block.doc_ids,
                "start": entry["start"] + offsets[:-1],
                "n_tokens": block.lengths,
                "ids_crc32": [
                    token_blocks.checksum(ids)
                    for ids in np.split(block.tokens, offsets[1:-1])
                ],
            }
            if with_ids:
                columns["ids"] = arrays.to_lists(block.tokens, block.lengths)
            yield pa.record_batch(columns)


def _read_frequency_table(reader: RangeReader) -> FrequencyTable:
    return FrequencyTable(np.frombuffer(reader.read(_FREQUENCIES_FILE), "<u4"))
