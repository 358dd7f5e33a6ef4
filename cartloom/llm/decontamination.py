"""Detect benchmark contamination in a training corpus using one FM-index per shard.

The corpus is split into shards of a few megabytes, each indexed at word level as it is read, without a shuffle.
The indexes are rows of a benchmark-independent table, which can be persisted and searched again for each new
benchmark. Words are compared by value, never by hash, so results are exact.

A *window* is an n-gram of normalized words from a benchmark item; a shorter item forms a single window. A word in a
document is a *hit* if it falls within an occurrence of a window, and consecutive hits are merged into *spans*.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    array_sort,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat_ws,
    explode,
    flatten,
    get,
    greatest,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    udf,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from cartloom.llm import arrays
from cartloom.llm.documents import (
    IDENTITY_COLS,
    select_identity_and_bytes,
    join_decisions,
)
from cartloom.llm.fm_index import FmIndex
from cartloom.llm.tasks import (
    BATCH_BYTES,
    Batches,
    rebatch_by_bytes,
    map_batches,
    ship_library,
)
from cartloom.llm.word_arrays import find_vocabulary_indices, split_words, word_bounds
from cartloom.llm.words import ALNUM_TRANSLATION_TABLE, tokenize_alphanumeric
from cartloom.operators.frames import union_by_name
from cartloom.session import materialize

# Parquet options for the output of ``index_shards``, whose rows are several megabytes each.
SHARD_TABLE_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary": "false",
}

_SHARD_SCHEMA = "doc_ids array<long>, text_hashes array<long>, word_counts array<long>, vocabulary binary, index binary"
_HIT_SCHEMA = "shard long, row int, spans array<struct<start: long, stop: long>>, item_ids array<string>"


@dataclass(frozen=True)
class DecontaminationConfig:
    """Decontamination settings. Only ``window_words`` affects the results; the rest tune performance.

    A shard is closed after the document that brings its size to ``shard_bytes``. Benchmark windows are broadcast
    in blocks of about ``block_bytes``, with one search pass per block.
    """

    window_words: int = 10
    shard_bytes: int = BATCH_BYTES
    block_bytes: int = 32 << 20


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Return the identity columns, ``n_words``, ``n_hit``, ``spans`` and ``item_ids`` for every row of ``docs``.

    ``spans`` are the sorted, zero-based ``[start, stop)`` ranges of contaminated words. ``item_ids`` lists the items
    with a matching window, as sorted strings. Null and empty texts have no words in either input. An item with a
    null id still matches but is not listed, and duplicate item ids are listed once. Duplicate rows and rows with a
    null id each get a result. Texts are never truncated. An empty corpus returns no rows, an empty benchmark
    produces no hits, and extra columns are ignored.
    """
    shards = materialize(index_shards(docs, config.shard_bytes), SHARD_TABLE_OPTIONS)
    return search_shards(shards, benchmark, config)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Return the uncontaminated rows of ``docs`` with all columns unchanged."""
    annotated, spans_col = _with_spans(docs, benchmark, config)
    return annotated.filter(col(spans_col).isNull()).drop(spans_col)


def remove_contaminated_spans(
    docs: DataFrame,
    benchmark: DataFrame,
    config: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Return all rows of ``docs`` with each span removed from ``text``, from its first word through its last.

    Everything else is unchanged, so columns derived from the text must be recomputed.
    """
    annotated, spans_col = _with_spans(docs, benchmark, config)
    ship_library(docs.sparkSession)
    contaminated_text = when(col(spans_col).isNotNull(), col("text").cast("binary"))
    cleaned_text = udf(_remove_spans, "binary", useArrow=True)(
        contaminated_text, spans_col
    ).cast("string")
    return annotated.withColumn("text", coalesce(cleaned_text, "text")).drop(spans_col)


def index_shards(docs: DataFrame, shard_bytes: int = BATCH_BYTES) -> DataFrame:
    """Build one FM-index row per shard. Write the result with ``SHARD_TABLE_OPTIONS`` before searching it."""
    shards = map_batches(
        select_identity_and_bytes(docs),
        _index_batches,
        _SHARD_SCHEMA,
        shard_bytes=shard_bytes,
    )
    return shards.withColumn("shard", monotonically_increasing_id())


def search_shards(
    shards: DataFrame,
    benchmark: DataFrame,
    config: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Search the materialized output of ``index_shards`` and return the same result as ``find_contamination``."""
    indexes = shards.select("shard", "word_counts", "vocabulary", "index")
    block_hits = []
    for block in _iter_window_blocks(benchmark, config):
        windows = shards.sparkSession.sparkContext.broadcast(block)
        block_hits.append(
            materialize(
                map_batches(indexes, _search_batches, _HIT_SCHEMA, windows=windows)
            )
        )
        windows.destroy()
    doc_hits = (
        union_by_name(*block_hits)
        .groupBy("shard", "row")
        .agg(
            array_sort(flatten(collect_list("spans"))).alias("spans"),
            array_sort(
                array_distinct(array_compact(flatten(collect_list("item_ids"))))
            ).alias("item_ids"),
        )
    )
    shard_docs = posexplode(arrays_zip("doc_ids", "text_hashes", "word_counts")).alias(
        "row", "member"
    )
    return (
        shards.select("shard", shard_docs)
        .join(_merge_spans(doc_hits), ["shard", "row"], "left")
        .select(
            col("member.doc_ids").alias("doc_id"),
            col("member.text_hashes").alias("text_hash"),
            col("member.word_counts").alias("n_words"),
            zeroifnull(_count_span_words(col("spans"))).alias("n_hit"),
            coalesce("spans", array()).alias("spans"),
            coalesce("item_ids", array()).alias("item_ids"),
        )
    )


def _with_spans(
    docs: DataFrame, benchmark: DataFrame, config: DecontaminationConfig
) -> tuple[DataFrame, str]:
    contaminated = find_contamination(docs, benchmark, config).filter(col("n_hit") > 0)
    return join_decisions(
        docs,
        materialize(contaminated.select(*IDENTITY_COLS, "spans").distinct()),
        "spans",
    )


def _iter_window_blocks(
    benchmark: DataFrame, config: DecontaminationConfig
) -> Iterator[pa.Table]:
    """Yield size-bounded tables with each space-separated ``window`` and the ``item_ids`` that contain it."""
    starts = sequence(lit(1), greatest(size("words") - config.window_words + 1, lit(1)))
    windows = materialize(
        benchmark.select(
            col("item_id").cast("string"),
            tokenize_alphanumeric(col("text")).alias("words"),
        )
        .select("*", explode(starts).alias("start"))
        .select(
            "item_id",
            array_join(F.slice("words", "start", config.window_words), " ").alias(
                "window"
            ),
        )
        .filter(col("window") != "")
    )
    total_bytes = (
        windows.agg(
            F.sum(octet_length(concat_ws(" ", "item_id", "window")) + 8)
        ).first()[0]
        or 1
    )
    num_blocks = math.ceil(total_bytes / config.block_bytes)
    for block_idx in range(num_blocks):
        block = (
            windows.filter(pmod(xxhash64("item_id", "window"), num_blocks) == block_idx)
            .distinct()
            .toArrow()
        )
        yield block.group_by("window").aggregate([("item_id", "list")]).rename_columns(
            {"item_id_list": "item_ids"}
        )


def _merge_spans(doc_hits: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent ``spans``, which can come from different window blocks.

    With starts and stops sorted independently, a gap occurs exactly where a start exceeds the previous stop.
    """
    starts, stops = col("starts"), col("stops")
    new_starts = F.filter(
        starts, lambda start, i: (i == 0) | (start > get(stops, i - 1))
    )
    new_stops = F.filter(
        stops, lambda stop, i: coalesce(get(starts, i + 1) > stop, lit(True))
    )
    merged = zip_with(
        new_starts,
        new_stops,
        lambda start, stop: struct(start.alias("start"), stop.alias("stop")),
    )
    with_bounds = doc_hits.withColumns(
        {"starts": col("spans.start"), "stops": sort_array("spans.stop")}
    )
    return with_bounds.withColumn("spans", merged).drop("starts", "stops")


def _count_span_words(spans: Column) -> Column:
    return aggregate(
        spans,
        lit(0).cast("long"),
        lambda total, span: total + span["stop"] - span["start"],
    )


def _index_batches(batches: Batches, shard_bytes: int) -> Batches:
    for shard in rebatch_by_bytes(batches, "text", shard_bytes):
        words = split_words(shard["text"], ALNUM_TRANSLATION_TABLE)
        # End each document with a unique sentinel, which matches no window and breaks all ties between suffixes.
        sentinels = len(words.vocabulary) + np.arange(len(words.counts))
        index = FmIndex.build(
            np.insert(words.codes, np.cumsum(words.counts), sentinels)
        )
        row_counts = [shard.num_rows]
        yield pa.record_batch(
            {
                "doc_ids": arrays.to_lists(shard["doc_id"], row_counts),
                "text_hashes": arrays.to_lists(shard["text_hash"], row_counts),
                "word_counts": arrays.to_lists(words.counts, row_counts),
                "vocabulary": pc.binary_join(
                    arrays.to_lists(words.vocabulary, [len(words.vocabulary)]), b" "
                ),
                "index": pa.array([index.to_bytes()]),
            }
        )


def _search_batches(batches: Batches, windows: Broadcast) -> Batches:
    ngrams = pc.split_pattern(
        windows.value["window"].cast(pa.binary()), b" "
    ).combine_chunks()
    lengths = ngrams.value_lengths().to_numpy()
    words = ngrams.flatten().dictionary_encode()
    item_ids = windows.value["item_ids"].combine_chunks()
    for batch in batches:
        for shard, word_counts, vocabulary, serialized_index in zip(*batch.columns):
            index = FmIndex.from_bytes(serialized_index.as_py())
            symbols = find_vocabulary_indices(
                pc.split_pattern(vocabulary, b" ").values, words.dictionary
            )
            starts, counts = index.search(symbols[words.indices.to_numpy()], lengths)
            if counts.any():
                positions = index.locate(arrays.concat_ranges(starts, counts))
                window_ids = arrays.parent_indices(counts)
                hits = _aggregate_hits(
                    positions,
                    window_ids,
                    lengths,
                    item_ids,
                    arrays.offsets(word_counts.values.to_numpy() + 1),
                )
                yield hits.add_column(0, "shard", pa.repeat(shard, hits.num_rows))


def _aggregate_hits(
    positions: np.ndarray,
    window_ids: np.ndarray,
    lengths: np.ndarray,
    item_ids: pa.ListArray,
    row_starts: np.ndarray,
) -> pa.RecordBatch:
    """Aggregate the window matches at ``positions`` into merged spans and item ids per document of a shard."""
    order = np.argsort(positions)
    positions = positions[order]
    window_ids = window_ids[order]
    row_ids = np.searchsorted(row_starts, positions, "right") - 1
    max_stops = np.maximum.accumulate(positions + lengths[window_ids])
    is_start = np.append(True, positions[1:] > max_stops[:-1])
    bounds = [positions[is_start], max_stops[np.append(is_start[1:], True)]]
    spans = pa.StructArray.from_arrays(
        [bound - row_starts[row_ids[is_start]] for bound in bounds], ["start", "stop"]
    )
    matched_rows, span_counts = np.unique(row_ids[is_start], return_counts=True)

    pair_rows, pair_windows = arrays.distinct_pairs(row_ids, window_ids)
    item_lists = item_ids.take(pair_windows)
    items = item_lists.flatten().dictionary_encode(null_encoding="encode")
    pair_rows, pair_items = arrays.distinct_pairs(
        np.repeat(pair_rows, item_lists.value_lengths()), items.indices.to_numpy()
    )
    return pa.record_batch(
        {
            "row": matched_rows.astype(np.int32),
            "spans": arrays.to_lists(spans, span_counts),
            "item_ids": arrays.to_lists(
                items.dictionary.take(pair_items), np.bincount(pair_rows)[matched_rows]
            ),
        }
    )


def _remove_spans(text: bytes | None, spans: list | None) -> bytes | None:
    if text is None:
        return None
    starts, ends = word_bounds(bytes(text).translate(ALNUM_TRANSLATION_TABLE))
    offsets = [
        0,
        *(
            offset
            for span in spans
            for offset in (starts[span["start"]], ends[span["stop"] - 1])
        ),
        len(text),
    ]
    return b"".join(
        text[start:stop] for start, stop in zip(offsets[::2], offsets[1::2])
    )
