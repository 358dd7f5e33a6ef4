"""Cross-document line deduplication with incremental inserts and deletes.

A line's key is the first 128 bits of its SHA-256 hash, after trimming ASCII whitespace and lowercasing A-Z.
A key is *common* if it meets the minimum line length and document frequency. Common lines are dropped from all
documents except the one with the largest id, which is recorded in the ``keeper`` column.

The index never modifies text; ``clean`` derives its output from the original. If deletions make a key uncommon
or remove its ``keeper`` document, the next ``clean`` restores the lines. The index has three tables:

- ``references``: the mapping between keys and the documents that contain them.
- ``counts``: the exact document count and ``keeper`` for each key.
- ``filters``: cuckoo filters of the common keys, one per shard, at under 5 bytes per key. They are broadcast so
  that only lines that pass them are shuffled for the join with ``counts``. In turn, ``counts`` determines exactly
  when a key is added to or removed from a filter, which makes filter deletions safe.
"""

from __future__ import annotations

import dataclasses
import hashlib
import itertools
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    count,
    greatest,
    lit,
    pmod,
    sequence,
    size,
    split,
    transform,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from cartloom.llm import arrays, cuckoo
from cartloom.llm.cuckoo import CuckooFilter
from cartloom.llm.documents import (
    IDENTITY_COLS,
    unique_column_name,
    select_identity_and_bytes,
    join_decisions,
)
from cartloom.llm.tasks import Batches, rebatch_by_bytes, map_batches, map_groups
from cartloom.operators.frames import empty, filter_not_null, union_by_name
from cartloom.operators.joins import skew_join
from cartloom.session import materialize

# The two halves of a line's digest: one selects the shard, the other the position in that shard's filter.
_KEY_COLS = ["shard_hash", "filter_hash"]
_TABLE_SCHEMAS = {
    "references": "shard_hash long, filter_hash long, doc_id long",
    "counts": "shard_hash long, filter_hash long, documents long, keeper long",
    "filters": "shard long, filter binary",
}
_LINE_SCHEMA = (
    "doc_id long, text_hash long, line_no long, shard_hash long, filter_hash long"
)
_MAX_LOAD_FACTOR = 0.9


@dataclass(frozen=True)
class LineDedupConfig:
    """A line is common if it has at least ``min_chars`` code points and occurs in at least ``min_documents`` documents.

    The other settings only affect performance. Each filter has ``2 ** bucket_bits`` buckets, and shards are added
    as the number of common keys grows. Filters are broadcast up to a total of ``broadcast_bytes``; lines in the
    remaining shards are checked directly against the exact counts.
    """

    min_chars: int = 40
    min_documents: int = 5
    bucket_bits: int = 13
    broadcast_bytes: int = 128 << 20

    def __post_init__(self):
        if self.min_documents < 1:
            raise ValueError("A common line must be found in one document at least.")


@dataclass(frozen=True)
class LineIndex:
    """An immutable index of the lines in a set of documents. ``insert`` and ``delete`` return a new index.

    Updates are layered as deltas on top of this index, so call ``save`` periodically to compact them.
    """

    rule: LineDedupConfig
    shards: int
    references: DataFrame
    counts: DataFrame
    filters: DataFrame

    @classmethod
    def new(
        cls, spark: SparkSession, rule: LineDedupConfig = LineDedupConfig()
    ) -> LineIndex:
        """Create an empty index."""
        return cls(
            rule,
            1,
            *(
                empty(spark, StructType.fromDDL(schema))
                for schema in _TABLE_SCHEMAS.values()
            ),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LineIndex:
        """Load an index written by ``save``."""
        shards, *config_values = spark.read.parquet(f"{path}/settings").first()
        tables = (
            spark.read.schema(schema).parquet(f"{path}/{name}")
            for name, schema in _TABLE_SCHEMAS.items()
        )
        return cls(LineDedupConfig(*config_values), shards, *tables)

    def save(self, path: str) -> LineIndex:
        """Write the index to the new directory ``path``, settings last, and return the reloaded index."""
        spark = self.counts.sparkSession
        for name in _TABLE_SCHEMAS:
            getattr(self, name).write.parquet(f"{path}/{name}")
        settings = {"shards": self.shards, **dataclasses.asdict(self.rule)}
        spark.createDataFrame(pa.Table.from_pylist([settings])).write.parquet(
            f"{path}/settings"
        )
        return self.load(spark, path)

    def insert(self, docs: DataFrame) -> LineIndex:
        """Return a new index with the lines of ``docs`` added. Inserts are idempotent.

        Rows that share an id are treated as one document containing all their lines. To replace a document's
        text, delete it first. Rows with a null id are skipped because they could never be deleted.
        """
        lines = (
            self._lines(filter_not_null(docs, "doc_id"))
            .select(*_KEY_COLS, "doc_id")
            .distinct()
        )
        new_references = materialize(
            lines.join(self.references, [*_KEY_COLS, "doc_id"], "left_anti")
        )
        changes = (
            new_references.groupBy(*_KEY_COLS)
            .agg(count("*").alias("gained"), F.max("doc_id").alias("largest"))
            .join(self.counts, _KEY_COLS, "left")
            .select(
                *_KEY_COLS,
                zeroifnull("documents").alias("before"),
                (zeroifnull("documents") + col("gained")).alias("documents"),
                greatest("keeper", "largest").alias("keeper"),
            )
        )
        return self._changed(self.references.unionByName(new_references), changes)

    def delete(self, docs: DataFrame) -> LineIndex:
        """Return a new index without the ``doc_id`` values in ``docs``. Unknown and null ids are ignored."""
        deleted_ids = materialize(docs.select("doc_id").distinct())
        references = self.references.join(deleted_ids, "doc_id", "left_anti")
        deleted_counts = (
            self.references.join(deleted_ids, "doc_id", "left_semi")
            .groupBy(*_KEY_COLS)
            .agg(count("*").alias("lost"))
        )
        max_doc_ids = (
            skew_join(references, deleted_counts, _KEY_COLS, "left_semi")
            .groupBy(*_KEY_COLS)
            .agg(F.max("doc_id").alias("keeper"))
        )
        changes = (
            deleted_counts.join(
                self.counts.select(*_KEY_COLS, col("documents").alias("before")),
                _KEY_COLS,
            )
            .join(max_doc_ids, _KEY_COLS, "left")
            .select(
                *_KEY_COLS,
                "before",
                (col("before") - col("lost")).alias("documents"),
                "keeper",
            )
        )
        return self._changed(references, changes)

    def clean(self, docs: DataFrame) -> DataFrame:
        """Remove common lines from ``text`` and add ``n_lines`` and ``n_dropped``, preserving all rows and columns.

        Lines are split on line feeds. Null text counts as one empty line and is returned empty, as is text whose
        lines are all dropped. A key's ``keeper`` document retains every occurrence of that line. Rows with a null
        id retain no common lines, and duplicate rows get the same result. Existing ``n_lines`` and ``n_dropped``
        columns are overwritten. Texts and lines are never truncated. Empty input returns no rows, and an empty
        index drops nothing.
        """
        shard_bytes = cuckoo.BYTES_PER_BUCKET << self.rule.bucket_bits
        broadcast_shards = min(self.shards, self.rule.broadcast_bytes // shard_bytes)
        filters = dict.fromkeys(range(broadcast_shards)) | dict(
            self.filters.filter(col("shard") < broadcast_shards).collect()
        )
        candidates = self._lines(
            docs, docs.sparkSession.sparkContext.broadcast(filters)
        )
        lines_to_drop = (
            skew_join(
                candidates, self.counts.filter(self._is_common("documents")), _KEY_COLS
            )
            .filter(~col("doc_id").eqNullSafe(col("keeper")))
            .groupBy(*IDENTITY_COLS)
            .agg(collect_set(col("line_no").cast("int")).alias("dropped"))
        )
        joined_docs, dropped_col = join_decisions(docs, lines_to_drop, "dropped")
        lines_col = unique_column_name(joined_docs, "lines")
        retained_line_nos = array_except(
            sequence(lit(0), size(lines_col) - 1), dropped_col
        )
        cleaned_text = array_join(
            transform(retained_line_nos, lambda line_no: col(lines_col)[line_no]), "\n"
        )
        output_cols = {
            "text": coalesce(cleaned_text, "text", lit("")),
            "n_lines": size(lines_col).cast("long"),
            "n_dropped": zeroifnull(array_size(dropped_col)).cast("long"),
        }
        split_docs = joined_docs.withColumn(
            lines_col, split(coalesce("text", lit("")), "\n")
        )
        return split_docs.withColumns(output_cols).drop(lines_col, dropped_col)

    def _is_common(self, count_col: str) -> Column:
        return col(count_col) >= self.rule.min_documents

    def _lines(self, docs: DataFrame, filters: Broadcast | None = None) -> DataFrame:
        settings = {"rule": self.rule, "shards": self.shards, "filters": filters}
        return map_batches(
            select_identity_and_bytes(docs), _line_batches, _LINE_SCHEMA, **settings
        )

    def _changed(self, references: DataFrame, changes: DataFrame) -> LineIndex:
        """Return a new index with ``changes`` merged into ``counts``. ``before`` holds each key's previous count."""
        changes = materialize(changes)
        upserts = changes.filter(col("documents") > 0).drop("before")
        counts = self.counts.join(changes, _KEY_COLS, "left_anti").unionByName(upserts)
        is_common = self._is_common("documents")
        required_shards = math.ceil(
            counts.filter(is_common).count()
            / (_MAX_LOAD_FACTOR * (cuckoo.SLOTS_PER_BUCKET << self.rule.bucket_bits))
        )
        if required_shards > self.shards:
            shards = 2 * required_shards
            base_filters = self.filters.limit(0)
            keys_to_update = counts.filter(is_common)
        else:
            shards = self.shards
            base_filters = self.filters
            keys_to_update = changes.filter(is_common != self._is_common("before"))
        filter_updates = keys_to_update.select(
            pmod("shard_hash", shards).alias("shard"),
            when(is_common, col("filter_hash")).alias("added"),
            when(~is_common, col("filter_hash")).alias("removed"),
        )
        filters = map_groups(
            union_by_name(base_filters, filter_updates),
            ["shard"],
            _update_filter,
            _TABLE_SCHEMAS["filters"],
            rule=self.rule,
        )
        return LineIndex(self.rule, shards, references, counts, materialize(filters))


def drop_common_lines(
    docs: DataFrame, rule: LineDedupConfig = LineDedupConfig()
) -> DataFrame:
    """Index and clean ``docs`` in a single call; see ``LineIndex.insert`` and ``LineIndex.clean``."""
    return LineIndex.new(docs.sparkSession, rule).insert(docs).clean(docs)


def _update_filter(rows: pa.Table, rule: LineDedupConfig) -> pa.Table:
    shard_filter = CuckooFilter(
        1 << rule.bucket_bits, *rows["filter"].drop_null().to_pylist()
    )
    shard_filter.update(
        *(np.sort(rows[name].drop_null().to_numpy()) for name in ("added", "removed"))
    )
    return pa.table({"shard": rows["shard"][:1], "filter": [shard_filter.to_bytes()]})


def _line_batches(
    batches: Batches, rule: LineDedupConfig, shards: int, filters: Broadcast | None
) -> Batches:
    """Hash the lines that meet the minimum length. With ``filters``, yield only those that might be common."""
    for batch in rebatch_by_bytes(batches, "text"):
        positions, digests = [], []
        for row_index, text in enumerate(batch["text"].to_pylist()):
            for line_no, line in enumerate(text.lower().split(b"\n")):
                key = line.strip()
                if len(key.decode(errors="replace")) >= rule.min_chars:
                    positions.append((row_index, line_no))
                    digests.append(hashlib.sha256(key).digest()[:16])
        row_indices, line_nos = np.array(positions, np.int64).reshape(-1, 2).T
        shard_hashes, filter_hashes = (
            np.frombuffer(b"".join(digests), "<i8").reshape(-1, 2).T
        )
        columns = [
            *batch.select(IDENTITY_COLS).take(row_indices).columns,
            line_nos,
            shard_hashes,
            filter_hashes,
        ]
        lines = pa.record_batch(columns, [*IDENTITY_COLS, "line_no", *_KEY_COLS])
        if filters:
            lines = lines.filter(
                _might_be_common(
                    shard_hashes % shards, filter_hashes, filters.value, rule
                )
            )
        yield lines


def _might_be_common(
    shard_ids: np.ndarray, hashes: np.ndarray, filters: dict, rule: LineDedupConfig
) -> np.ndarray:
    is_candidate = np.ones(len(shard_ids), bool)
    order = np.argsort(shard_ids)
    for start, stop in itertools.pairwise(
        [*np.flatnonzero(arrays.run_starts(shard_ids[order])), len(order)]
    ):
        indices = order[start:stop]
        if shard_ids[indices[0]] in filters:
            is_candidate[indices] = CuckooFilter(
                1 << rule.bucket_bits, filters[shard_ids[indices[0]]]
            ).might_hold(hashes[indices])
    return is_candidate
