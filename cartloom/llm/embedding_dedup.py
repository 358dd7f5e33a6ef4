"""Near-duplicate embedding detection using LSH collision counting, verified by cosine similarity.

Identical vectors are deduplicated first, so a million copies become one node. Counting collisions among all the
remaining vectors would still be quadratic, so additional projections partition the space into cells of bounded
size, using as many independent hash tables as the target recall requires. Collisions are counted within each
cell. Oversized cells are split into blocks, and each block pair is compared in its own task.

Only a vector's *sketch* (one byte per projection) is shuffled to all of its block pairs. The full vector is sent
only to those where it is part of a candidate pair, so the cost per table does not grow with the dimension.
Tasks return each vector's degree and just enough edges to connect its component, never all matching pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exists,
    explode,
    first,
    forall,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    substr,
    when,
    xxhash64,
    zeroifnull,
)

from cartloom.llm import arrays, collisions
from cartloom.llm.cells import LshLayout
from cartloom.llm.links import label_components, compute_spanning_edges
from cartloom.llm.tasks import Batches, map_batches, map_groups
from cartloom.operators.joins import lookup, skew_join
from cartloom.session import materialize

# Two independent hashes of a vector, used to join exact duplicates back to their node.
_DIGEST_COLS = ["high", "low"]
# Grouping keys for a cell and for a pair of blocks within it.
_CELL_KEY = ["length", "table", "cell"]
_BLOCK_PAIR_KEY = [*_CELL_KEY, "lower", "upper"]
_SKETCH_SCHEMA = "node long, length int, sketch binary, cells binary"
_MATCH_SCHEMA = pa.schema(
    {"node": pa.int64(), "other": pa.int64(), "links": pa.int64()}
)


@dataclass(frozen=True)
class CollisionSearchConfig:
    """Search settings. A pair with cosine similarity equal to ``threshold`` is found with probability >= ``recall``.

    More similar pairs are missed far less often, and pairs below the threshold never match. More ``projections``
    leave fewer candidates to verify. Each task compares two blocks of about ``block_rows`` vectors.
    """

    threshold: float = 0.9
    recall: float = 0.999
    projections: int = 64
    block_rows: int = 2048
    seed: int = 0

    def __post_init__(self):
        if not (
            0 < self.threshold <= 1
            and 0 < self.recall < 1
            and 0 < self.projections < 256
        ):
            raise ValueError(
                "Threshold and recall must lie between 0 and 1, and projections from 1 to 255."
            )

    def layout(self, num_vectors: int) -> LshLayout:
        """Return the LSH table layout for ``num_vectors`` distinct vectors.

        Cell assignment and collision counting are independent, and each gets half of the false negative budget.
        """
        return LshLayout.calibrated(
            math.ceil(num_vectors / self.block_rows),
            self.threshold,
            math.sqrt(self.recall),
        )


def find_near_duplicate_vectors(
    vectors: DataFrame, search: CollisionSearchConfig = CollisionSearchConfig()
) -> DataFrame:
    """Return each row's ``vec_id``, match count ``n_links``, and ``component_id`` (the smallest id in its component).

    Cosine similarity is computed on ``embedding`` in double precision, and the threshold is inclusive. A vector
    never matches if it is null, empty or zero, or has a null or non-finite element. Vectors of different dimensions
    never match. Each row counts as a separate vector, so duplicate rows match each other. Rows with a null id match
    normally but never supply a component id. Empty input returns no rows, and other columns are ignored.
    """
    is_finite = forall("embedding", lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
    is_valid = is_finite & exists("embedding", lambda x: x != 0)
    digest = {
        name: when(is_valid, xxhash64(lit(name), "embedding")) for name in _DIGEST_COLS
    }
    hashed_vectors = vectors.select(
        col("vec_id").cast("long"), "embedding"
    ).withColumns(digest)
    nodes = materialize(
        hashed_vectors.filter(is_valid)
        .groupBy(*_DIGEST_COLS)
        .agg(
            first("embedding").alias("embedding"),
            count("*").alias("copies"),
            F.min("vec_id").alias("least_id"),
        )
        .withColumn("node", monotonically_increasing_id())
    )
    matches = materialize(
        _compare_candidates(nodes.select("node", "copies", "embedding"), search)
    )
    degrees = matches.groupBy("node").agg(F.sum("links").alias("links"))
    components = label_components(
        nodes.drop("embedding").join(degrees, "node", "left"),
        matches.dropna(subset="other"),
    )
    return lookup(hashed_vectors.drop("embedding"), components, _DIGEST_COLS).select(
        "vec_id",
        zeroifnull(col("copies") - 1 + zeroifnull("links")).alias("n_links"),
        coalesce("component_id", "vec_id").alias("component_id"),
    )


def find_candidates(nodes: DataFrame, search: CollisionSearchConfig) -> DataFrame:
    """Return one row per candidate ``node`` and block pair. ``nodes`` should be materialized, with valid embeddings."""
    layout = search.layout(nodes.count())
    vectors = nodes.select("node", "embedding")
    sketches = materialize(
        map_batches(
            vectors, _sketch_batches, _SKETCH_SCHEMA, layout=layout, search=search
        )
    )
    block_pairs = _assign_block_pairs(sketches, layout, search.block_rows)
    return map_groups(
        block_pairs,
        _BLOCK_PAIR_KEY,
        _filter_candidates,
        block_pairs.schema.toNullable().toDDL(),
        search=search,
    )


def _compare_candidates(nodes: DataFrame, search: CollisionSearchConfig) -> DataFrame:
    """Return rows with a ``node`` and either an ``other`` node in its component or a match count in ``links``."""
    candidates = materialize(find_candidates(nodes, search))
    return map_groups(
        skew_join(candidates, nodes, "node"),
        _BLOCK_PAIR_KEY,
        _verify_candidates,
        _MATCH_SCHEMA,
        search=search,
    )


def _assign_block_pairs(
    sketches: DataFrame, layout: LshLayout, block_rows: int
) -> DataFrame:
    """Replicate each ``node`` and ``sketch`` per block pair, with its ``block`` and its cells in ``earlier`` tables."""
    cell_bytes = lit(layout.cell_type.itemsize)
    assignments = sketches.withColumn(
        "table", explode(sequence(lit(0), lit(layout.tables - 1)))
    ).withColumns(
        {
            "cell": substr("cells", col("table") * cell_bytes + 1, cell_bytes),
            "earlier": substr("cells", lit(1), col("table") * cell_bytes),
        }
    )
    block_counts = assignments.groupBy(*_CELL_KEY).agg(
        F.round(count("*") / block_rows).cast("long").alias("blocks")
    )
    return (
        lookup(
            assignments, materialize(block_counts.filter(col("blocks") > 1)), _CELL_KEY
        )
        .fillna({"blocks": 1})
        .withColumn("block", pmod(xxhash64("node"), "blocks"))
        .withColumn("partner", explode(sequence(lit(0), col("blocks") - 1)))
        .withColumns(
            {"lower": least("block", "partner"), "upper": greatest("block", "partner")}
        )
        .select(*_BLOCK_PAIR_KEY, "block", "node", "earlier", "sketch")
    )


def _sketch_batches(
    batches: Batches, layout: LshLayout, search: CollisionSearchConfig
) -> Batches:
    def serialize_rows(matrix: np.ndarray) -> pa.BinaryArray:
        return arrays.to_binaries(
            matrix.ravel(), np.full(len(matrix), matrix[0].nbytes)
        )

    for batch in batches:
        lengths = batch["embedding"].value_lengths()
        for length in lengths.unique():
            same_length_rows = batch.filter(pc.equal(lengths, length))
            vectors = _to_scaled_matrix(same_length_rows)
            rng = np.random.default_rng(search.seed)
            yield pa.record_batch(
                {
                    "node": same_length_rows["node"],
                    "length": pa.repeat(length, same_length_rows.num_rows),
                    "sketch": serialize_rows(
                        collisions.sketch(vectors, search.projections, rng)
                    ),
                    "cells": serialize_rows(layout.place(vectors, rng)),
                }
            )


def _filter_candidates(meeting: pa.Table, search: CollisionSearchConfig) -> pa.Table:
    """Keep the rows of a block pair that reach the collision threshold with at least one other row."""
    meeting = meeting.sort_by("block")
    is_candidate = np.zeros(meeting.num_rows, bool)
    for left, right, pair_mask in _iter_candidate_pairs(meeting, search):
        is_candidate[left[pair_mask.any(1)]] = True
        is_candidate[right[pair_mask.any(0)]] = True
    return meeting.filter(is_candidate)


def _verify_candidates(meeting: pa.Table, search: CollisionSearchConfig) -> pa.Table:
    """Verify a block pair's candidates by cosine similarity, and return spanning edges and node degrees."""
    meeting = meeting.sort_by("block")
    nodes = meeting["node"].to_numpy()
    copies = meeting["copies"].to_numpy()
    vectors = _to_scaled_matrix(meeting)
    norms = np.linalg.norm(vectors, axis=1)
    match_counts = np.zeros(len(nodes), np.int64)
    forest = compute_spanning_edges(nodes[:0], nodes[:0])
    for left, right, is_match in _iter_candidate_pairs(meeting, search):
        is_match &= (
            vectors[left] @ vectors[right].T / np.outer(norms[left], norms[right])
            >= search.threshold
        )
        match_counts[left] += is_match @ copies[right]
        match_counts[right] += copies[left] @ is_match
        src, dst = np.nonzero(is_match)
        src, dst = nodes[left[src]], nodes[right[dst]]
        forest = compute_spanning_edges(
            np.append(forest["node"], src), np.append(forest["other"], dst)
        )
    degrees = pa.table(
        {"node": nodes[match_counts > 0], "links": match_counts[match_counts > 0]}
    )
    return pa.concat_tables([pa.table(forest), degrees], promote_options="default")


def _iter_candidate_pairs(
    meeting: pa.Table, search: CollisionSearchConfig
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield chunks of left row indices, right row indices and a candidate mask for a block pair sorted by block.

    Each pair is considered only once in the whole search, in the first table where both vectors share a cell.
    """
    table, lower, upper, cell = (
        meeting[name][0].as_py() for name in ("table", "lower", "upper", "cell")
    )
    sketches, earlier = (
        arrays.from_binaries(meeting[name].combine_chunks())[0]
        for name in ("sketch", "earlier")
    )
    sketch_matrix = sketches.reshape(meeting.num_rows, -1).astype(np.int16)
    earlier_cells = earlier.view(f"<u{len(cell)}").reshape(meeting.num_rows, table)

    query_start = int(np.searchsorted(meeting["block"].to_numpy(), upper))
    points = None if lower == upper else sketch_matrix[:query_start]
    min_collisions = collisions.required_collisions(
        search.projections, math.sqrt(search.recall)
    )
    half_width = collisions.quantized_half_width(search.threshold)
    for chunk, counts in collisions.count_collisions(
        sketch_matrix[query_start:], points, half_width
    ):
        pair_mask = counts >= min_collisions
        left = np.flatnonzero(pair_mask.any(1))
        right = np.flatnonzero(pair_mask.any(0))
        pair_mask = pair_mask[np.ix_(left, right)]
        left += query_start + chunk.start
        pair_mask &= left[:, None] > right
        for cells in earlier_cells.T:
            pair_mask &= cells[left, None] != cells[right]
        if pair_mask.any():
            yield left, right, pair_mask


def _to_scaled_matrix(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Return the embeddings as doubles, each scaled exactly by a power of two to avoid overflow when squaring."""
    vectors = (
        pc.list_flatten(rows["embedding"])
        .to_numpy()
        .astype(float)
        .reshape(rows.num_rows, -1)
    )
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(1, keepdims=True))[1])
