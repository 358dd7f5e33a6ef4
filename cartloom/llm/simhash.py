"""Near-duplicate detection using SimHash fingerprints and BK-trees.

Fingerprints are deduplicated first, so a million copies cost one node. They are then sharded using the pigeonhole
principle (Manku et al., WWW 2007): when split into ``b`` blocks, two fingerprints within Hamming distance ``r`` match
on at least ``b - r`` blocks, so both appear in the shard keyed by those blocks. The search is therefore exact.

Each shard is indexed in a BK-tree and probed with its own fingerprints. An oversized shard is split into
several trees of bounded size, which are broadcast to the tasks that hold the rest of the shard.
"""

from __future__ import annotations

import itertools
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    explode,
    isnull,
    lit,
    pmod,
    size,
    struct,
    xxhash64,
)
from xxhash import xxh64_digest

from cartloom.llm import arrays, bk_trees
from cartloom.llm.documents import (
    IDENTITY_COLS,
    select_identity_and_bytes,
    join_decisions,
)
from cartloom.llm.links import EDGE_SCHEMA, label_components, compute_spanning_edges
from cartloom.llm.tasks import Batches, rebatch_by_bytes, map_batches
from cartloom.operators.frames import spread
from cartloom.operators.joins import lookup, skew_join
from cartloom.session import materialize

HASH_SEED = 42

_SHINGLE_BATCH_SIZE = 60_000
_COMPARISON_BATCH_SIZE = 1_000_000
_TARGET_SHARD_SIZE = 64
_MAX_TABLES = 128


@dataclass(frozen=True)
class SimHashConfig:
    """``shingle_words`` and ``max_distance`` define near duplicates; the other settings only affect performance.

    Shards with more than ``tree_nodes`` fingerprints are split. Their trees are broadcast if they total at most
    ``broadcast_nodes`` nodes (16 bytes each), and are shuffled otherwise.
    """

    shingle_words: int = 4
    max_distance: int = 4
    tree_nodes: int = 256
    broadcast_nodes: int = 2_000_000

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 <= self.max_distance < 64:
            raise ValueError(
                "A shingle needs a word or more, and the distance must lie from 0 to 63."
            )


def find_near_duplicate_groups(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return each row's identity columns, ``fingerprint`` and near-duplicate group.

    ``component`` is the smallest fingerprint in the group, and ``component_id`` is the smallest id.

    Text is split on ASCII whitespace, and only A-Z is lowercased. A text shorter than a shingle counts as
    one shingle. Null, empty and blank texts have fingerprint 0 and are grouped normally. Tied bits are set to 0.
    Duplicate rows each get a result. Rows with a null id are grouped normally but never supply the group's id,
    so a group with only null ids has a null ``component_id``. Texts are never truncated, regardless of length.
    Empty input returns no rows, and other columns are ignored.
    """
    fingerprints = materialize(fingerprint_documents(docs, config.shingle_words))
    nodes = materialize(
        fingerprints.groupBy(col("fingerprint").alias("node")).agg(
            F.min("doc_id").alias("least_id")
        )
    )
    groups = label_components(
        nodes, materialize(find_similarity_edges(nodes, config))
    ).withColumnRenamed("node", "fingerprint")
    return lookup(fingerprints, groups, "fingerprint").select(
        *IDENTITY_COLS, "fingerprint", "component", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each group from ``find_near_duplicate_groups``, preserving all columns.

    Null ids sort last. Ties on id are broken by content, and identical rows are deduplicated.
    """
    min_identity = F.min(
        struct(isnull("doc_id").alias("nameless"), *IDENTITY_COLS)
    ).alias("first")
    representatives = (
        find_near_duplicate_groups(docs, config).groupBy("component").agg(min_identity)
    )
    decisions = representatives.select("first.*", lit(True).alias("kept"))
    joined, keep_col = join_decisions(docs, decisions, "kept", merge_repeats=True)
    return joined.filter(col(keep_col)).drop(keep_col)


def fingerprint_documents(
    docs: DataFrame, shingle_words: int = SimHashConfig.shingle_words
) -> DataFrame:
    """Return each row's identity columns and ``fingerprint``, the bitwise majority of its shingles' XXH64 hashes."""
    schema = "doc_id long, text_hash long, fingerprint long"
    return map_batches(
        select_identity_and_bytes(docs),
        _fingerprint_batches,
        schema,
        shingle_words=shingle_words,
    )


def find_similarity_edges(nodes: DataFrame, config: SimHashConfig) -> DataFrame:
    """Find edges giving the distinct ``node`` fingerprints the same components as all pairs within ``max_distance``."""
    trees = materialize(_build_bk_trees(nodes, config))
    split_shards = trees.filter(col("pieces") > 1)
    build_side = split_shards.select(
        "shard", col("piece").alias("tree_piece"), "nodes", "edges"
    )
    if (
        split_shards.agg(F.sum(size("nodes"))).first()[0] or 0
    ) <= config.broadcast_nodes:
        build_side = broadcast(build_side)
    probe_side = split_shards.select("shard", "piece", col("nodes").alias("probes"))
    cross_tree_searches = skew_join(probe_side, build_side, "shard").filter(
        col("piece") > col("tree_piece")
    )
    searches = trees.select("nodes", "edges", col("nodes").alias("probes")).unionByName(
        spread(cross_tree_searches, "shard", "piece", "tree_piece").select(
            "nodes", "edges", "probes"
        )
    )
    return map_batches(
        searches, _search_batches, EDGE_SCHEMA, radius=config.max_distance
    )


def build_shard_masks(num_fingerprints: int, max_distance: int) -> list[int]:
    """Build bit masks such that any two fingerprints within ``max_distance`` match under at least one.

    More blocks produce more masks, but wider ones. Uses just enough blocks to keep typical shards small.
    """
    num_blocks = max_distance + 1
    while (
        num_fingerprints
        > _TARGET_SHARD_SIZE * 2 ** (64 * (num_blocks - max_distance) / num_blocks)
        and num_blocks < 64
        and math.comb(num_blocks + 1, max_distance) <= _MAX_TABLES
    ):
        num_blocks += 1
    block_masks = [
        sum(1 << bit for bit in range(block, 64, num_blocks))
        for block in range(num_blocks)
    ]
    masks = [
        sum(subset)
        for subset in itertools.combinations(block_masks, num_blocks - max_distance)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _build_bk_trees(nodes: DataFrame, config: SimHashConfig) -> DataFrame:
    masks = array(
        *[
            lit(mask).cast("long")
            for mask in build_shard_masks(nodes.count(), config.max_distance)
        ]
    )
    # Hash collisions are harmless: the colliding shards just share their trees.
    shard_key = xxhash64("mask", col("node").bitwiseAND(col("mask")))
    sharded_nodes = nodes.select("node", explode(masks).alias("mask")).select(
        "node", shard_key.alias("shard")
    )
    split_counts = sharded_nodes.groupBy("shard").agg(
        ceil(count("*") / config.tree_nodes).alias("pieces")
    )
    salted_nodes = (
        lookup(sharded_nodes, split_counts.filter(col("pieces") > 1), "shard")
        .fillna({"pieces": 1})
        .withColumn("piece", pmod(xxhash64("node"), "pieces"))
    )
    node_lists = (
        spread(salted_nodes, "shard", "piece")
        .groupBy("shard", "piece", "pieces")
        .agg(collect_list("node").alias("nodes"))
        .filter((size("nodes") > 1) | (col("pieces") > 1))
    )
    schema = "shard long, piece long, pieces long, nodes array<long>, edges array<long>"
    return map_batches(node_lists, _build_tree_batches, schema)


def _fingerprint_batches(batches: Batches, shingle_words: int) -> Batches:
    for batch in rebatch_by_bytes(batches, "text"):
        fingerprints = [
            _fingerprint(text, shingle_words) for text in batch["text"].to_pylist()
        ]
        yield batch.select(IDENTITY_COLS).append_column(
            "fingerprint", pa.array(fingerprints, pa.int64())
        )


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    hashes = map(xxh64_digest, map(b" ".join, shingles), itertools.repeat(HASH_SEED))
    bit_votes = np.zeros(64, np.int64)
    while chunk := b"".join(itertools.islice(hashes, _SHINGLE_BATCH_SIZE)):
        bits = np.unpackbits(np.frombuffer(chunk, np.uint8)).reshape(-1, 64)
        bit_votes += 2 * bits.sum(0, dtype=np.uint16).astype(np.int64) - len(bits)
    return int.from_bytes(np.packbits(bit_votes > 0), "big", signed=True)


def _build_tree_batches(batches: Batches) -> Batches:
    for batch in batches:
        sizes = batch["nodes"].value_lengths().to_numpy()
        edges = bk_trees.build_trees(batch["nodes"].flatten().to_numpy(), sizes)
        yield batch.append_column("edges", arrays.to_lists(edges, sizes))


def _search_batches(batches: Batches, radius: int) -> Batches:
    for batch in batches:
        sizes, probe_counts = (
            batch[name].value_lengths().to_numpy().astype(np.int64)
            for name in ("nodes", "probes")
        )
        chunk_ids = np.cumsum(sizes * probe_counts) // _COMPARISON_BATCH_SIZE
        for start, stop in itertools.pairwise(
            [*np.flatnonzero(arrays.run_starts(chunk_ids)), len(chunk_ids)]
        ):
            nodes, edges, probes = (
                column[start:stop].flatten().to_numpy() for column in batch.columns
            )
            tree_indices = arrays.parent_indices(probe_counts[start:stop])
            pairs = bk_trees.search(
                nodes, edges, sizes[start:stop], probes, tree_indices, radius
            )
            yield pa.record_batch(compute_spanning_edges(*pairs))
