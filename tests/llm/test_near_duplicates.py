"""Tests for SimHash and embedding deduplication: exactness, recall, transitivity, shard skew and retained rows."""

import itertools
import math
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, nullif, xxhash64

from cartloom.llm import collisions
from cartloom.llm.cells import LshLayout, estimate_collision_probability
from cartloom.llm.embedding_dedup import (
    CollisionSearchConfig,
    find_candidates,
    find_near_duplicate_vectors,
)
from cartloom.llm.links import label_components
from cartloom.llm.simhash import (
    SimHashConfig,
    drop_near_duplicates,
    find_similarity_edges,
    fingerprint_documents,
    build_shard_masks,
)
from tests.comparing import assert_same_rows, get_query_plan
from tests.llm import brute_force
from tests.llm.corpora import (
    make_documents,
    generate_random_text,
    table,
    with_colliding_columns,
)


@pytest.mark.parametrize(
    "count, distance",
    [(0, 0), (10, 4), (10**6, 4), (10**11, 4), (10**9, 3), (10**6, 12)],
)
def test_fingerprints_within_hamming_distance_share_a_shard(count, distance):
    rng = random.Random(count)
    masks = build_shard_masks(count, distance)
    for _ in range(300):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), distance))
        assert any(flipped_bits & mask == 0 for mask in masks)


def test_shards_stay_small_as_the_corpus_grows():
    for count in (10**5, 10**7, 10**9, 10**11):
        assert all(
            count / 2 ** (mask % 2**64).bit_count() <= 128
            for mask in build_shard_masks(count, 4)
        )


@pytest.mark.parametrize("broadcast_nodes", [0, 10**6])
def test_skewed_shards_preserve_connectivity_with_few_edges(
    spark, many_partitions, broadcast_nodes
):
    rng = random.Random(1)
    dense = {sum(1 << bit for bit in rng.sample(range(12), 3)) for _ in range(400)}
    sparse = {sum(1 << bit for bit in rng.sample(range(63), 5)) for _ in range(150)}
    four_bit_steps, five_bit_steps = (
        {-1 << bits for bits in range(0, 60, step)} for step in (4, 5)
    )
    fingerprints = sorted(
        dense
        | sparse
        | four_bit_steps
        | {value ^ 0x5555_5555_5555_5555 for value in five_bit_steps}
    )
    similar_pairs = [
        (a, b)
        for a, b in itertools.combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= 4
    ]

    nodes = spark.createDataFrame(pa.table({"node": fingerprints}))
    edges = find_similarity_edges(
        nodes, SimHashConfig(tree_nodes=48, broadcast_nodes=broadcast_nodes)
    )
    assert ("BroadcastExchange" in get_query_plan(edges)) == bool(broadcast_nodes)
    edge_rows = edges.collect()
    node_indices = {value: i for i, value in enumerate(fingerprints)}
    indexed_edges = [
        [(node_indices[a], node_indices[b]) for a, b in pairs]
        for pairs in (edge_rows, similar_pairs)
    ]
    components = [
        brute_force.connected_component_ids(fingerprints, pairs)
        for pairs in indexed_edges
    ]
    assert components[0] == components[1] and len(edge_rows) < len(similar_pairs) / 3


def test_long_chain_split_across_tasks_forms_one_component(spark, many_partitions):
    nodes = spark.range(60).select(
        xxhash64("id").alias("node"), nullif("id", lit(0)).alias("least_id")
    )
    edges = spark.range(49).select(
        xxhash64("id").alias("node"), xxhash64(col("id") + 1).alias("other")
    )
    expected = [(i or None, 1 if i < 50 else i) for i in range(60)]
    assert_same_rows(
        label_components(nodes, edges, links_per_task=20).select(
            "least_id", "component_id"
        ),
        expected,
    )


@pytest.mark.parametrize("width", [1, 2, 7])
def test_fingerprints_respect_shingle_width_and_resolve_ties_to_zero(spark, width):
    texts = ["a b", "a b c", "A  b\nC d e f g h", "a " * 70_000 + "b c " * 40_000]
    actual = (
        fingerprint_documents(table(spark, "documents", make_documents(texts)), width)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.fingerprint % 2**64 for row in actual] == [
        brute_force.fingerprint(text, width) for text in texts
    ]


def test_dedup_keeps_one_row_per_group_and_shuffles_text_once(spark, many_partitions):
    rng = random.Random(2)
    text_a, text_b, text_c, text_d = (generate_random_text(rng, 3000) for _ in range(4))
    unique = [
        {"doc_id": 3, "text": text_a},
        {"doc_id": 3, "text": text_b},
        {"text": text_c},
        {"doc_id": 8},
    ]
    unique += [{"doc_id": 9, "text": text_d}]
    duplicates = [
        {"doc_id": 4, "text": f"{text_a} more"},
        {"text": text_a},
        {"doc_id": 9, "text": " "},
        {},
    ]
    docs, expected = (
        with_colliding_columns(table(spark, "documents", rows))
        for rows in (duplicates + unique * 3, unique)
    )
    result = drop_near_duplicates(docs)
    assert len(re.findall(r"\) Exchange\nInput .*\btext#", get_query_plan(result))) == 1
    assert_same_rows(result, expected)


def make_vector_pairs(cosine, count, rng):
    base, orthogonal = rng.normal(size=(2, count, 64))
    base /= np.linalg.norm(base, axis=1, keepdims=True)
    orthogonal -= base * (orthogonal * base).sum(1, keepdims=True)
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
    return [*base, *(cosine * base + math.sqrt(1 - cosine**2) * orthogonal)]


def make_embedding_rows(vectors):
    return [
        {"vec_id": vec_id, "embedding": vector.astype("f").tolist()}
        for vec_id, vector in enumerate(vectors)
    ]


def test_finds_pairs_just_above_threshold_and_none_below(spark):
    rng = np.random.default_rng(0)
    config = CollisionSearchConfig(block_rows=512)
    rows = make_embedding_rows(
        make_vector_pairs(0.9001, 1000, rng) + make_vector_pairs(0.8999, 500, rng)
    )
    assert config.layout(len(rows))[0] > 1
    degrees = [
        row.n_links
        for row in sorted(
            find_near_duplicate_vectors(
                table(spark, "embeddings", rows), config
            ).collect()
        )
    ]
    assert (
        set(degrees[:2000]) <= {0, 1}
        and np.mean(degrees[:2000]) >= 0.99
        and not any(degrees[2000:])
    )


def test_dense_clusters_and_chains_match_brute_force(spark, many_partitions):
    rng = np.random.default_rng(1)
    centroid = rng.normal(size=64)
    cluster = [*(centroid + rng.normal(0, 0.1, (200, 64))), *[centroid] * 200]
    arc = [
        np.eye(64)[0] * math.cos(step / 4) + np.eye(64)[1] * math.sin(step / 4)
        for step in range(12)
    ]
    rows = make_embedding_rows([*rng.normal(size=(200, 64)), *cluster, *arc])
    actual = find_near_duplicate_vectors(
        table(spark, "embeddings", rows), CollisionSearchConfig(block_rows=64)
    )
    assert_same_rows(actual, [row[:3] for row in brute_force.embedding_groups(rows)])


def test_lsh_table_count_grows_sublinearly():
    table_counts = [
        CollisionSearchConfig().layout(count)[0] for count in (10**6, 10**9)
    ]
    assert table_counts[1] < 6 * table_counts[0]


def test_only_candidate_vectors_are_routed_to_one_lsh_table(spark):
    rng = np.random.default_rng(2)
    config = CollisionSearchConfig(block_rows=256)
    rows = make_embedding_rows(
        [*make_vector_pairs(0.99, 100, rng), *rng.normal(size=(1800, 64))]
    )
    assert config.layout(len(rows)).tables > 5
    nodes = table(spark, "embeddings", rows).withColumnRenamed("vec_id", "node")
    candidate_ids = [row.node for row in find_candidates(nodes, config).collect()]
    assert set(range(200)) <= set(candidate_ids) and len(candidate_ids) < 500


def test_edges_are_counted_once_with_multibyte_cell_ids(spark):
    rng = np.random.default_rng(3)
    config = CollisionSearchConfig(threshold=0.99, block_rows=2)
    rows = make_embedding_rows(make_vector_pairs(0.999, 270, rng))
    layout = config.layout(len(rows))
    assert layout.tables > 1 and layout.levels == layout.cell_type.itemsize == 2
    actual = find_near_duplicate_vectors(table(spark, "embeddings", rows), config)
    assert_same_rows(actual, [(vec_id, 1, vec_id % 270) for vec_id in range(540)])


@pytest.mark.parametrize("cells", [1, 25, 50_000])
def test_calibrated_layout_meets_target_recall_at_threshold(cells):
    rng = np.random.default_rng(cells)
    layout = LshLayout.calibrated(cells, 0.9, recall=0.95)
    left_cells, right_cells = np.split(
        layout.place(np.array(make_vector_pairs(0.9, 5000, rng)), rng), 2
    )
    assert (left_cells == right_cells).any(1).mean() >= 0.94
    assert (left_cells[1:] == right_cells[:-1]).mean() <= 4 / cells


@pytest.mark.parametrize("cosine", [0.5, 0.9, 1.0])
def test_two_direction_collision_probability_matches_hyperplane_lsh(cosine):
    assert (
        0
        <= 1 - math.acos(cosine) / math.pi - estimate_collision_probability(cosine, 2)
        < 0.015
    )


@pytest.mark.parametrize("threshold", [0.5, 0.9, 0.9999])
def test_quantized_sketches_preserve_all_collisions(threshold):
    vectors = np.array(make_vector_pairs(threshold, 2000, np.random.default_rng(4)))
    projected = vectors @ np.random.default_rng(5).standard_normal((64, 48))
    sketches = collisions.sketch(3 * vectors, 48, np.random.default_rng(5)).astype(int)
    collided = np.abs(projected[:2000] - projected[2000:]) <= collisions.half_width(
        threshold
    )
    assert (
        np.abs(sketches[:2000] - sketches[2000:])[collided]
        <= collisions.quantized_half_width(threshold)
    ).all()
