"""Tests for source mixing: targets, balanced sampling, determinism and output rows."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import length

from cartloom.llm.documents import repeated
from cartloom.llm.mixing import (
    MixtureConfig,
    fixed_weights,
    mix,
    plan_mixture,
    compute_source_targets,
)
from tests.comparing import assert_same_rows
from tests.llm.corpora import table, with_colliding_columns


def test_excess_from_capped_sources_is_redistributed_within_caps(spark):
    rows = [
        ("a", 10, 1.0),
        ("b", 100, 1.0),
        ("c", 445, 1.0),
        ("d", 445, 1.0),
        ("e", 0, 0.0),
    ]
    sources = spark.createDataFrame(
        rows, "source string, source_size long, weight double"
    )
    expected = [("a", 30.0), ("b", 300.0), ("c", 335.0), ("d", 335.0), ("e", 0.0)]
    assert_same_rows(
        compute_source_targets(sources, 1.0, 3).select("source", "target"), expected
    )
    assert (
        compute_source_targets(sources, 9.0, 2)
        .filter("target <> 2 * source_size")
        .isEmpty()
    )


def test_multi_block_source_meets_size_and_count_targets_regardless_of_partitioning(
    spark,
):
    rng = random.Random(1)
    rows = [
        {
            "doc_id": doc_id,
            "source": rng.choice(["hot", "hot", "hot", None]),
            "text": "w " * size,
        }
        for doc_id, size in enumerate(
            int(rng.lognormvariate(3.5, 1)) for _ in range(3000)
        )
    ]
    config = MixtureConfig(fixed_weights({"hot": 1, None: 2}), block_rows=50)
    plan = plan_mixture(table(spark, "documents", rows), config).collect()
    for source in ("hot", None):
        source_rows = [row for row in plan if row.source == source]
        rate = source_rows[0].target / source_rows[0].source_size
        assert {row.copies for row in source_rows} == {int(rate), int(rate) + 1}
        # Independent sampling would miss the targets by about 1,000 words and 20 documents.
        assert sum(row.copies * row.size for row in source_rows) == pytest.approx(
            source_rows[0].target, abs=250
        )
        assert sum(row.copies for row in source_rows) == pytest.approx(
            rate * len(source_rows), abs=2
        )
    assert_same_rows(
        plan_mixture(table(spark, "documents", rows[::-1]).repartition(5), config), plan
    )


def test_mix_preserves_columns_and_emits_planned_copies(spark):
    small_docs = [
        {"doc_id": 1, "text": "ab"},
        {"doc_id": 1, "text": "ab"},
        {"doc_id": 1, "text": "cd"},
        {"text": "ef"},
        {},
    ]
    rows = [row | {"source": "small"} for row in small_docs]
    rows += [
        {"doc_id": doc_id, "text": "x", "source": "large"} for doc_id in range(10, 50)
    ]
    docs = with_colliding_columns(
        table(
            spark,
            "documents",
            [*rows, {"doc_id": 2, "text": "zz", "source": "unwanted"}],
        )
    )
    mixed = mix(
        docs,
        MixtureConfig(
            fixed_weights({"small": 1, "large": 1}), max_epochs=2, size=length
        ),
    )
    assert mixed.columns == docs.columns
    counts = Counter((row.source, row.text) for row in mixed.collect())
    assert counts == {
        ("small", "ab"): 4,
        ("small", "cd"): 2,
        ("small", "ef"): 2,
        ("small", None): 2,
        ("large", "x"): 34,
    }


def test_repeat_counts_are_exact_across_chunk_boundaries(spark):
    counts = [None, 0, 1, 4096, 4097, 10_000]
    df = spark.createDataFrame(enumerate(counts), "first long, copies long")
    expected = [(row_id, count) for row_id, count in enumerate(counts) if count]
    assert_same_rows(repeated(df, "copies").groupBy("first").count(), expected)
