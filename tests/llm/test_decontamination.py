"""Tests for benchmark n-gram matching across shards and blocks, and for removing contamination."""

import random

from cartloom.llm.decontamination import (
    SHARD_TABLE_OPTIONS,
    DecontaminationConfig,
    remove_contaminated_spans,
    drop_contaminated,
    index_shards,
    search_shards,
)
from tests.comparing import assert_same_rows, get_query_plan
from tests.llm import brute_force
from tests.llm.corpora import make_documents, table, with_colliding_columns

# Synthetic benchmark data.
BENCHMARK_ITEMS = [
    {"item_id": 1, "text": "One two three four five"},
    {"item_id": 2, "text": "é-clair"},
]
TRIGRAM_DECONTAMINATION = DecontaminationConfig(window_words=3)


def test_stored_shards_are_reusable_across_benchmarks_and_block_sizes(spark, tmp_path):
    rng = random.Random(1)

    def generate_text(max_words):
        return " ".join(rng.choices("abcd", k=rng.randint(0, max_words)))

    docs = make_documents([*(generate_text(80) for _ in range(120)), "a " * 3000])
    shards = index_shards(table(spark, "documents", docs), shard_bytes=500)
    assert "Exchange" not in get_query_plan(shards)
    shards.write.options(**SHARD_TABLE_OPTIONS).parquet(str(tmp_path / "shards"))
    stored_shards = spark.read.parquet(str(tmp_path / "shards"))
    assert stored_shards.count() > 15

    for block_bytes in (200, 1 << 20):
        items = [
            {"item_id": item_id, "text": f"a a {generate_text(8)}"}
            for item_id in range(12)
        ]
        actual = search_shards(
            stored_shards,
            table(spark, "benchmark", items),
            DecontaminationConfig(5, block_bytes=block_bytes),
        )
        expected = brute_force.find_contamination(docs, items, 5)
        for row, (positions, item_ids) in zip(
            sorted(actual.collect()), expected, strict=True
        ):
            assert [pos for span in row.spans for pos in range(*span)] == sorted(
                positions
            ) and row.n_hit == len(positions)
            assert all(
                span.stop < next_span.start
                for span, next_span in zip(row.spans, row.spans[1:])
            )
            assert row.item_ids == sorted(item_ids)


def test_drop_contaminated_requires_full_ngram_within_one_document(spark):
    clean = [
        *make_documents(
            ["zero one two", "three four", "É clair", "one two threefold", None, ""]
        ),
        {"text": "four five"},
    ]
    contaminated = [{"doc_id": 0, "text": "TWO,three\nfour"}, {"text": "an é clair"}]
    docs, expected = (
        with_colliding_columns(table(spark, "documents", rows * 2))
        for rows in (clean + contaminated, clean)
    )
    assert_same_rows(
        drop_contaminated(
            docs.coalesce(1),
            table(spark, "benchmark", BENCHMARK_ITEMS),
            TRIGRAM_DECONTAMINATION,
        ),
        expected,
    )


def test_removes_contaminated_spans_and_preserves_remaining_text(spark):
    texts = [
        "Où: ONE two, three four! Puis é clair.",
        "three four five é clair",
        "one two",
        None,
    ]
    docs = with_colliding_columns(table(spark, "documents", make_documents(texts)))
    cleaned = remove_contaminated_spans(
        docs, table(spark, "benchmark", BENCHMARK_ITEMS), TRIGRAM_DECONTAMINATION
    )
    assert cleaned.columns == docs.columns
    assert_same_rows(
        cleaned.select("doc_id", "text"),
        enumerate(["Où: ! Puis .", "", "one two", None]),
    )
