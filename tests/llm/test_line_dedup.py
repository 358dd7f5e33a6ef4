"""Tests for line deduplication, comparing incremental index updates with a full recount."""

import random
from collections import defaultdict

import pytest

from cartloom.llm.line_dedup import LineIndex, LineDedupConfig, drop_common_lines
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    COLLIDING_COLUMNS,
    make_documents,
    table,
    with_colliding_columns,
)


def reference_line_dedup(docs, min_documents):
    doc_ids_by_line = defaultdict(set)
    for doc in docs:
        for line in doc["text"].split("\n"):
            doc_ids_by_line[line].add(doc["doc_id"])

    def should_keep(line, doc_id):
        return len(doc_ids_by_line[line]) < min_documents or doc_id == max(
            doc_ids_by_line[line]
        )

    return [
        (
            doc["doc_id"],
            "\n".join(
                line
                for line in doc["text"].split("\n")
                if should_keep(line, doc["doc_id"])
            ),
        )
        for doc in docs
    ]


def test_line_length_and_document_count_boundaries(spark):
    common = "É" * 39 + "a"
    short = "é" * 39
    rare = "r" * 40
    texts = [f"{common}\n{short}\n{rare}\n{rare}"] * 3
    texts += [f"\t{common.upper()} \r", f"{short}\n{rare}\n{common.lower()}"]
    texts += [f"{common}\n{short}\n{common}\n", None]
    docs = with_colliding_columns(
        table(
            spark, "documents", [*make_documents(texts), {"text": f"{rare}\n{common}"}]
        )
    )
    cleaned = drop_common_lines(docs)
    expected = [(doc_id, f"{short}\n{rare}\n{rare}", 4, 1) for doc_id in range(3)]
    expected += [
        (3, "", 1, 1),
        (4, texts[4], 3, 0),
        (5, texts[5], 4, 0),
        (6, "", 1, 0),
        (None, rare, 2, 1),
    ]
    rows = cleaned.collect()
    assert_same_rows(
        [(row.doc_id, row.text, row.n_lines, row.n_dropped) for row in rows], expected
    )
    assert cleaned.columns == [*docs.columns, "n_lines", "n_dropped"]
    assert all(row[name] == name for row in rows for name in COLLIDING_COLUMNS)


@pytest.mark.parametrize(
    "broadcast_bytes", [100, 1 << 20], ids=["some filters sent", "all filters sent"]
)
def test_incremental_updates_match_full_recount(spark, tmp_path, broadcast_bytes):
    rng = random.Random(broadcast_bytes)
    docs = make_documents(
        "\n".join(f"line {rng.randrange(90)}" for _ in range(8)) for _ in range(60)
    )
    config = LineDedupConfig(
        min_chars=1, min_documents=3, bucket_bits=2, broadcast_bytes=broadcast_bytes
    )

    def to_df(rows):
        return table(spark, "documents", rows)

    def assert_matches_reference(index, rows):
        assert_same_rows(
            index.clean(to_df(rows)).select("doc_id", "text"),
            reference_line_dedup(rows, 3),
        )

    initial_index = LineIndex.new(spark, config).insert(to_df(docs[:12]))
    full_index = initial_index.insert(to_df(docs[5:])).save(str(tmp_path / "index"))
    assert full_index.shards > initial_index.shards and full_index.rule == config
    assert_matches_reference(full_index, docs)

    reduced_index = LineIndex.load(spark, str(tmp_path / "index")).delete(
        to_df([*docs[25:], {"doc_id": 777}, {}])
    )
    assert_matches_reference(reduced_index, docs[:25])
    assert_matches_reference(
        reduced_index.insert(to_df(docs[50:])), docs[:25] + docs[50:]
    )
    assert_matches_reference(initial_index, docs[:12])

    empty_index = reduced_index.delete(to_df(docs))
    assert empty_index.counts.isEmpty() and not any(
        any(row["filter"]) for row in empty_index.filters.collect()
    )
