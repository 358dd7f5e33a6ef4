"""Tests for the corpus pipeline: each stage against a brute-force reference on its input, and failure recovery."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from cartloom.llm.__main__ import REPORTS, main
from cartloom.llm.token_files import verify_tokens
from cartloom.sources.store import read_table
from tests.comparing import assert_same_rows
from tests.llm import brute_force
from tests.llm.conftest import CORPUS_FIXTURES
from tests.llm.corpora import read_rows, get_tokenizer_path
from tests.llm.test_reports import EXPECTED_SCHEMAS


def count_rows(docs):
    return Counter(tuple(doc.items()) for doc in docs)


@pytest.mark.parametrize("name", CORPUS_FIXTURES)
def test_each_stage_correctly_processes_previous_stage_output(
    request, spark, tmp_path, name
):
    corpus = request.getfixturevalue(name)
    result = corpus_pipeline.run(spark, corpus, str(tmp_path))
    raw = read_rows(corpus, "documents")
    non_toxic, deduplicated, decontaminated, mixed = (
        pq.read_table(
            next(tmp_path.glob(f"{stage}/*/rows")), partitioning=None
        ).to_pylist()
        for stage, _ in corpus_pipeline.STAGES[:-1]
    )

    assert count_rows(deduplicated) <= count_rows(non_toxic) <= count_rows(raw)
    non_toxic_ids = {doc["doc_id"] for doc in non_toxic}
    labels = read_rows(corpus, "labels")
    assert sum(
        (label["doc_id"] in non_toxic_ids) == label["toxic"] for label in labels
    ) <= 0.03 * len(labels)

    grouped = zip(non_toxic, brute_force.simhash_groups(non_toxic))
    representatives = {
        (group_id, doc["text"])
        for doc, (doc_id, _, group_id) in grouped
        if doc_id == group_id
    }
    assert Counter((doc["doc_id"], doc["text"]) for doc in deduplicated) == Counter(
        representatives
    )

    hits = brute_force.find_contamination(deduplicated, read_rows(corpus, "benchmark"))
    assert count_rows(decontaminated) == count_rows(
        doc for doc, (hit, _) in zip(deduplicated, hits) if not hit
    )
    assert not raw or len(decontaminated) < len(deduplicated) < len(non_toxic) < len(
        raw
    )

    assert count_rows(mixed) <= count_rows(decontaminated * 3)
    for source, (_, target) in brute_force.source_targets(decontaminated).items():
        input_sizes, sampled_sizes = (
            [
                len(brute_force.tokenize_whitespace(doc["text"]))
                for doc in docs
                if doc["source"] == source
            ]
            for docs in (decontaminated, mixed)
        )
        assert abs(sum(sampled_sizes) - target) <= max(input_sizes) / 2 + 1e-6

    tokens = brute_force.tokenize_documents(mixed, get_tokenizer_path())
    expected = [
        (doc["doc_id"], len(ids), brute_force.ids_crc32(ids))
        for doc, ids in zip(mixed, tokens)
    ]
    assert_same_rows(result.drop("start"), expected)
    assert_same_rows(
        verify_tokens(spark, str(next(tmp_path.glob("token_ids/*/tokens")))), result
    )


def test_failed_run_resumes_after_last_completed_stage(
    spark, medium_corpus, tmp_path, monkeypatch
):
    def keep_even_ids(spark, docs, _):
        return docs.filter("doc_id % 2 = 0")

    def fail(spark, docs, _):
        return docs.filter("assert_true(doc_id < 0) IS NULL")

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", keep_even_ids), ("second", fail)]
    )
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        corpus_pipeline.run(spark, medium_corpus, str(tmp_path))
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", fail), ("second", keep_even_ids)]
    )
    assert corpus_pipeline.run(spark, medium_corpus, str(tmp_path)).count() == 500


def test_cli_runs_report_and_keeps_output_files(spark, medium_corpus, tmp_path):
    main(["warc_archive", "--data", medium_corpus, "--output", str(tmp_path)])
    assert set(REPORTS.values()) == set(EXPECTED_SCHEMAS) and list(
        tmp_path.glob("archive/records/*.warc.gz")
    )
    assert read_table(spark, f"{tmp_path}/results/warc_archive").count() == len(
        read_rows(medium_corpus, "pages")
    )
