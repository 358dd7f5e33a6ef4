"""Check each report against SQL or brute force on typical data, edge cases with colliding columns, and empty tables."""

import itertools
import re
from collections import Counter, defaultdict
from concurrent.futures import ThreadPoolExecutor

import pytest

from cartloom.definitions import sql_definition
from cartloom.llm import queries
from tests.comparing import assert_same_rows, get_query_plan
from tests.conftest import MANY_PARTITIONS_CONF
from tests.llm import brute_force
from tests.llm.conftest import CORPUS_FIXTURES
from tests.llm.corpora import read_rows, run_sql, get_tokenizer_path

EXPECTED_SCHEMAS = {
    queries.toxicity: "doc_id:bigint,toxic:boolean,toxic_score:double,junk_score:double",
    queries.simhash_groups: "doc_id:bigint,fingerprint:string,component_id:bigint",
    queries.source_mixture: (
        "doc_id:bigint,size:bigint,source_size:bigint,target:double,taken:bigint,source:string,copies:bigint"
    ),
    queries.line_dedup: "doc_id:bigint,n_lines:bigint,n_dropped:bigint,kept_sha256:string",
    queries.embedding_groups: "vec_id:bigint,n_links:bigint,component_id:bigint,kept:boolean",
    queries.token_ids: "doc_id:bigint,start:bigint,n_tokens:bigint,ids_crc32:bigint",
    queries.benchmark_contamination: (
        "doc_id:bigint,n_words:bigint,n_hit:bigint,n_items:bigint,items_sha256:string,contaminated:boolean"
    ),
    queries.warc_archive: (
        "page_id:bigint,payload_bytes:bigint,payload_digest:string,record_type:string,refers_to:bigint"
    ),
    queries.license_scan: (
        "doc_id:bigint,n_words:bigint,n_base:bigint,first_word:bigint,last_word:bigint,"
        "base_labels:string,labels:string,score:double"
    ),
}


@pytest.fixture(scope="module", params=CORPUS_FIXTURES)
def corpus(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def report(spark, corpus):
    """Yield a function that returns a report's rows for the corpus. The jobs are small enough to run concurrently."""
    session = spark.newSession()
    for name, value in MANY_PARTITIONS_CONF.items():
        session.conf.set(name, value)

    def validate_and_collect(query):
        result = query(session, corpus)
        assert result.schema.simpleString() == f"struct<{EXPECTED_SCHEMAS[query]}>"
        assert not re.search("CartesianProduct|NestedLoopJoin", get_query_plan(result))
        return result.collect()

    with ThreadPoolExecutor(5) as pool:
        futures = {
            query: pool.submit(validate_and_collect, query)
            for query in EXPECTED_SCHEMAS
        }
        yield lambda query: futures[query].result()


@pytest.mark.parametrize(
    "query",
    list(filter(sql_definition, EXPECTED_SCHEMAS)),
    ids=lambda query: query.__name__,
)
def test_report_matches_sql_definition(corpus, report, query):
    expected = run_sql(corpus, sql_definition(query))
    assert expected.column_names == re.findall(r"(\w+):", EXPECTED_SCHEMAS[query])
    assert_same_rows(report(query), [row.values() for row in expected.to_pylist()])


def test_toxicity_report_scores_every_document(corpus, report):
    rows = report(queries.toxicity)
    assert Counter(row.doc_id for row in rows) == Counter(
        doc["doc_id"] for doc in read_rows(corpus, "documents")
    )
    assert all(
        0 <= row.junk_score <= 1 and row.toxic == (0.5 <= row.toxic_score <= 1)
        for row in rows
    )


def test_simhash_groups_match_brute_force(corpus, report):
    assert_same_rows(
        report(queries.simhash_groups),
        brute_force.simhash_groups(read_rows(corpus, "documents")),
    )


def test_embedding_groups_match_brute_force(corpus, report):
    assert_same_rows(
        report(queries.embedding_groups),
        brute_force.embedding_groups(read_rows(corpus, "embeddings")),
    )


def test_sampled_source_sizes_are_within_half_a_document_of_target(corpus, report):
    docs = read_rows(corpus, "documents")
    rows = report(queries.source_mixture)
    targets = brute_force.source_targets(docs)
    expected = [
        (
            doc["doc_id"],
            len(brute_force.tokenize_whitespace(doc["text"])),
            *targets[doc["source"]],
        )
        for doc in docs
    ]
    assert_same_rows([row[:4] for row in rows], expected)
    by_source = defaultdict(list)
    for row in rows:
        assert row.taken == row.size * row.copies and 0 <= row.copies <= 3
        by_source[row.source].append(row)
    for group in by_source.values():
        assert (
            abs(sum(row.taken for row in group) - group[0].target)
            <= max(row.size for row in group) / 2 + 1e-6
        )


def test_token_files_match_tokenizer_in_doc_id_order(corpus, report):
    docs = read_rows(corpus, "documents")
    rows = sorted(report(queries.token_ids), key=lambda row: row.start)
    tokens = brute_force.tokenize_documents(docs, get_tokenizer_path())
    expected = [
        (doc["doc_id"], len(ids), brute_force.ids_crc32(ids))
        for doc, ids in zip(docs, tokens)
    ]
    assert_same_rows(
        [(row.doc_id, row.n_tokens, row.ids_crc32) for row in rows], expected
    )
    assert [row.start + row.n_tokens for row in rows] == list(
        itertools.accumulate(row.n_tokens for row in rows)
    )
    assert rows == sorted(rows, key=lambda row: (row.doc_id is None, row.doc_id))


def test_base_license_phrases_match_brute_force(corpus, report):
    rows = report(queries.license_scan)
    assert_same_rows(
        [row[:6] for row in rows],
        brute_force.base_license_phrases(read_rows(corpus, "documents")),
    )
    for row in rows:
        assert set(row.base_labels.split(",")) <= {"", *row.labels.split(",")}
        assert 0 <= row.score <= 1 and bool(row.score) == bool(row.labels)
