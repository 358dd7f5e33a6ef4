"""Tests for license detection on verbatim, edited, truncated and reordered text."""

import random
import re

import pytest

from cartloom.llm import licenses, queries
from cartloom.llm.license_templates import LICENSE_NOTICES, Template
from cartloom.llm.licenses import scan_licenses
from tests.comparing import get_query_plan
from tests.llm.corpora import make_documents, generate_random_text, table

WORDS = [f"w{index}" for index in range(40)]


def find_license_matches(spark, texts, *templates):
    scanned = scan_licenses(
        table(spark, "documents", make_documents(texts)), *templates
    )
    return [row.matches for row in sorted(scanned.collect())]


@pytest.mark.parametrize("broadcast_words", [0, 1000])
def test_merges_nearby_alignment_diagonals_and_verifies_spans(
    spark, many_partitions, monkeypatch, broadcast_words
):
    monkeypatch.setattr(licenses, "BROADCAST_WORDS", broadcast_words)
    cases = [
        (["x", *WORDS, "x"], [(1, 40, 1.0)]),
        (WORDS * 2, [(0, 39, 1.0), (40, 79, 1.0)]),
        ([*WORDS[:20], "x", "y", *WORDS[20:]], [(0, 41, 40 / 42)]),
        ([*WORDS[:13], *WORDS[15:27], "x", *WORDS[28:]], [(0, 37, 37 / 40)]),
        (WORDS[8:], [(0, 31, 0.8)]),
        (WORDS[9:], []),
        ([*WORDS[:20], *["x"] * 30, *WORDS[20:]], []),
        (
            [
                word
                for start in range(0, 40, 8)
                for word in WORDS[start + 4 : start + 8] + WORDS[start : start + 4]
            ],
            [],
        ),
    ]
    actual = find_license_matches(
        spark,
        [" ".join(words) for words, _ in cases],
        [Template("made-up", " ".join(WORDS), 0.8)],
    )
    assert [
        [(match.first_word, match.last_word, match.score) for match in matches]
        for matches in actual
    ] == [expected for _, expected in cases]


def test_finds_all_exact_phrase_matches_including_overlaps(spark):
    [matches] = find_license_matches(
        spark, ["a A a, a a b"], [Template("four", "a a a a"), Template("one", "B")]
    )
    expected = [(0, 3, "four"), (1, 4, "four"), (5, 5, "one")]
    assert [
        (match.first_word, match.last_word, match.label) for match in matches
    ] == expected


def test_detects_every_notice_in_comment_with_inserted_word(spark):
    rng, texts = random.Random(1), []
    for notice in LICENSE_NOTICES:
        words = notice.text.upper().split()
        texts.append(
            " ".join(
                [
                    generate_random_text(rng, 50),
                    "\n *",
                    *words[:11],
                    "ACME\n *",
                    *words[11:],
                    generate_random_text(rng, 9),
                ]
            )
        )
    for notice, matches in zip(
        LICENSE_NOTICES, find_license_matches(spark, texts), strict=True
    ):
        assert any(
            match.label == notice.label
            and match.first_word == 50
            and 0.9 < match.score < 1
            for match in matches
        )


def test_license_scan_uses_one_parquet_scan_and_no_python_udfs(spark, medium_corpus):
    plan = get_query_plan(queries.license_scan(spark, medium_corpus))
    assert len(re.findall(r"\) Scan parquet", plan)) == 1 and not re.search(
        "Python|Pandas|Arrow|RDD", plan
    )


def test_rejects_template_without_words(spark):
    with pytest.raises(ValueError, match="word"):
        find_license_matches(spark, [], [Template("empty", "--")])
