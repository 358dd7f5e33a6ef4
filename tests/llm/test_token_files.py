"""Tests for per-word tokenization and token file round trips."""

import itertools
import random
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from cartloom.llm import arrays, tokenizing
from cartloom.llm.token_files import read_tokens, verify_tokens, write_tokens
from cartloom.llm.tokenizing import Encoder
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_random_text,
    table,
    get_tokenizer_path,
)

EDGE_CASE_FRAGMENTS = [
    *" \t\n\r\x0b\x0c\x1c\x85\xa0 ̸́Σİeé1.<'",
    "'s",
    "'ll",
    "<|endoftext|>",
    "ᄀ",
    "ᅡ",
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def both(request):
    path = get_tokenizer_path(request.param)
    encoder = Encoder(Path(path).read_text())
    assert encoder.by_word == request.param.startswith("word")
    return encoder, Tokenizer.from_file(path)


def assert_same_ids(encoder, tokenizer, texts):
    actual = arrays.to_lists(*encoder.encode(pa.array(texts, pa.string()))).to_pylist()
    assert actual == [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@settings(max_examples=150, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.none()
        | st.text()
        | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join)
    )
)
def test_encoder_matches_reference_tokenizer(both, texts):
    assert_same_ids(*both, texts)


def test_full_word_cache_does_not_change_token_ids(both, monkeypatch):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_BYTES", 0)
    for seed in range(2):
        assert_same_ids(
            *both,
            [
                generate_random_text(random.Random(seed), 5000),
                " ".join(map(str, range(5000))),
                *EDGE_CASE_TEXTS,
            ],
        )


@pytest.fixture(scope="module")
def written(spark, tmp_path_factory):
    """Write token files and return (docs in ID order, token IDs, directory). The EOS ID needs more than 16 bits."""
    rng = random.Random(1)
    output_dir = tmp_path_factory.mktemp("tokens") / "a folder"
    docs = make_documents(
        [
            *EDGE_CASE_TEXTS,
            *(generate_random_text(rng, rng.randrange(300)) for _ in range(150)),
        ],
        first=-20,
    )
    shuffled = table(spark, "documents", rng.sample(docs, len(docs)))
    write_tokens(
        shuffled,
        str(output_dir),
        get_tokenizer_path(),
        end_id=70_000,
        block_tokens=2000,
    )
    return (
        docs,
        brute_force.tokenize_documents(docs, get_tokenizer_path(), 70_000),
        output_dir,
    )


def test_token_ids_round_trip_through_compressed_files(spark, written):
    docs, tokens, output_dir = written
    starts = itertools.accumulate(map(len, tokens), initial=0)
    actual = sorted(
        read_tokens(spark, str(output_dir)).select("doc_id", "start", "ids").collect()
    )
    assert actual == list(zip((doc["doc_id"] for doc in docs), starts, tokens))
    sizes = [file.stat().st_size for file in output_dir.glob("*.rans")]
    assert len(sizes) > 1 and sum(sizes) < 1.2 * sum(map(len, tokens))


def test_read_resumes_from_checkpoint(spark, written):
    _, tokens, output_dir = written
    remaining = sorted(
        read_tokens(
            spark, str(output_dir), col("start") + col("n_tokens") > 30_000
        ).collect()
    )
    assert 26_000 < remaining[0].start <= 30_000
    assert (
        sum((row.ids for row in remaining), []) == sum(tokens, [])[remaining[0].start :]
    )


def test_rejects_overwrite_and_detects_corruption(spark, tmp_path):
    docs = table(spark, "documents", make_documents(["some words"]))
    write_tokens(docs, str(tmp_path), get_tokenizer_path(), 1)
    with pytest.raises(FileExistsError):
        write_tokens(docs, str(tmp_path), get_tokenizer_path(), 1)

    [file] = tmp_path.glob("*.rans")
    (tmp_path / "tokens-00000000-lost.rans").write_text(
        "made-up remains of a lost task"
    )
    assert verify_tokens(spark, str(tmp_path)).count() == 1
    file.write_bytes(file.read_bytes()[:-1])
    with pytest.raises(Exception, match="DamagedBlock"):
        verify_tokens(spark, str(tmp_path)).collect()
