"""Tests for the toxicity classifier chain. All toxic terms are synthetic."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import col

from cartloom.llm.documents import read_table
from cartloom.llm.toxicity import (
    ClassifierChain,
    TrainingConfig,
    drop_toxic,
    toxicity_scores,
    train_chain,
)
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_random_text,
    table,
    with_colliding_columns,
)

INSULTS = ["grumbleworm", "snarkface", "plonkhead"]
THREATS = ["zapyou", "flingyou"]


@pytest.fixture(scope="module")
def chain(spark):
    """Train a chain where a text is severe if it has both an insult and a threat. Some labels are null."""
    rng, texts, label_rows = random.Random(1), [], []
    for doc_id in range(500):
        insult = rng.random() < 0.35
        threat = rng.random() < 0.35
        toxic_terms = [rng.choice(INSULTS)] * insult + [rng.choice(THREATS)] * threat
        texts.append(
            " ".join(
                [
                    generate_random_text(rng, 25),
                    *toxic_terms,
                    generate_random_text(rng, 5),
                ]
            )
        )
        label_rows.append(
            (
                doc_id,
                int(insult),
                None if doc_id % 7 == 0 else int(threat),
                int(insult and threat),
            )
        )
    labels = spark.createDataFrame(
        label_rows, "doc_id long, insult int, threat int, severe int"
    )
    return train_chain(
        table(spark, "documents", make_documents(texts)),
        labels,
        ["insult", "threat", "severe"],
    )


def compute_toxicity_scores(spark, chain, texts):
    docs = table(spark, "documents", make_documents(texts))
    return [
        row[1]
        for row in sorted(
            docs.select("doc_id", toxicity_scores(spark, col("text"), chain)).collect()
        )
    ]


def test_detects_each_category_regardless_of_case_or_position(spark, chain):
    filler = generate_random_text(random.Random(2), 150_000)
    texts = [
        "ba ke",
        "ba «SNARKFACE»!",
        "ke zapyou.",
        f"plonkhead {filler} flingyou",
        filler,
    ]
    predictions = [
        [score >= 0.5 for score in scores]
        for scores in compute_toxicity_scores(spark, chain, texts)
    ]
    assert predictions == [[0, 0, 0], [1, 0, 0], [0, 1, 0], [1, 1, 1], [0, 0, 0]]


def test_downstream_models_use_upstream_probabilities_as_features(chain):
    assert [len(model.dense_weights) for model in chain.models] == [3, 4, 5]
    assert min(chain.models[2].dense_weights[-2:]) > 2


def test_overfit_upstream_model_does_not_leak_labels_downstream(spark):
    """Both categories share the same random labels, so in-sample predictions for the first would leak the second."""
    rng = random.Random(3)
    texts = [generate_random_text(rng, 60) for _ in range(300)]
    targets = [rng.randrange(2) for _ in range(300)]
    labels = spark.createDataFrame(
        zip(range(300), targets, targets), "doc_id long, a int, b int"
    )
    overfit_chain = train_chain(
        table(spark, "documents", make_documents(texts)),
        labels,
        ["a", "b"],
        TrainingConfig(penalty=0.05),
    )
    assert (
        np.mean(
            [
                (scores.a > 0.5) == target
                for scores, target in zip(
                    compute_toxicity_scores(spark, overfit_chain, texts), targets
                )
            ]
        )
        > 0.95
    )
    assert overfit_chain.models[1].dense_weights[-1] < 0.7


def test_drop_toxic_removes_only_toxic_rows_and_preserves_columns(spark, chain):
    non_toxic = [
        *make_documents(EDGE_CASE_TEXTS),
        *make_documents(EDGE_CASE_TEXTS),
        {},
        {"text": "ba"},
    ]
    docs, expected = (
        with_colliding_columns(table(spark, "documents", rows))
        for rows in (
            [*non_toxic, {"text": "snarkface"}, {"doc_id": 1, "text": "zapyou"}],
            non_toxic,
        )
    )
    actual = drop_toxic(docs, chain, {"insult": 0.5, "threat": 0.5})
    assert actual.columns == docs.columns
    assert_same_rows(actual, expected)


def test_chain_save_load_round_trip(spark, chain, tmp_path):
    chain.save(spark, str(tmp_path / "chain"))
    assert ClassifierChain.load(spark, str(tmp_path / "chain")) == chain


def test_chain_trained_on_capped_sample_is_accurate_on_holdout(spark, large_shop):
    docs = read_table(spark, large_shop, "documents")
    labels = read_table(spark, large_shop, "labels")
    model = train_chain(
        docs,
        labels.filter("doc_id % 3 <> 0"),
        ["toxic"],
        TrainingConfig(max_examples=2000),
    )
    holdout = docs.join(labels.filter("doc_id % 3 = 0"), "doc_id")
    y_true, y_score = np.array(
        holdout.select(
            "toxic", toxicity_scores(spark, col("text"), model)["toxic"]
        ).collect()
    ).T
    # These tables have about 2% label noise, which limits the accuracy of any model.
    assert (
        y_true[y_score >= 0.5].mean() >= 0.95
        and ((y_score >= 0.5) == y_true).mean() >= 0.97
    )
