"""Score toxicity with a classifier chain (Read et al., 2009): one linear model per category, in a fixed order.

Each model takes the text's terms and the probabilities of all earlier categories as features. Training uses
out-of-fold probabilities, so later models learn to weight the kind of predictions they will receive at
inference time, rather than true labels or overfitted in-sample predictions.

A text's terms are its lowercased words and their prefixes (approximate stems), hashed to 32 bits.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    col,
    explode,
    lit,
    make_valid_utf8,
    pmod,
    sequence,
    size,
    xxhash64,
)
from xxhash import xxh32_intdigest

from cartloom.llm import arrays, logistic
from cartloom.llm.documents import unique_column_name
from cartloom.llm.logistic import LinearModel
from cartloom.llm.tasks import Batches, rebatch_by_bytes, map_batches, ship_library
from cartloom.llm.word_arrays import split_words
from cartloom.llm.words import ALNUM_TRANSLATION_TABLE
from cartloom.session import materialize

_STEM_BYTES = (4, 6)
_NUM_STYLE_FEATURES = 2
_MODEL_SCHEMA = (
    "terms array<long>, term_weights array<double>, dense_weights array<double>"
)
_FITTED_MODEL_SCHEMA = pa.schema(
    {"held_out": pa.int64(), "terms": pa.list_(pa.int64())}
    | dict.fromkeys(["term_weights", "dense_weights"], pa.list_(pa.float64()))
)


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings. The sample is capped at ``max_examples`` labelled documents and ``max_terms`` total terms.

    These limits bound memory use per fit. Sampling is hash-based, so it is deterministic. A document with more
    than a tenth of ``max_terms`` is excluded from training but is still scored normally.
    """

    max_examples: int = 20_000
    max_terms: int = 6_000_000
    folds: int = 3
    penalty: float = 1.0


@dataclass(frozen=True)
class ClassifierChain:
    """One model per category, in prediction order. Each has at most ``logistic.MAX_TERMS`` terms."""

    categories: tuple[str, ...] = ()
    models: tuple[LinearModel, ...] = ()

    def then(self, category: str, model: LinearModel) -> ClassifierChain:
        """Return a new chain with ``model`` appended for ``category``."""
        return ClassifierChain((*self.categories, category), (*self.models, model))

    def predict(self, terms: pa.ListArray, style: np.ndarray) -> np.ndarray:
        """Return a probability matrix with one column per category."""
        features = style
        for model in self.models:
            features = np.column_stack([features, model.predict(terms, features)])
        return features[:, style.shape[1] :]

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the chain to the new directory ``path``."""
        stages = enumerate(zip(self.categories, self.models))
        rows = [
            (position, category, *dataclasses.astuple(model))
            for position, (category, model) in stages
        ]
        spark.createDataFrame(
            rows, f"place int, category string, {_MODEL_SCHEMA}"
        ).coalesce(1).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ClassifierChain:
        """Load a chain written by ``save``."""
        rows = sorted(spark.read.parquet(path).collect())
        return cls(
            tuple(row.category for row in rows),
            tuple(LinearModel(*row[2:]) for row in rows),
        )


def train_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    config: TrainingConfig = TrainingConfig(),
) -> ClassifierChain:
    """Fit a chain on the labelled ``docs``. ``labels`` has ``doc_id`` and a 0/1 column for each of ``categories``.

    A null label excludes the document from that category only, and conflicting labels resolve to 1. Rows with a
    null id are ignored. Duplicates and most near-duplicates are merged into one example in a single fold.
    A category with no positive examples gets a probability near 0 for every text.
    """
    examples = _sample_training_examples(docs, labels, categories, config)
    # Fit k holds out fold k. The last fit uses all folds and produces the returned chain.
    replicated = examples.withColumn(
        "held_out", explode(sequence(lit(0), lit(config.folds)))
    )
    partitioned = replicated.repartitionById(config.folds + 1, "held_out")
    chains = [ClassifierChain()] * (config.folds + 1)
    for position, category in enumerate(categories):
        fitted = map_batches(
            partitioned,
            _fit_next_classifier,
            _FITTED_MODEL_SCHEMA,
            chains=chains,
            penalty=config.penalty,
        )
        models = {row.held_out: LinearModel(*row[1:]) for row in fitted.collect()}
        always_negative = LinearModel(
            [], [], [-20.0] + [0.0] * (_NUM_STYLE_FEATURES + position)
        )
        chains = [
            chain.then(category, models.get(held_out, always_negative))
            for held_out, chain in enumerate(chains)
        ]
    return chains[-1]


def toxicity_scores(
    spark: SparkSession, text: Column, chain: ClassifierChain
) -> Column:
    """Return a struct of per-category probabilities for the full ``text``. Null is treated as empty."""
    ship_library(spark)

    def score(texts: pa.Array) -> pa.Array:
        batches = rebatch_by_bytes([pa.record_batch({"text": texts})], "text")
        scores = [chain.predict(*_extract_features(batch["text"])) for batch in batches]
        columns = np.concatenate(scores or [np.empty((0, len(chain.categories)))]).T
        return pa.StructArray.from_arrays(list(columns), chain.categories)

    fields = ", ".join(f"`{category}`: double" for category in chain.categories)
    # Mark the UDF nondeterministic so Spark does not evaluate it once for a filter and again for a projection.
    return arrow_udf(score, f"struct<{fields}>").asNondeterministic()(
        make_valid_utf8(text)
    )


def drop_toxic(
    docs: DataFrame, chain: ClassifierChain, thresholds: dict[str, float]
) -> DataFrame:
    """Keep the rows of ``docs`` that score below every threshold in ``thresholds``, preserving all columns.

    Rows are scored independently, so duplicates and null ids need no special handling. A text with no words
    scores about as low as the least toxic texts, and a score equal to its threshold is rejected. Texts are
    never truncated, and empty input returns no rows.
    """
    scores_col = unique_column_name(docs, "scores")
    scored = docs.withColumn(
        scores_col, toxicity_scores(docs.sparkSession, col("text"), chain)
    )
    for category, threshold in thresholds.items():
        scored = scored.filter(col(scores_col)[category] < threshold)
    return scored.drop(scores_col)


def _sample_training_examples(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    config: TrainingConfig,
) -> DataFrame:
    """Return ``lot``, ``fold``, ``terms``, ``style`` and ``labels`` for a sample within the example and term limits."""
    binary_labels = array(
        *[F.max((col(name).cast("double") > 0).cast("double")) for name in categories]
    )
    sampled_labels = (
        labels.groupBy("doc_id")
        .agg(binary_labels.alias("labels"))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(config.max_examples)
    )
    texts = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    featurized = map_batches(
        texts.select("labels", make_valid_utf8("text").alias("text")),
        _featurize_batches,
        "labels array<double>, terms array<int>, style array<double>",
    )
    # Terms are sorted hashes, so the first few form a bottom-k sketch that most near-duplicates share.
    dedup_cols = {
        "lot": xxhash64(F.slice("terms", 1, 8)),
        "variant": xxhash64("terms", "style"),
        "size": size("terms"),
    }
    featurized = materialize(featurized.withColumns(dedup_cols))

    merged_labels = array(
        *[F.max(col("labels")[position]) for position in range(len(categories))]
    )
    selected = (
        featurized.groupBy("lot")
        .agg(
            F.min("variant").alias("variant"),
            F.max("size").alias("size"),
            merged_labels.alias("labels"),
        )
        .filter(col("size") <= config.max_terms // 10)
        .orderBy("lot")
        .limit(config.max_examples)
        .withColumn("so_far", F.sum("size").over(Window.orderBy("lot")))
        .filter(col("so_far") <= config.max_terms)
        .select("lot", "variant", "labels", pmod("lot", config.folds).alias("fold"))
    )
    examples = (
        featurized.drop("labels")
        .join(broadcast(selected), ["lot", "variant"])
        .dropDuplicates(["lot"])
    )
    return materialize(examples.select("lot", "fold", "terms", "style", "labels"))


def _fit_next_classifier(
    batches: Batches, chains: list[ClassifierChain], penalty: float
) -> Batches:
    """Fit the next model of the chain that holds out this task's fold. Return no rows if no example is positive."""
    if not (examples := list(batches)):
        return []
    examples = pa.Table.from_batches(examples).sort_by("lot")
    held_out = examples["held_out"][0].as_py()
    position = len(chains[0].models)
    terms = examples["terms"].combine_chunks()
    fold_ids = examples["fold"].to_numpy()
    style = pc.list_flatten(examples["style"]).to_numpy().reshape(len(fold_ids), -1)
    out_of_fold_probs = np.empty((len(fold_ids), position))
    for fold, chain in enumerate(chains[:-1]):
        out_of_fold_probs[fold_ids == fold] = chain.predict(
            terms.filter(fold_ids == fold), style[fold_ids == fold]
        )
    labels = np.where(
        fold_ids == held_out,
        np.nan,
        pc.list_element(examples["labels"], position).to_numpy(),
    )
    models = (
        [
            logistic.fit(
                terms, np.column_stack([style, out_of_fold_probs]), labels, penalty
            )
        ]
        if (labels > 0).any()
        else []
    )
    return pa.Table.from_pylist(
        [{"held_out": held_out} | vars(model) for model in models], _FITTED_MODEL_SCHEMA
    ).to_batches()


def _featurize_batches(batches: Batches) -> Batches:
    for batch in rebatch_by_bytes(batches, "text"):
        terms, style = _extract_features(batch["text"])
        style_vectors = arrays.to_lists(
            style.ravel(), np.full(len(style), style.shape[1])
        )
        yield pa.record_batch(
            {"labels": batch["labels"], "terms": terms, "style": style_vectors}
        )


def _extract_features(texts: pa.Array) -> tuple[pa.ListArray, np.ndarray]:
    """Return each text's sorted distinct terms and style features (repeated-word and non-word-byte ratios)."""
    cleaned = pc.replace_substring_regex(
        pc.utf8_lower(texts.fill_null("")), r"[^\x00-\x7F\pL\pM\pN]", " "
    )
    words = split_words(cleaned, ALNUM_TRANSLATION_TABLE)
    hash_arrays = [_hashes(words.vocabulary, seed=0)]
    for length in _STEM_BYTES:
        stems = pc.binary_slice(words.vocabulary, 0, length).dictionary_encode()
        hash_arrays.append(
            _hashes(stems.dictionary, seed=length)[stems.indices.to_numpy()]
        )

    word_rows = arrays.parent_indices(words.counts)
    pair_rows, pair_codes = arrays.distinct_pairs(word_rows, words.codes)
    term_rows, terms = arrays.distinct_pairs(
        np.tile(pair_rows, len(hash_arrays)),
        np.concatenate([hashes[pair_codes] for hashes in hash_arrays]),
    )

    total_bytes = pc.binary_length(cleaned).to_numpy()
    word_bytes = np.bincount(
        word_rows,
        pc.binary_length(words.vocabulary).to_numpy()[words.codes],
        len(texts),
    )
    repeat_counts = words.counts - np.bincount(pair_rows, minlength=len(texts))
    style = np.column_stack(
        [
            repeat_counts / np.maximum(words.counts, 1),
            (total_bytes - word_bytes) / np.maximum(total_bytes, 1),
        ]
    )
    return (
        arrays.to_lists(
            terms.astype(np.int32), np.bincount(term_rows, minlength=len(texts))
        ),
        style,
    )


def _hashes(words: pa.Array, seed: int) -> np.ndarray:
    return np.fromiter(
        (xxh32_intdigest(word, seed) for word in np.asarray(words)),
        np.int64,
        len(words),
    )
