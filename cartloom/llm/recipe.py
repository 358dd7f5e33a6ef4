"""Operator configuration shared by this package's reports and the corpus pipeline."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cartloom.llm.documents import read_table
from cartloom.llm.mixing import MixtureConfig, repeating_weights
from cartloom.llm.token_files import verify_tokens, write_tokens
from cartloom.llm.toxicity import ClassifierChain, train_chain
from cartloom.session import resolve_output_path

# Label categories in classifier chain order. Only toxic documents are rejected.
CATEGORIES = ("junk", "toxic")
REJECTION_THRESHOLDS = {"toxic": 0.5}

MIXTURE = MixtureConfig(repeating_weights([1, 2, 3]), budget=1.0, max_epochs=3)

TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 1

# Pages have no capture timestamp. A fixed value keeps archives reproducible across runs.
CAPTURED_AT = dt.datetime(1970, 1, 1)


def train_toxicity_chain(docs: DataFrame, data_dir: str) -> ClassifierChain:
    """Train a classifier chain for ``CATEGORIES`` on the ``docs`` that appear in the corpus's ``labels`` table."""
    labels = read_table(docs.sparkSession, data_dir, "labels")
    return train_chain(
        docs,
        labels.select("doc_id", (1 - col("quality")).alias("junk"), "toxic"),
        CATEGORIES,
    )


def export_tokens(
    spark: SparkSession,
    docs: DataFrame,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write ``docs`` as token files, decode them, and return the verification result for each document.

    Files are written to ``tokens`` under ``output_dir``, or to the shared folder by default. ``tokenizer_dir``
    defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    path = resolve_output_path(spark, output_dir, "tokens")
    write_tokens(
        docs,
        path,
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE),
        EOS_TOKEN_ID,
    )
    return verify_tokens(spark, path)
