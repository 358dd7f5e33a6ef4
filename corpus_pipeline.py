"""From a raw corpus to token files: drop toxic documents, near duplicates and benchmark leaks, mix, and encode.

Run it with ``spark-submit corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER``. Each stage's output is written to
Parquet and read by the next, so a rerun with the same output directory resumes after the last completed stage.

Every stage accepts empty tables, null and empty texts, duplicate rows and extra columns. All but the last
preserve their input columns. See the operators' docstrings for how each edge case is handled.
"""

from __future__ import annotations

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cartloom.llm import recipe
from cartloom.llm.decontamination import drop_contaminated
from cartloom.llm.documents import read_table
from cartloom.llm.mixing import mix
from cartloom.llm.simhash import drop_near_duplicates
from cartloom.llm.toxicity import drop_toxic
from cartloom.session import build_session, resolve_output_path
from cartloom.sources.store import new_attempt_name, list_committed_folders


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier chain trained on the labelled ones. Rows are scored independently."""
    chain = recipe.train_toxicity_chain(read_table(spark, sf_dir, "documents"), sf_dir)
    return drop_toxic(docs, chain, recipe.REJECTION_THRESHOLDS)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each SimHash cluster. Texts without words form one cluster."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark n-gram. Texts without words are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the source mixture, preserving their ids. Null counts as a separate source."""
    return mix(docs, recipe.MIXTURE)


def encode_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each row to token files and return its position, length and checksum. Null text is treated as empty."""
    return recipe.export_tokens(spark, docs, output_dir)


STAGES = [
    ("toxicity", filter_toxicity),
    ("simhash_near_dedup", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
    ("token_ids", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Apply ``STAGES`` to the ``documents`` table in ``sf_dir`` and return the last stage's output.

    Each stage writes to ``<stage>/version=*/rows`` under ``output_dir`` (default: the shared directory). Token
    files are written next to the last stage's rows. Use a new output directory whenever the corpus changes.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_dir = resolve_output_path(spark, output_dir, name)
        committed_paths = list_committed_folders(spark, stage_dir, "version=*/rows")
        if not committed_paths:
            attempt_dir = f"{stage_dir}/version={new_attempt_name(1)}"
            run_stage = (
                partial(stage, output_dir=attempt_dir)
                if stage is encode_tokens
                else stage
            )
            committed_paths = [f"{attempt_dir}/rows"]
            run_stage(spark, docs, sf_dir).write.parquet(committed_paths[-1])
        docs = spark.read.parquet(committed_paths[-1])
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "output", help="folder for the stages' results and the token files"
    )
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.corpus, args.output).show()


if __name__ == "__main__":
    main()
