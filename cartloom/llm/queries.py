"""One report per corpus operator, run over a whole corpus directory. Long outputs are reported as digests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
)

from cartloom.llm import recipe, warc
from cartloom.llm.decontamination import find_contamination
from cartloom.llm.documents import read_table
from cartloom.llm.embedding_dedup import find_near_duplicate_vectors
from cartloom.llm.license_templates import BASE_PHRASES
from cartloom.llm.licenses import scan_licenses
from cartloom.llm.line_dedup import drop_common_lines
from cartloom.llm.mixing import plan_mixture
from cartloom.llm.simhash import find_near_duplicate_groups
from cartloom.llm.toxicity import toxicity_scores
from cartloom.session import resolve_output_path


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's junk and toxicity probabilities, and whether it is rejected as toxic."""
    docs = read_table(spark, data_dir, "documents")
    scores = toxicity_scores(
        spark, col("text"), recipe.train_toxicity_chain(docs, data_dir)
    )
    return docs.select("doc_id", scores.alias("scores")).select(
        "doc_id",
        (col("scores.toxic") >= recipe.REJECTION_THRESHOLDS["toxic"]).alias("toxic"),
        col("scores.toxic").alias("toxic_score"),
        col("scores.junk").alias("junk_score"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.select(
        "doc_id",
        lpad(lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        "component_id",
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to the mixture, along with its source's size and target."""
    plan = plan_mixture(read_table(spark, data_dir, "documents"), recipe.MIXTURE)
    sampled_size = col("size") * col("copies")
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_size.alias("taken"),
        "source",
        "copies",
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of common lines dropped from each document and the digest of the remaining text."""
    cleaned = drop_common_lines(read_table(spark, data_dir, "documents"))
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each vector's near-duplicate count, its group, and whether it is kept as the group's representative."""
    groups = find_near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))
    return groups.withColumn("kept", col("vec_id").eqNullSafe(col("component_id")))


def token_ids(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the corpus as token files, read them back, and report each document's position, length and checksum."""
    return recipe.export_tokens(
        spark, read_table(spark, data_dir, "documents"), output_dir
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words in each document overlap the benchmark, and which benchmark items they match."""
    contamination = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def warc_archive(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive all pages, read each back through the capture index, and report its record and payload metadata."""
    pages = read_table(spark, data_dir, "pages")
    path = resolve_output_path(spark, output_dir, "archive")
    warc.write_archive(pages, path, recipe.CAPTURED_AT)
    return warc.read_pages(warc.find_captures_by_url(pages, path), path).select(
        "page_id",
        length("payload").cast("long").alias("payload_bytes"),
        sha2("payload", 256).alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's base phrase positions, license labels and best match score."""

    def format_labels(matches_col: str) -> Column:
        return array_join(sort_array(array_distinct(f"{matches_col}.label")), ",")

    scanned = scan_licenses(read_table(spark, data_dir, "documents"))
    return scanned.withColumn(
        "base", F.filter("matches", lambda match: match["template"] < len(BASE_PHRASES))
    ).select(
        "doc_id",
        "n_words",
        size("base").cast("long").alias("n_base"),
        array_min("base.first_word").alias("first_word"),
        array_max("base.first_word").alias("last_word"),
        format_labels("base").alias("base_labels"),
        format_labels("matches").alias("labels"),
        coalesce(array_max("matches.score"), lit(0.0)).alias("score"),
    )
