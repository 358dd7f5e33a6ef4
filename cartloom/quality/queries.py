"""Data quality queries over a directory of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cartloom.quality import extract_files, tables, volumes
from cartloom.schemas import REVIEWS
from cartloom.session import resolve_output_path
from cartloom.sources.tables import Shop


def extract_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each CSV file's header with its declared schema."""
    return extract_files.check_headers(Shop(spark, data_dir).lines)


def extract_resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate CSV files resent under another name, which the marts would double count."""
    return extract_files.find_duplicate_files(Shop(spark, data_dir).lines)


def extract_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write valid CSV records to typed tables and quarantine invalid ones with a reason."""
    output_path = resolve_output_path(spark, output_dir, "checked_extracts")
    return extract_files.quarantine_extracts(Shop(spark, data_dir).lines, output_path)


def review_line_split_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the truncated records and spurious rows that reading each review file line by line would produce."""
    return extract_files.line_split_report(
        Shop(spark, data_dir).lines.filter(col("dataset") == REVIEWS.name)
    )


def key_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null keys, duplicate rows, conflicting keys and orphaned references in all extracts."""
    return tables.check_key_integrity(Shop(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute row, null and approximate distinct counts for every column of the extracts."""
    return tables.profile_columns(Shop(spark, data_dir))


def order_timeline_check(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine order rows with an unknown status or out-of-sequence timestamps."""
    return tables.quarantine_orders(
        Shop(spark, data_dir).orders,
        resolve_output_path(spark, output_dir, "checked_orders"),
    )


def order_volume_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days with anomalous order volume for their weekday, for example due to a missing extract."""
    return volumes.detect_volume_anomalies(Shop(spark, data_dir).orders)
