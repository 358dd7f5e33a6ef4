"""Validation of raw CSV files, before positional column mapping and permissive parsing hide errors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    concat_ws,
    conv,
    count,
    count_if,
    create_map,
    get,
    lit,
    md5,
    sort_array,
    struct,
    substring,
    try_element_at,
    when,
    zeroifnull,
)

from cartloom.functions.amounts import sum_or_zero
from cartloom.functions.csv_fields import (
    parse_header,
    is_parseable,
    split_fields,
    unquote,
)
from cartloom.operators.frames import filter_not_null, union_by_name
from cartloom.operators.joins import skew_join
from cartloom.schemas import EXTRACTS, Dataset
from cartloom.session import checkpoint, run_concurrently
from cartloom.sources.landed_lines import (
    FILE_KEY,
    assemble_records,
    data_lines,
    locate_records,
)
from cartloom.sources.store import replace_table

FINDING_COLUMNS = ("file_name", "line_no", "dataset", "reason", "bad_column")


def check_headers(lines: DataFrame) -> DataFrame:
    """Classify each file's header as ``ok``, ``reordered`` or ``different``, listing missing and extra columns.

    Case, quotes, surrounding spaces and byte-order marks are ignored.
    """
    empty_array = array().cast("array<string>")
    columns_by_dataset = create_map(
        *[lit(part) for dataset in EXTRACTS for part in (dataset.name, dataset.columns)]
    )
    header_names = parse_header(F.max(when(col("line_no") == 1, col("line_text"))))
    per_file = lines.groupBy(*FILE_KEY).agg(
        coalesce(try_element_at(columns_by_dataset, "dataset"), empty_array).alias(
            "expected"
        ),
        coalesce(header_names, empty_array).alias("found"),
        count_if(col("line_no") != 1).alias("data_lines"),
    )

    def format_array_diff(left_col: str, right_col: str) -> Column:
        return array_join(sort_array(array_except(left_col, right_col)), ",")

    header_status = (
        when(col("found") == col("expected"), "ok")
        .when(sort_array("found") == sort_array("expected"), "reordered")
        .otherwise("different")
    )
    return per_file.select(
        *FILE_KEY,
        header_status.alias("verdict"),
        format_array_diff("expected", "found").alias("missing_columns"),
        format_array_diff("found", "expected").alias("extra_columns"),
        "data_lines",
    )


def find_duplicate_files(lines: DataFrame) -> DataFrame:
    """Find files with identical data lines within a dataset, treating the first by name as the ``original``.

    The marts would double count rows from these files. Files are compared by a 120-bit checksum that sums
    their line hashes. It can be aggregated across tasks in any order, so no text is shuffled.
    """
    line_hash = md5(concat_ws(":", "line_no", "text"))
    checksum_parts = [
        F.sum(conv(substring(line_hash, start, 15), 16, 10).cast("decimal(28,0)"))
        for start in (1, 16)
    ]
    file_checksums = checkpoint(
        data_lines(lines)
        .groupBy(*FILE_KEY)
        .agg(count("*").alias("data_lines"), array(*checksum_parts).alias("content"))
    )
    originals = file_checksums.groupBy("dataset", "content").agg(
        F.min("file_name").alias("original")
    )
    return (
        skew_join(file_checksums, originals, ["dataset", "content"])
        .filter(col("file_name") != col("original"))
        .select(*FILE_KEY, "original", "data_lines")
    )


def line_split_report(lines: DataFrame) -> DataFrame:
    """Count, per file, the multiline records that a line-by-line read truncates and the spurious rows it adds."""
    records = (
        locate_records(data_lines(lines))
        .groupBy("file_name", "first_line")
        .agg(count("*").alias("lines"), count_if(col("text") != "").alias("line_rows"))
    )
    return (
        union_by_name(records, lines.select("file_name").distinct())
        .groupBy("file_name")
        .agg(
            sum_or_zero("line_rows").alias("line_rows"),
            count("lines").alias("record_count"),
            count_if(col("lines") > 1).alias("split_records"),
            (sum_or_zero("line_rows") - count("lines")).alias("junk_rows"),
            zeroifnull(F.max("lines")).alias("max_record_lines"),
        )
    )


def check_records(records: DataFrame, dataset: Dataset) -> DataFrame:
    """Parse valid records into a typed ``row``, and flag invalid ones with a ``reason`` and any ``bad_column``."""
    raw_values = {
        field.name: unquote(get("fields", index))
        for index, field in enumerate(dataset.schema)
    }
    first_unparseable_col = coalesce(
        *[
            when(~is_parseable(col(field.name), field.dataType), field.name)
            for field in dataset.schema
        ]
    )
    malformed_reason = coalesce(
        "flaw", when(array_size("fields") != len(dataset.schema), "field_count")
    )
    typed_cols = [
        col(field.name).try_cast(field.dataType).alias(field.name)
        for field in dataset.schema
    ]
    return (
        records.withColumn(
            "fields", when(col("flaw").isNull(), split_fields(col("text")))
        )
        .withColumns(raw_values)
        .withColumn(
            "bad_column", when(malformed_reason.isNull(), first_unparseable_col)
        )
        .withColumn(
            "reason",
            when(col("bad_column").isNotNull(), "bad_value").otherwise(
                malformed_reason
            ),
        )
        .select(
            *FINDING_COLUMNS,
            "piece",
            when(col("reason").isNotNull(), col("text")).alias("raw_text"),
            when(col("reason").isNull(), struct(*typed_cols)).alias("row"),
        )
    )


def quarantine_extracts(lines: DataFrame, output_dir: str) -> DataFrame:
    """Write valid records to their dataset's typed table and invalid ones to ``quarantine``; return the findings.

    All tables under ``output_dir`` are overwritten, so reruns are idempotent.
    """

    def validate_and_write(dataset: Dataset) -> DataFrame:
        dataset_lines = data_lines(lines.filter(col("dataset") == dataset.name))
        records = assemble_records(dataset_lines, fields=len(dataset.schema))
        checked_records = checkpoint(check_records(records, dataset))
        replace_table(
            filter_not_null(checked_records, "row").select("row.*"),
            f"{output_dir}/{dataset.table}",
        )
        return filter_not_null(checked_records, "reason").drop("row")

    invalid_records = union_by_name(
        *run_concurrently(lines.sparkSession, validate_and_write, EXTRACTS)
    )
    return (
        replace_table(invalid_records, f"{output_dir}/quarantine")
        .filter(col("piece") == 0)
        .select(*FINDING_COLUMNS)
    )
