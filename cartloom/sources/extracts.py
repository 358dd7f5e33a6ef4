"""Read CSV extracts into typed DataFrames from files or a landing table of raw lines.

By default, the header is skipped without validation and fields map to schema columns by position.
Extra fields are ignored. Missing, empty or malformed fields become null and the row is retained;
``cartloom.quality`` detects these rows.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    explode,
    from_csv,
    inline,
    split,
    trim,
    when,
)
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from cartloom.functions.csv_fields import (
    QuoteTransition,
    field_quote_transition,
    parse_timestamp,
    strip_trailing_cr,
)
from cartloom.schemas import LINES, TEXT, TIMESTAMP, Dataset, schema_of
from cartloom.sources import files
from cartloom.sources.landed_lines import (
    assemble_records,
    data_lines,
    reorder_fields_by_header,
    read_numbered_lines,
)
from cartloom.sources.tables import Shop

_SENTINEL = "\x1e\x1f"


@dataclass(frozen=True)
class CsvFormat:
    """CSV parsing options for the extracts.

    ``multiline`` allows line breaks in quoted fields; files that contain them need extra passes. When
    disabled, a comment with a line break produces a truncated row and a malformed row.
    ``keep_empty_text`` reads ``""`` as an empty string instead of null, matching database export semantics.
    ``by_name`` maps fields by each file's header, so column order can vary between files.
    ``escape`` is the escape character for quotes in quoted fields: a quote or, in some exports, a backslash.
    ``keep_returns`` preserves all carriage returns as data, for multiline files with LF line endings.
    """

    multiline: bool = False
    keep_empty_text: bool = False
    by_name: bool = False
    escape: str = '"'
    keep_returns: bool = False

    @property
    def options(self) -> dict[str, str]:
        options = {"escape": self.escape, "mode": "PERMISSIVE"}
        if self.keep_empty_text:
            # Use a null marker that never occurs in the data, so only unquoted empty fields are read as null.
            options["nullValue"] = _SENTINEL
        return options

    @property
    def needs_whole_files(self) -> bool:
        """Whether parsing a line depends on other lines in the same file."""
        return self.multiline or self.by_name

    def quoting(self, line: Column) -> QuoteTransition:
        return field_quote_transition(line, self.escape)


class Source(Protocol):
    """Interface for reading a dataset as a typed DataFrame from CSV files, a landing table or a ``Shop``."""

    def read(self, dataset: Dataset) -> DataFrame: ...


@dataclass(frozen=True)
class CsvFiles:
    """Source for files or directories in ``folder`` matching ``<dataset>*`` or the dataset's glob in ``patterns``.

    Spark reads each multiline file in a single task, and an unclosed quote consumes the rest of the file.
    These files are therefore read through ``LandedLines``, regardless of size.
    """

    spark: SparkSession
    folder: str
    csv_format: CsvFormat = CsvFormat()
    patterns: Mapping[str, str] = field(default_factory=dict)

    def paths(self, dataset: Dataset) -> list[str]:
        matched_paths = files.find(
            self.spark, self.folder, self.patterns.get(dataset.name, f"{dataset.name}*")
        )
        return [files.escape_glob(path) for path in matched_paths]

    def lines(self, *datasets: Dataset) -> DataFrame:
        """Read the files for ``datasets`` as a DataFrame of numbered raw lines."""
        return read_numbered_lines(
            self.spark, {dataset.name: self.paths(dataset) for dataset in datasets}
        )

    def read(self, dataset: Dataset) -> DataFrame:
        paths = self.paths(dataset)
        if not paths:
            raise FileNotFoundError(f"No extract of {dataset.name} in {self.folder}")
        return read_records(self.spark, paths, dataset, self.csv_format)


@dataclass(frozen=True)
class LandedLines:
    """Source for extracts stored as one row per line, allowing even multiline files to be parsed in parallel."""

    lines: DataFrame
    csv_format: CsvFormat = CsvFormat()

    def read(self, dataset: Dataset) -> DataFrame:
        lines = self.lines.filter(col("dataset") == dataset.name)
        records = self._records(lines)
        if self.csv_format.by_name:
            records = reorder_fields_by_header(
                records, lines, dataset.columns, self.csv_format.escape
            )
        return _parse_records(records, dataset, self.csv_format)

    def _records(self, lines: DataFrame) -> DataFrame:
        if not self.csv_format.multiline:
            return _drop_blank_lines(data_lines(lines))
        records = assemble_records(
            data_lines(lines, self.csv_format.keep_returns), self.csv_format.quoting
        )
        # Parse the lines after an unclosed quote individually to avoid data loss.
        record_texts = when(col("flaw").isNull(), array("text")).otherwise(
            split("text", "\n")
        )
        return records.select("file_name", explode(record_texts).alias("text")).filter(
            col("text") != ""
        )


def read_records(
    spark: SparkSession, paths: list[str], dataset: Dataset, csv_format: CsvFormat
) -> DataFrame:
    """Read the CSV files at ``paths``, returning one row per logical record."""
    if csv_format.by_name or (
        csv_format.multiline and not _every_line_is_a_record(spark, paths, csv_format)
    ):
        return LandedLines(
            read_numbered_lines(spark, {dataset.name: paths}), csv_format
        ).read(dataset)
    return read_csv(spark, paths, dataset, csv_format)


def read_csv(
    spark: SparkSession,
    path: str | list[str],
    dataset: Dataset,
    csv_format: CsvFormat = CsvFormat(),
) -> DataFrame:
    """Read CSV data as one row per line. ``path`` can be a file, a directory, a glob or a list of these."""
    reader = spark.read.schema(_schema_with_string_timestamps(dataset)).options(
        **csv_format.options
    )
    return _parse_timestamps(reader.csv(path, header=True), dataset)


def stream_csv(
    reader: DataStreamReader, path: str, dataset: Dataset, csv_format: CsvFormat
) -> DataFrame:
    """Read CSV files arriving at ``path`` as a streaming DataFrame."""
    if csv_format.needs_whole_files:
        raise ValueError(
            "This stream reads single lines and binds fields by position; use a CsvIntake instead."
        )
    # Read whole lines first so only LF terminates a record; by default Spark also splits on carriage returns.
    lines = reader.schema("text string").csv(
        path, header=True, lineSep="\n", sep=_SENTINEL, quote=""
    )
    return _parse_records(
        _drop_blank_lines(lines.withColumn("text", strip_trailing_cr(col("text")))),
        dataset,
        csv_format,
    )


def open_extracts(
    spark: SparkSession, folder: str, csv_format: CsvFormat = CsvFormat()
) -> Source:
    """Return a source for the landing table in ``folder`` if it exists, otherwise for the CSV files there."""
    shop = Shop(spark, folder)
    if files.exists(spark, shop.path(LINES)):
        return LandedLines(shop.lines, csv_format)
    return CsvFiles(spark, folder, csv_format)


def _every_line_is_a_record(
    spark: SparkSession, paths: list[str], csv_format: CsvFormat
) -> bool:
    """Return whether line-by-line parsing yields the same rows as the much more expensive record assembly."""
    line = col("value") if csv_format.keep_returns else strip_trailing_cr(col("value"))
    needs_assembly = (
        csv_format.quoting(line).opens
        | line.contains("\r")
        | line.rlike(r"\A[\x00-\x20]*+\z")
    )
    return spark.read.text(paths, lineSep="\n").filter(needs_assembly).isEmpty()


def _drop_blank_lines(lines: DataFrame) -> DataFrame:
    return lines.filter(trim("text") != "")


def _parse_records(
    records: DataFrame, dataset: Dataset, csv_format: CsvFormat
) -> DataFrame:
    parsed = from_csv(
        "text",
        _schema_with_string_timestamps(dataset).simpleString(),
        csv_format.options,
    )
    # Use a generator to block predicate pushdown, which would parse each record twice.
    return _parse_timestamps(records.select(inline(array(parsed))), dataset)


def _schema_with_string_timestamps(dataset: Dataset) -> StructType:
    return schema_of(
        **{
            column.name: TEXT if column.dataType == TIMESTAMP else column.dataType
            for column in dataset.schema
        }
    )


def _parse_timestamps(df: DataFrame, dataset: Dataset) -> DataFrame:
    timestamp_cols = [
        column.name for column in dataset.schema if column.dataType == TIMESTAMP
    ]
    return df.withColumns({name: parse_timestamp(col(name)) for name in timestamp_cols})
