"""Assemble CSV records from a landing table with one row per physical line.

Whether a line starts a record depends on the quotes in all preceding lines of its file. To avoid processing
a large file in a single task, it is split into blocks of lines. Each block is reduced to one summary row,
the summaries determine the state at each block boundary, and the blocks are then processed in parallel.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_position,
    asc,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    floor,
    get,
    last,
    length,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    sort_array,
    struct,
    when,
)

from cartloom.functions.csv_fields import (
    QuoteTransition,
    parse_header,
    quotes_by_parity,
    split_fields_lenient,
    strip_trailing_cr,
)
from cartloom.operators.frames import union_by_name
from cartloom.operators.joins import lookup
from cartloom.schemas import LINES
from cartloom.session import materialize

FILE_KEY = ("dataset", "file_name")
LINES_PER_BLOCK = 16_384

Quoting = Callable[[Column], QuoteTransition]


def read_numbered_lines(
    spark: SparkSession, paths: Mapping[str, list[str]]
) -> DataFrame:
    """Read each dataset's ``paths`` as physical lines with exact line numbers, regardless of input splits.

    Lines are numbered within each split and offset by the line counts of the file's preceding splits.
    """
    reader = spark.read.option("lineSep", "\n")
    split_keys = ["dataset", "file_name", "split_start"]
    dataset_dfs = [
        reader.text(dataset_paths).select(
            lit(dataset).alias("dataset"),
            col("_metadata.file_path").alias("file_name"),
            col("_metadata.file_block_start").alias("split_start"),
            col("value").alias("line_text"),
        )
        for dataset, dataset_paths in paths.items()
    ]
    lines = materialize(
        union_by_name(*dataset_dfs).withColumn("serial", monotonically_increasing_id())
    )
    cumulative_line_count = F.sum("lines").over(
        Window.partitionBy("dataset", "file_name").orderBy("split_start")
    )
    offsets = (
        lines.groupBy(*split_keys)
        .agg(count("*").alias("lines"), F.max("serial").alias("last_serial"))
        .select(
            *split_keys, (cumulative_line_count - col("last_serial")).alias("offset")
        )
    )
    # Materialize the offsets so Spark knows their size and can broadcast them instead of shuffling the text.
    numbered_lines = lines.join(materialize(offsets), split_keys).withColumn(
        "line_no", col("serial") + col("offset")
    )
    return numbered_lines.select(*LINES.columns)


def data_lines(lines: DataFrame, keep_carriage_returns: bool = False) -> DataFrame:
    """Return non-header lines in a ``text`` column, stripping the trailing carriage return by default."""
    text = (
        col("line_text")
        if keep_carriage_returns
        else strip_trailing_cr(col("line_text"))
    )
    return lines.filter(col("line_no") != 1).select(
        *FILE_KEY, "line_no", text.alias("text")
    )


def locate_records(
    lines: DataFrame,
    quoting: Quoting = quotes_by_parity,
    block_lines: int = LINES_PER_BLOCK,
) -> DataFrame:
    """Add each line's ``block``, initial quote state (``inside``) and record bounds (``first_line``, ``last_line``).

    A record continues across lines while a quote is open. ``last_line`` is null if the quote never closes.
    Empty lines between records are dropped.
    """
    opens, stays, continues, in_quotes = map(col, (*QuoteTransition._fields, "inside"))
    line_transitions = lines.withColumns(
        {"block": floor(col("line_no") / block_lines), **quoting(col("text"))._asdict()}
    ).withColumn(
        "end", when(~stays | ~continues, struct("line_no", continues.alias("closes")))
    )

    preceding_window, following_window = _preceding_and_following_frames(
        (*FILE_KEY, "block"), "line_no"
    )
    record_start = when(~(in_quotes & continues), col("line_no"))
    record_end = coalesce(F.min("end").over(following_window), "end_after")
    last_line = when(~when(in_quotes, stays).otherwise(opens), col("line_no")).when(
        record_end["closes"], record_end["line_no"]
    )
    return (
        _with_quote_state(
            line_transitions.join(
                _compute_block_boundaries(line_transitions), [*FILE_KEY, "block"]
            ),
            preceding_window,
            col("starts_inside"),
        )
        .select(
            *lines.columns,
            "block",
            "inside",
            coalesce(
                record_start, F.max(record_start).over(preceding_window), "start_before"
            ).alias("first_line"),
            last_line.alias("last_line"),
        )
        .filter((col("text") != "") | in_quotes)
    )


def assemble_records(
    lines: DataFrame,
    quoting: Quoting = quotes_by_parity,
    block_lines: int = LINES_PER_BLOCK,
    fields: int | None = None,
) -> DataFrame:
    """Combine ``data_lines`` output into one row per record, with its file, first ``line_no`` and joined ``text``.

    An unterminated record can be as large as its file, so its full text is emitted as one row per block,
    indexed by ``piece``, with ``flaw`` set to ``open_quote``. If ``fields`` is given, records longer than
    ``block_lines`` with a different field count are split the same way and flagged ``field_count``. All other
    records are emitted as a single row regardless of length, with ``piece`` 0 and a null ``flaw``.
    """
    if lines.filter(quoting(col("text")).opens).isEmpty():
        # Fast path: most datasets have no multiline fields, so one extra scan avoids shuffling their text.
        return lines.filter(col("text") != "").withColumns(
            {"flaw": lit(None).cast("string"), "piece": lit(0).cast("long")}
        )

    record_lines = locate_records(lines, quoting, block_lines)
    parse_error = when(col("last_line").isNull(), "open_quote")
    if fields is not None:
        long_records = record_lines.filter(
            col("last_line") - col("first_line") >= block_lines
        )
        record_lines = lookup(
            record_lines,
            materialize(_count_fields(long_records)),
            [*FILE_KEY, "first_line"],
        )
        parse_error = parse_error.when(col("fields") != fields, "field_count")
    chunk_index = when(parse_error.isNull(), 0).otherwise(
        col("block") - floor(col("first_line") / block_lines)
    )
    sorted_lines = sort_array(collect_list(struct("line_no", "text")))
    return (
        record_lines.groupBy(
            *FILE_KEY,
            "first_line",
            parse_error.alias("flaw"),
            chunk_index.alias("piece"),
        )
        .agg(array_join(sorted_lines["text"], "\n").alias("text"))
        .select(*FILE_KEY, col("first_line").alias("line_no"), "text", "flaw", "piece")
    )


def reorder_fields_by_header(
    records: DataFrame, lines: DataFrame, columns: Sequence[str], escape: str
) -> DataFrame:
    """Reorder the fields in each record's ``text`` to match ``columns``, using its file's header.

    Columns missing from the header are left empty. Records from files already in the expected order are unchanged.
    """
    header_names = parse_header(col("line_text"))
    column_mappings = (
        lines.filter(col("line_no") == 1)
        .select("file_name", header_names.alias("names"))
        .filter(F.slice("names", 1, len(columns)) != lit(list(columns)))
        .select(
            "file_name",
            array(*[array_position("names", name) for name in columns]).alias("places"),
        )
    )
    reordered_fields = [
        get("fields", col("places")[index].cast("int") - 1)
        for index in range(len(columns))
    ]
    needs_reorder = col("places").isNotNull()
    return (
        lookup(records, materialize(column_mappings), "file_name")
        .withColumn(
            "fields", when(needs_reorder, split_fields_lenient(col("text"), escape))
        )
        .withColumn(
            "text",
            when(
                needs_reorder, array_join(array(*reordered_fields), ",", "")
            ).otherwise(col("text")),
        )
        .select(*records.columns)
    )


def _count_fields(record_lines: DataFrame) -> DataFrame:
    """Count each record's ``fields`` from the unquoted commas across its lines."""
    requoted_text = when(col("inside"), concat(lit('"'), "text")).otherwise(col("text"))
    delimiter_count = length(regexp_replace(requoted_text, '"[^"]*+"?|[^",]++', ""))
    return record_lines.groupBy(*FILE_KEY, "first_line").agg(
        (F.sum(delimiter_count) + 1).alias("fields")
    )


def _compute_block_boundaries(line_transitions: DataFrame) -> DataFrame:
    """Compute each block's initial quote state (``starts_inside``) and surrounding record boundaries.

    ``start_before`` and ``end_after`` give the start and end of records that extend beyond the block.
    """

    def apply_transitions(starts_in_quotes: bool) -> Column:
        def update_state(state: Column, line: Column) -> Column:
            return struct(
                when(state["inside"], line["stays"])
                .otherwise(line["opens"])
                .alias("inside"),
                when(state["inside"] & line["continues"], state["start"])
                .otherwise(line["line_no"])
                .alias("start"),
            )

        initial_state = struct(
            lit(starts_in_quotes).alias("inside"), lit(None).cast("long").alias("start")
        )
        return aggregate("effects", initial_state, update_state)

    transition = when(
        col("opens") | col("end").isNotNull(),
        struct("line_no", *QuoteTransition._fields),
    )
    blocks = (
        line_transitions.groupBy(*FILE_KEY, "block")
        .agg(
            sort_array(collect_list(transition)).alias("effects"),
            F.min("end").alias("end"),
        )
        .select(
            *FILE_KEY,
            "block",
            "end",
            apply_transitions(False).alias("from_outside"),
            apply_transitions(True).alias("from_inside"),
        )
        .withColumns(
            {"opens": col("from_outside.inside"), "stays": col("from_inside.inside")}
        )
    )
    preceding_window, following_window = _preceding_and_following_frames(
        FILE_KEY, "block"
    )
    last_start = when(col("inside"), col("from_inside.start")).otherwise(
        col("from_outside.start")
    )
    return _with_quote_state(blocks, preceding_window, lit(False)).select(
        *FILE_KEY,
        "block",
        col("inside").alias("starts_inside"),
        F.max(last_start).over(preceding_window).alias("start_before"),
        F.min("end").over(following_window).alias("end_after"),
    )


def _with_quote_state(
    df: DataFrame, preceding_window: WindowSpec, initial_state: Column
) -> DataFrame:
    """Add an ``inside`` column indicating whether each line or block starts inside quotes.

    Each row preserves the quote state, toggles it or resets it to a fixed value. The current state is the
    last reset value (or ``initial_state``), inverted if an odd number of toggles has occurred since.
    """
    opens = col("opens")
    stays = col("stays")
    toggle_parity = col("flipped")
    last_reset = last(
        when(opens == stays, opens != toggle_parity), ignorenulls=True
    ).over(preceding_window)
    parity_df = df.withColumn(
        "flipped", count_if(opens & ~stays).over(preceding_window) % 2 == 1
    )
    return parity_df.withColumn(
        "inside", coalesce(last_reset, initial_state) != toggle_parity
    )


def _preceding_and_following_frames(
    partition_cols: tuple[str, ...], order_col: str
) -> tuple[WindowSpec, WindowSpec]:
    """Return windows over the preceding and following rows. Both use expanding frames to run in linear time."""

    def build_window(sort_order: Column) -> WindowSpec:
        return (
            Window.partitionBy(*partition_cols)
            .orderBy(sort_order)
            .rowsBetween(Window.unboundedPreceding, -1)
        )

    return build_window(asc(order_col)), build_window(desc(order_col))
