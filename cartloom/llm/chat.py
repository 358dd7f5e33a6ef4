"""Build training text from chat event logs using only built-in Spark functions.

An event has a ``conv_id``, a ``seq`` that orders the conversation's log, the ``message_id`` it applies to,
that message's ``turn`` and ``role``, a ``kind`` and a ``text``. The kinds are:

- ``message`` creates a message with its initial text.
- ``delta`` appends a streamed chunk.
- ``edit`` and ``regenerate`` overwrite the message's text; deltas may follow.
- ``delete`` removes the message until a later event replaces it.

Merging consecutive events of a message yields another event, so events can be aggregated in stages. A very long
conversation's log is first compacted in segments, each in its own task, and only the partial results are combined.
``format_chats`` returns one row per conversation, so each must fit in a row. For larger ones, call ``render_in_parts``
on the output of ``replay_message_events`` to get the same text without collecting a whole conversation in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    array_position,
    asc,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    floor,
    get,
    greatest,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    sha2,
    sort_array,
    struct,
    substr,
    transform,
    try_element_at,
    when,
    zeroifnull,
)

from cartloom.llm.chat_templates import DEFAULT_TEMPLATE, ChatTemplate
from cartloom.operators.frames import spread
from cartloom.operators.joins import skew_join
from cartloom.operators.ordered import with_running_totals
from cartloom.session import materialize

# Events with the same sequence number are applied in this order.
EVENT_KINDS = ("message", "edit", "regenerate", "delta", "delete")

_DELTA = EVENT_KINDS.index("delta") + 1
_DELETE = EVENT_KINDS.index("delete") + 1
_CHUNK_CHARS = 512


def format_chats(
    events: DataFrame,
    template: ChatTemplate = DEFAULT_TEMPLATE,
    trained_roles: Sequence[str] = ("assistant",),
    stretch_events: int = 10_000,
) -> DataFrame:
    """Replay an event log and ``render`` its messages. Text is never truncated, and an empty log returns no rows."""
    # Event merging and rendering share a single shuffle by conversation.
    return render(
        _resolve_messages(spread(_compact_log(events, stretch_events), "conv_id")),
        template,
        trained_roles,
    )


def replay_message_events(events: DataFrame, stretch_events: int = 10_000) -> DataFrame:
    """Return the final state of each message: ``conv_id``, ``message_id``, ``turn``, ``role`` and ``text``.

    Events may arrive out of order and are deduplicated. Ties on ``seq`` are broken by ``EVENT_KINDS`` order, then
    by text; a null ``seq`` sorts first. Each message takes its latest non-null turn and role. Null text is treated
    as empty, and null ids are valid keys. Events with a null or unknown kind are ignored, as are extra columns.
    Logs with more than ``stretch_events`` events are compacted in segments.
    """
    return _resolve_messages(
        spread(_compact_log(events, stretch_events), "conv_id", "message_id")
    )


def render(
    messages: DataFrame,
    template: ChatTemplate = DEFAULT_TEMPLATE,
    trained_roles: Sequence[str] = ("assistant",),
    train_closing: bool = False,
) -> DataFrame:
    """Render one row per conversation with ``conv_id``, ``n_turns``, the ``formatted`` text and its ``loss_spans``.

    Spans hold the zero-based ``start`` and ``length``, in code points, of each message from ``trained_roles``. With
    ``train_closing`` they include the closing delimiter, so that a model learns to stop. Messages are ordered by
    turn (nulls last), then by role and text. Every row becomes a turn, including duplicates.
    """
    turns = messages.select(
        "conv_id",
        "turn",
        "role",
        "text",
        template.header(col("role")).alias("header"),
        template.escape(col("text")).alias("body"),
    )
    window = Window.partitionBy("conv_id").orderBy(*_turn_order())
    size = length("header") + length("body") + len(template.footer)
    body_start = (
        F.sum(size).over(window.rowsBetween(Window.unboundedPreceding, 0))
        - size
        + length("header")
    )
    loss_chars = length("body") + (len(template.closing) if train_closing else 0)
    with_offsets = turns.select(
        "conv_id",
        body_start.alias("start"),
        concat("header", "body", lit(template.footer)).alias("piece"),
        when(col("role").isin(*trained_roles), loss_chars.cast("long")).alias("length"),
    )
    spans = collect_list(when(col("length").isNotNull(), struct("start", "length")))
    return with_offsets.groupBy("conv_id").agg(
        count("*").alias("n_turns"),
        concat_ws(
            "", sort_array(collect_list(struct("start", "piece")))["piece"]
        ).alias("formatted"),
        sort_array(spans).alias("loss_spans"),
    )


def render_in_parts(
    messages: DataFrame,
    template: ChatTemplate = DEFAULT_TEMPLATE,
    trained_roles: Sequence[str] = ("assistant",),
    train_closing: bool = False,
    part_chars: int = 1 << 20,
) -> DataFrame:
    """Like ``render``, but return one row per ``part`` so a conversation of any length is distributed across tasks.

    Part ``n`` holds the turns that start at a code point offset in ``[n * part_chars, (n + 1) * part_chars)``. Turns
    are never split, so a very long one leaves gaps in the part numbers. Concatenating the parts in order gives the
    full rendered text, and ``loss_spans`` are relative to each part. Nulls, ties and duplicate rows are handled as
    in ``render``. Empty input returns no rows, and extra columns are ignored.
    """
    if part_chars < 1:
        raise ValueError("A part must have room for one code point at least.")
    size = (
        length(template.header(col("role")))
        + length(template.escape(col("text")))
        + len(template.footer)
    )
    # A unique id lets range partitioning split duplicate rows; materializing keeps it stable across task retries.
    row_id = monotonically_increasing_id().alias("serial")
    turns = materialize(
        messages.select("conv_id", "turn", "role", "text", size.alias("size"), row_id)
    )
    with_offsets = with_running_totals(
        turns, ["conv_id"], [*_turn_order(), "serial"], stop=col("size")
    )
    part_key = struct(
        "conv_id", floor((col("stop") - col("size")) / part_chars).alias("part")
    )
    parts = render(
        with_offsets.withColumn("conv_id", part_key),
        template,
        trained_roles,
        train_closing,
    )
    return parts.select("conv_id.*", "n_turns", "formatted", "loss_spans")


def audit(chats: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE) -> DataFrame:
    """Parse rendered ``chats`` and return counts and SHA-256 digests of their turns and loss span text.

    The turns digest covers each turn's role and text, each followed by a newline. All text is unescaped first.
    """
    formatted = col("formatted")
    loss_text = template.unescape(
        concat_ws("", extract_span_text(formatted, col("loss_spans")))
    )
    lines = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    return chats.select(
        "conv_id",
        formatted,
        template.parse(formatted).alias("turns"),
        loss_text.alias("loss"),
    ).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        sha2(concat_ws("", lines), 256).alias("turns_sha256"),
        length("loss").cast("long").alias("loss_chars"),
        sha2("loss", 256).alias("loss_sha256"),
        length(formatted).cast("long").alias("formatted_chars"),
    )


def extract_span_text(formatted: Column, spans: Column) -> Column:
    """Return the text of each of the ``loss_spans``, without unescaping it.

    Seeking to a code point requires a linear scan, so the text is first split into fixed-length chunks.
    """

    def extract_from_chunks(chunks: Column) -> Column:
        def extract_span(span: Column) -> Column:
            first_chunk = floor(span["start"] / _CHUNK_CHARS)
            offset = span["start"] % _CHUNK_CHARS
            span_chunks = F.slice(
                chunks, first_chunk + 1, ceil((offset + span["length"]) / _CHUNK_CHARS)
            )
            return substr(concat_ws("", span_chunks), offset + 1, span["length"])

        return transform(spans, extract_span)

    chunks = regexp_extract_all(formatted, lit(f"(?s).{{1,{_CHUNK_CHARS}}}+"), 0)
    # Wrap the chunks in a single-element array so they are evaluated once instead of once per span.
    return transform(array(chunks), extract_from_chunks)[0]


def _turn_order() -> list[Column]:
    return [asc_nulls_last("turn"), asc("role"), asc("text")]


def _compact_log(events: DataFrame, stretch_events: int) -> DataFrame:
    """Filter to known event kinds and compact each segment of a long log into one event per message."""
    log = events.select(
        "conv_id",
        "message_id",
        col("seq").cast("long"),
        array_position(lit(list(EVENT_KINDS)), col("kind")).alias("kind"),
        coalesce("text", lit("")).alias("text"),
        "turn",
        "role",
    ).filter(col("kind") > 0)

    long_logs = materialize(
        log.groupBy("conv_id")
        .agg(
            count("*").alias("events"),
            (F.max("seq").cast("double") - F.min("seq") + 1).alias("range"),
        )
        .filter(col("events") > stretch_events)
    )
    if long_logs.isEmpty():
        return log
    segment_id = floor(
        col("seq") / greatest(col("range") * stretch_events / col("events"), lit(1))
    )
    segments = skew_join(log, long_logs, "conv_id", nulls_match=True).withColumn(
        "stretch", segment_id
    )
    short_logs = skew_join(log, long_logs, "conv_id", "left_anti", nulls_match=True)
    return short_logs.unionByName(
        _merge_events(spread(segments, "conv_id", "message_id", "stretch"), "stretch")
    )


def _resolve_messages(log: DataFrame) -> DataFrame:
    return (
        _merge_events(log)
        .filter(col("kind") != _DELETE)
        .select("conv_id", "message_id", "turn", "role", "text")
    )


def _merge_events(log: DataFrame, *segment_cols: str) -> DataFrame:
    """Merge events into one equivalent event per message, or per message and ``segment_cols`` if given."""
    events, base_idx = col("events"), col("base")
    non_delta_indices = transform(
        events, lambda event, i: when(event["kind"] != _DELTA, i)
    )
    effective_events = F.filter(
        events,
        lambda event, i: (i == base_idx)
        | ((i > base_idx) & (event != get(events, i - 1))),
    )

    def last_non_null(field: str) -> Column:
        return try_element_at(array_compact(events[field]), lit(-1)).alias(field)

    return (
        log.groupBy("conv_id", "message_id", *segment_cols)
        .agg(
            sort_array(
                collect_list(struct("seq", "kind", "text", "turn", "role"))
            ).alias("events")
        )
        .withColumn("base", zeroifnull(array_max(non_delta_indices)))
        .select(
            "conv_id",
            "message_id",
            events[base_idx]["kind"].alias("kind"),
            concat_ws("", effective_events["text"]).alias("text"),
            *map(last_non_null, ("seq", "turn", "role")),
        )
    )
