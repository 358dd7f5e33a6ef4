"""Tests for replaying chat events and rendering conversations. All turns are synthetic."""

import random
import re

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from cartloom.llm import chat
from cartloom.llm.chat_templates import CHATML, DEFAULT_TEMPLATE, ChatTemplate
from tests.comparing import assert_same_rows, get_query_plan
from tests.llm.brute_force import sha256
from tests.llm.corpora import with_colliding_columns

EVENTS_SCHEMA = "conv_id long, seq long, message_id long, turn long, role string, kind string, text string"
MESSAGES_SCHEMA = "conv_id long, turn long, role string, text string"


def test_format_chats_applies_edits_and_regenerations(spark):
    events = [
        (1, 1, 10, 0, "user", "message", "Helo"),
        (1, 2, 11, 1, "assistant", "message", None),
        (1, 3, 11, None, None, "delta", "What?"),
        (1, 4, 10, None, None, "edit", "Hello"),
        (1, 5, 11, None, None, "regenerate", ""),
        (1, 5, 11, None, None, "delta", "H"),
        (1, 6, 11, None, None, "delta", "i"),
        (1, 6, 11, None, None, "delta", "i"),
        (1, 7, 11, None, None, "delta", "i"),
        (1, 8, 12, 2, "user", "message", "never mind"),
        (1, 9, 12, None, None, "delete", None),
        (1, 10, 11, None, None, "rating", "5 stars"),
        (1, 11, 11, None, None, None, "?"),
        (None, None, None, None, None, "delta", None),
    ]
    chats = chat.format_chats(
        with_colliding_columns(spark.createDataFrame(events[::-1], EVENTS_SCHEMA))
    )
    expected = [
        (1, 2, "### user: Hello</turn>\n### assistant: Hii</turn>\n", [(38, 3)])
    ]
    expected += [(None, 1, "### : </turn>\n", [])]
    assert sorted(chats.collect(), key=lambda row: -row.n_turns) == expected
    assert chat.format_chats(spark.createDataFrame([], EVENTS_SCHEMA)).isEmpty()


@pytest.mark.parametrize("stretch_events", [7, 10_000])
def test_chunked_replay_matches_sequential_replay(
    spark, many_partitions, stretch_events
):
    rng = random.Random(stretch_events)
    events = []
    state = {}
    for seq in range(900):
        key = rng.choice([None, 1, 1, 1, rng.randrange(2, 90)]), rng.randrange(6)
        [kind], text = rng.choices(chat.EVENT_KINDS, [1, 1, 1, 30, 1]), rng.choice(
            ["a", "b", "", None]
        )
        events += [
            (key[0], seq * 1000, key[1], key[1], "user", kind, text)
        ] * rng.choice([1, 1, 2])
        is_deleted, prefix = (
            state.get(key, (False, "")) if kind == "delta" else (kind == "delete", "")
        )
        state[key] = is_deleted, prefix + (text or "")
    rng.shuffle(events)
    expected = [
        (*key, key[1], "user", text)
        for key, (is_deleted, text) in state.items()
        if not is_deleted
    ]
    assert_same_rows(
        chat.replay_message_events(
            spark.createDataFrame(events, EVENTS_SCHEMA), stretch_events
        ),
        expected,
    )


@pytest.mark.parametrize(
    "template", [DEFAULT_TEMPLATE, CHATML], ids=["headed", "chatml"]
)
def test_adversarial_turns_round_trip_and_loss_spans_cover_only_assistant_text(
    spark, template
):
    rng = random.Random(1)
    fragments = [
        template.opening,
        template.separator,
        template.closing,
        template.footer,
        *"\\#<|>: \n012😀",
        "\\1",
        "</tur",
    ]

    def make_fuzz_text(fragment_limit):
        return "".join(rng.choices(fragments, k=rng.randrange(fragment_limit)))

    conversations = [
        [
            (rng.choice(["assistant", make_fuzz_text(4)]), make_fuzz_text(9))
            for _ in range(5)
        ]
        for _ in range(80)
    ]
    conversations.append(
        [("assistant", make_fuzz_text(400)) for _ in range(3000)]
        + [("assistant", "é😀" * 400_000)]
    )
    rows = [
        (conv_id, turn, *message)
        for conv_id, messages in enumerate(conversations)
        for turn, message in enumerate(messages)
    ]
    chats = chat.render(spark.createDataFrame(rows, MESSAGES_SCHEMA), template)
    for row, messages in zip(
        sorted(chat.audit(chats, template).collect()), conversations, strict=True
    ):
        assistant_text = "".join(text for role, text in messages if role == "assistant")
        assert row[1:3] == (
            len(messages),
            sha256("".join(f"{role}\n{text}\n" for role, text in messages)),
        )
        assert row[3:5] == (len(assistant_text), sha256(assistant_text))


def test_ties_are_broken_by_content_and_loss_spans_can_include_closing_delimiter(spark):
    rows = [
        (1, None, "a", "last"),
        *[(1, 0, "tool", text) for text in "yxx"],
        (1, 0, "system", None),
    ]
    chats = chat.render(
        spark.createDataFrame(rows, MESSAGES_SCHEMA),
        CHATML,
        ["tool"],
        train_closing=True,
    )
    parsed = chats.select(
        CHATML.parse(chats.formatted),
        chat.extract_span_text(chats.formatted, chats.loss_spans),
    )
    turns, loss_texts = parsed.first()
    assert turns == [
        ("system", ""),
        ("tool", "x"),
        ("tool", "x"),
        ("tool", "y"),
        ("a", "last"),
    ]
    assert loss_texts == ["x<|im_end|>", "x<|im_end|>", "y<|im_end|>"]


def test_large_conversation_parts_are_bounded_and_concatenate_to_full_render(
    spark, many_partitions
):
    rng = random.Random(3)
    turns = [*range(200), None]
    roles = ["user", "assistant", None]
    texts = ["é😀</turn>", "\\", "fine", "", None]
    rows = [
        tuple(map(rng.choice, ([1, 1, 1, 2, None], turns, roles, texts)))
        for _ in range(600)
    ]
    rows += [(1, 7, "assistant", "again")] * 300 + [
        (3, 0, "assistant", "x" * 2000),
        (3, 1, "user", "long"),
    ]
    messages = with_colliding_columns(spark.createDataFrame(rows, MESSAGES_SCHEMA))
    parts = chat.render_in_parts(messages, part_chars=500).orderBy("part").collect()
    assert [part.part for part in parts if part.conv_id == 3] == [0, 4]
    assert all(len(part.formatted) < 540 for part in parts if part.conv_id != 3)

    reassembled = {}
    for part in parts:
        count, text, spans = reassembled.get(part.conv_id, (0, "", []))
        shifted_spans = [
            (start + len(text), length) for start, length in part.loss_spans
        ]
        reassembled[part.conv_id] = (
            count + part.n_turns,
            text + part.formatted,
            spans + shifted_spans,
        )
    assert reassembled == {
        row.conv_id: row[1:] for row in chat.render(messages).collect()
    }
    assert chat.render_in_parts(messages.limit(0)).isEmpty()


def test_replay_balances_single_conversation_across_partitions(spark, many_partitions):
    columns = {
        "conv_id": lit(1),
        "seq": col("id"),
        "message_id": col("id") % 700,
        "turn": col("id") % 700,
    }
    events = spark.range(2100).withColumns(
        columns | {name: lit("delta") for name in ("role", "kind", "text")}
    )
    partition_counts = (
        chat.replay_message_events(events, stretch_events=100)
        .groupBy(spark_partition_id())
        .count()
        .collect()
    )
    assert (
        sum(row["count"] for row in partition_counts) == 700
        and max(row["count"] for row in partition_counts) < 150
    )


def test_typical_logs_use_one_shuffle_and_no_python_udfs(spark):
    columns = {
        name: col("id") % 50 for name in ("conv_id", "seq", "message_id", "turn")
    }
    events = spark.range(500).withColumns(
        columns | {name: lit("message") for name in ("role", "kind", "text")}
    )
    plan = get_query_plan(chat.audit(chat.format_chats(events)))
    assert len(re.findall(r"\) Exchange", plan)) == 1 and not re.search(
        "Python|Pandas|Arrow", plan
    )


@pytest.mark.parametrize(
    "marks", [("", ":", "."), ("1>", ":", "."), ("[", "\\", "]"), ("[", ":", "---")]
)
def test_rejects_ambiguous_templates(marks):
    with pytest.raises(ValueError, match="mark"):
        ChatTemplate(*marks)
