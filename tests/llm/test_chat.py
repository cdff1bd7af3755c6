"""Tests for chat formatting round trips and state machine validation, using synthetic chat turns."""

import itertools
import re

import pytest
from pyspark.sql import functions as F

from tests.llm.support import EDGE_CASE_TEXTS
from tests.support.compare import assert_same_rows, physical_plan
from tonewatch.llm.chat import ChatTemplate, format_conversations, format_turns
from tonewatch.operators.frames import create_small_df

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
TEXT_FRAGMENTS = [
    "\\",
    "0",
    "1",
    "3",
    "<turn>",
    "</turn>\n",
    "<text>",
    "<chat>",
    "<",
    "turn>",
    "### Assistant: ",
]
ADVERSARIAL_TEXTS = [
    *EDGE_CASE_TEXTS,
    *map("".join, itertools.product(TEXT_FRAGMENTS, repeat=2)),
    "long " * 100_000,
]


def expected_states(roles, template):
    def next_state(state, role):
        return template.transitions.get(state, {}).get(role, "rejected")

    return list(itertools.accumulate(roles, next_state, initial="start"))[1:]


def test_turns_and_loss_mask_round_trip(spark):
    template = ChatTemplate()
    roles = itertools.cycle(["user", "assistant", "assistant", None, "<text>\\1"])
    turns = [
        (role, text)
        for text in ADVERSARIAL_TEXTS
        for role in itertools.islice(roles, 5)
    ]
    rows = [(None, 3 * i - 50, *turn, "mine") for i, turn in enumerate(turns)]
    formatted_df = format_conversations(
        create_small_df(spark, rows, f"{TURN_SCHEMA}, at string").repartition(3)
    )
    loss_text_col = template.unescape(
        F.array_join(F.filter("segments", lambda segment: segment["loss"])["text"], "")
    )
    ((parsed, loss_text),) = formatted_df.select(
        template.parse(F.col("formatted")), loss_text_col
    ).collect()
    assert parsed == [(role or "", text or "") for role, text in turns]
    assert loss_text == "".join(
        text or "" for role, text in turns if role == "assistant"
    )
    assert not [
        keyword
        for keyword in ("Python", "Pandas", "Arrow")
        if keyword in physical_plan(formatted_df)
    ]


@pytest.mark.parametrize("block_bits", [10, 2], ids=["one block", "blocks of blocks"])
def test_states_match_sequential_reference(spark, block_bits):
    template = ChatTemplate()
    role_names = ["system", "user", "assistant", "tool"]
    conversations = [
        roles
        for length in range(1, 5)
        for roles in itertools.product(role_names, repeat=length)
    ]
    conversations += [
        ("system", *["user", "assistant"] * 15),
        (*["user", "assistant"] * 9, "assistant", "user"),
    ]
    rows, expected = [], []
    for conv_id, roles in enumerate(conversations):
        states = expected_states(roles, template)
        rows += [(conv_id, turn - 5, role, "text") for turn, role in enumerate(roles)]
        expected += [
            (conv_id, turn - 5, state, states[-1] == "answered")
            for turn, state in enumerate(states)
        ]
    validated_df = format_turns(
        create_small_df(spark, rows, TURN_SCHEMA), template, block_bits
    )
    assert_same_rows(validated_df.select("conv_id", "turn", "state", "valid"), expected)


def test_duplicate_and_null_turn_numbers_are_invalid_but_still_formatted(spark):
    rows = [
        *((1, 0, "user", text) for text in "baa"),
        (2, None, "assistant", "z"),
        (2, 4, "user", ""),
    ]
    expected = [
        (
            1,
            False,
            "<chat>\n" + "".join(f"<turn>user<text>{text}</turn>\n" for text in "aab"),
        ),
        (2, False, "<chat>\n<turn>user<text></turn>\n<turn>assistant<text>z</turn>\n"),
    ]
    assert_same_rows(
        format_conversations(create_small_df(spark, rows, TURN_SCHEMA)).drop(
            "segments"
        ),
        expected,
    )
    assert format_conversations(create_small_df(spark, [], TURN_SCHEMA)).isEmpty()


def test_conversation_segments_match_concatenated_turn_segments(spark):
    roles = itertools.cycle(["user", "assistant"] * 4 + [None, "<text>"])
    rows = [
        (i // 4 or None, i % 4, next(roles), text)
        for i, text in enumerate(ADVERSARIAL_TEXTS)
    ]
    turns_df = create_small_df(spark, rows, TURN_SCHEMA)
    expected = {}
    for row in sorted(format_turns(turns_df).collect(), key=lambda row: row.turn):
        expected.setdefault((row.conv_id, row.valid), []).extend(row.segments)
    conversations = format_conversations(turns_df, block_bits=2).collect()
    assert {(row.conv_id, row.valid): row.segments for row in conversations} == expected
    assert len(conversations) == len(expected) and {
        row.valid for row in conversations
    } == {True, False}
    assert format_turns(create_small_df(spark, [], TURN_SCHEMA)).isEmpty()


def test_texts_are_shuffled_once(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    turns_df = session.range(100, numPartitions=2).selectExpr(
        "id div 2 AS conv_id", "id % 2 AS turn", "'user' AS role", "string(id) AS text"
    )
    shuffle_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)",
        physical_plan(format_conversations(turns_df)),
    )
    # Three shuffles for the state machine (transitions, blocks, validity) and one for the turn aggregation buffers.
    assert len(shuffle_inputs) == 4 and not re.search(
        r"\b(text|turns|segments)#", " ".join(shuffle_inputs)
    )


def test_custom_template_overrides_transitions_markers_and_loss_mask(spark):
    template = ChatTemplate(
        transitions={
            "new": {"model": "called"},
            "called": {"tool": "informed"},
            "informed": {"model": "done"},
        },
        accepting=("done",),
        loss={"model": ("text", "close_turn")},
        open_chat="",
        open_turn="[[",
        open_text="::",
        close_turn="]]",
    )
    rows = [(1, 0, "model", "a]]"), (1, 1, "tool", "b"), (1, 2, "model", "c")]
    conversation = format_conversations(
        create_small_df(spark, rows, TURN_SCHEMA), template
    ).first()
    assert (
        conversation.valid
        and conversation.formatted == "[[model::a\\3]][[tool::b]][[model::c]]"
    )
    assert [segment.text for segment in conversation.segments if segment.loss] == [
        "a\\3",
        "]]",
        "c",
        "]]",
    ]


def test_template_with_unparseable_marker_raises():
    with pytest.raises(ValueError, match="marker"):
        ChatTemplate(open_turn="\\turn")
