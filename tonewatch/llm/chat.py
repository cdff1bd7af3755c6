"""Chat formatting with a role-based finite-state machine and a declarative template, using only DataFrame functions.

The state machine never reads message text and never needs a whole conversation in one task. Each turn is a state
transition function encoded as an array. A hierarchical prefix scan composes these functions within blocks of turns,
then recursively across blocks, and propagates each block's entry state back down.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REJECTED = "rejected"
BLOCK_BITS = 10
ALTERNATING_ROLES = {
    "start": {"system": "instructed", "user": "asked"},
    "instructed": {"user": "asked"},
    "asked": {"assistant": "answered"},
    "answered": {"user": "asked"},
}


@dataclass(frozen=True)
class ChatTemplate:
    """Allowed role transitions, turn markers and loss mask for a chat format.

    ``transitions`` maps a state and a role to the next state. Its first key is the start state, and any unlisted
    transition leads to the absorbing ``rejected`` state. A turn is rendered as the segments ``open_turn``, ``role``,
    ``open_text``, ``text`` and ``close_turn``, preceded by ``open_chat`` if it leaves the start state. ``loss`` maps
    each role to the segments that contribute to the training loss.

    Within roles and texts, the escape character and each marker are replaced by the escape character and a digit.
    """

    transitions: Mapping[str, Mapping[str, str]] = field(
        default_factory=lambda: ALTERNATING_ROLES
    )
    accepting: tuple[str, ...] = ("answered",)
    loss: Mapping[str, tuple[str, ...]] = field(
        default_factory=lambda: {"assistant": ("text",)}
    )
    open_chat: str = "<chat>\n"
    open_turn: str = "<turn>"
    open_text: str = "<text>"
    close_turn: str = "</turn>\n"
    escape_character: str = "\\"

    def __post_init__(self) -> None:
        markers = self._reserved[1:]
        if len(self.escape_character) != 1 or self.escape_character.isdigit():
            raise ValueError("the escape character must be one character and no digit")
        if any(
            not marker or marker[0].isdigit() or self.escape_character in marker
            for marker in markers
        ):
            raise ValueError(
                "a marker must not be blank, start with a digit or hold the escape character"
            )
        if any(
            self.states[0] in outgoing.values()
            for outgoing in self.transitions.values()
        ):
            raise ValueError("no transition may lead back to the start")

    @property
    def states(self) -> list[str]:
        targets = (
            state
            for outgoing in self.transitions.values()
            for state in outgoing.values()
        )
        return list(dict.fromkeys([*self.transitions, *targets, REJECTED]))

    @property
    def _reserved(self) -> list[str]:
        markers = [
            self.open_turn,
            self.open_text,
            self.close_turn,
            *filter(None, [self.open_chat]),
        ]
        return [
            self.escape_character,
            *(marker.strip() or marker for marker in markers),
        ]

    def escape(self, text: Column) -> Column:
        for code, reserved in enumerate(self._reserved):
            text = F.replace(
                text, F.lit(reserved), F.lit(f"{self.escape_character}{code}")
            )
        return text

    def unescape(self, text: Column) -> Column:
        for code, reserved in reversed(list(enumerate(self._reserved))):
            text = F.replace(
                text, F.lit(f"{self.escape_character}{code}"), F.lit(reserved)
            )
        return text

    def parse(self, formatted: Column) -> Column:
        """Parse a formatted conversation into the ``role`` and ``text`` of each turn."""

        def parse_turn(raw_turn: Column) -> Column:
            role = F.substring_index(raw_turn, self.open_text, 1)
            text = F.substring_index(
                F.substr(raw_turn, F.length(role) + len(self.open_text) + 1),
                self.close_turn,
                1,
            )
            return F.struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        return F.transform(
            F.filter(F.split(formatted, re.escape(self.open_turn)), lambda _, i: i > 0),
            parse_turn,
        )


def format_turns(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    block_bits: int = BLOCK_BITS,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text`` into ``segments`` of kind, text and loss flag.

    Also returns the first three columns, the ``state`` after the turn, and ``valid``, which indicates whether the
    conversation ends in an accepting state. Invalid conversations are still formatted.

    Turn numbers may have gaps. A null role or text renders as an empty string. Null or unknown roles and null or
    duplicate turn numbers are rejected. Null turn numbers sort last. Rows with a null id form one conversation.
    """
    turns, states = _validate_turns(turns, template, block_bits)
    segments = _build_segments(
        template, F.struct("role", "text"), F.col("leaves_start")
    )
    return turns.join(states, "at").select(
        "conv_id", "turn", "role", "state", "valid", segments.alias("segments")
    )


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    block_bits: int = BLOCK_BITS,
) -> DataFrame:
    """Build one training example per conversation, with ``valid``, ordered ``segments`` and the ``formatted`` text.

    The input schema and edge cases match ``format_turns``. Turns with the same number are ordered by role and text.
    Texts are shuffled once, before markers are added, and the join with the validation result reuses that partitioning.
    Each example is a single row and must fit in memory; use ``format_turns`` for larger conversations.
    """
    turns, states = _validate_turns(turns, template, block_bits)
    key = F.struct(F.col("at.conversation").alias("conv_id")).alias("key")
    sortable_turn = F.struct(F.col("turn").isNull(), "turn", "role", "text")
    conversations = turns.groupBy(key).agg(
        F.sort_array(F.collect_list(sortable_turn)).alias("turns")
    )
    validated = conversations.join(
        states.filter("leaves_start").select(key, "valid"), "key"
    )
    segments = F.flatten(
        F.transform("turns", lambda turn, i: _build_segments(template, turn, i == 0))
    )
    examples = validated.select("key.conv_id", "valid", segments.alias("segments"))
    return examples.withColumn("formatted", F.array_join("segments.text", ""))


def _validate_turns(
    turns: DataFrame, template: ChatTemplate, block_bits: int
) -> tuple[DataFrame, DataFrame]:
    """Return the turns with the join key ``at``, and a table of ``state``, ``valid`` and ``leaves_start`` per key."""
    turns = turns.select(
        "conv_id", F.col("turn").cast("long"), F.col("role").cast("string"), "text"
    )
    min_turn, max_turn = turns.agg(
        F.coalesce(F.min("turn"), F.lit(0)), F.coalesce(F.max("turn"), F.lit(0))
    ).first()
    null_turn_index = min(max_turn + 1, (1 << 63) - 1)
    turns = turns.withColumn(
        "at", _turn_key(F.col("conv_id"), F.coalesce("turn", F.lit(null_turn_index)))
    )

    role = F.when((F.count("*") == 1) & (F.count("turn") == 1), F.min("role"))
    steps = (
        turns.groupBy("at")
        .agg(role.alias("role"))
        .select("at", _role_transitions(template, F.col("role")).alias("moves"))
    )
    state_names = F.lit(template.states)
    return turns, _run_state_machine(
        steps, min_turn, null_turn_index, len(template.states), block_bits
    ).select(
        "at",
        state_names[F.col("after")].alias("state"),
        state_names[F.col("final")].isin(*template.accepting).alias("valid"),
        (F.col("before") == 0).alias("leaves_start"),
    )


def _turn_key(conv_id: Column, index: Column) -> Column:
    """Build a turn's join key. Using a struct makes the join null-safe when the conversation id is null."""
    return F.struct(conv_id.alias("conversation"), index.cast("long").alias("index"))


def _role_transitions(template: ChatTemplate, role: Column) -> Column:
    """Return an array mapping each state index to the next state index for ``role``."""
    states = template.states

    def next_states(name: str | None) -> Column:
        return F.lit(
            [
                states.index(template.transitions.get(state, {}).get(name, REJECTED))
                for state in states
            ]
        )

    roles = sorted(
        {name for outgoing in template.transitions.values() for name in outgoing}
    )
    return F.coalesce(
        *(F.when(role == name, next_states(name)) for name in roles), next_states(None)
    )


def _run_state_machine(
    steps: DataFrame, min_index: int, max_index: int, n_states: int, block_bits: int
) -> DataFrame:
    """Compute each step's ``before``, ``after`` and ``final`` states. ``at.index`` must be within the given bounds."""
    conv_id = F.col("at.conversation")
    fits_one_block = max_index - min_index < 1 << block_bits
    block_id = F.lit(0) if fits_one_block else F.shiftright("at.index", block_bits)
    ordered = F.sort_array(F.collect_list(F.struct("at.index", "moves"))).alias("steps")
    blocks = (
        steps.groupBy(_turn_key(conv_id, block_id).alias("block"))
        .agg(ordered)
        .withColumnRenamed("block", "at")
    )

    def apply_block(state: Column) -> Column:
        return F.aggregate(
            "steps.moves", state, lambda current, transitions: transitions[current]
        )

    if fits_one_block:
        blocks_with_state = blocks.withColumns(
            {"before": F.lit(0), "final": apply_block(F.lit(0))}
        )
    else:
        composed = blocks.select(
            "at", F.transform(F.lit(list(range(n_states))), apply_block).alias("moves")
        )
        states = _run_state_machine(
            composed,
            min_index >> block_bits,
            max_index >> block_bits,
            n_states,
            block_bits,
        )
        blocks_with_state = blocks.join(states, "at")

    path = F.aggregate(
        "steps.moves",
        F.array("before"),
        lambda acc, next_state: F.array_append(acc, next_state[F.element_at(acc, -1)]),
    )
    zipped = F.arrays_zip(
        F.col("steps.index").alias("index"),
        "path",
        F.slice("path", 2, F.size("path")).alias("next"),
    )
    exploded = (
        blocks_with_state.withColumn("path", path)
        .select("at", "final", F.inline(zipped))
        .dropna(subset="index")
    )
    return exploded.select(
        _turn_key(conv_id, F.col("index")), "path", "next", "final"
    ).toDF("at", "before", "after", "final")


def _build_segments(
    template: ChatTemplate, turn: Column, is_first_turn: Column
) -> Column:
    def build_segment(kind: str) -> Column:
        is_content = kind in ("role", "text")
        text = (
            template.escape(F.coalesce(turn[kind], F.lit("")))
            if is_content
            else F.lit(getattr(template, kind))
        )
        loss_roles = [role for role, kinds in template.loss.items() if kind in kinds]
        loss = F.coalesce(turn["role"].isin(loss_roles), F.lit(False))
        return F.struct(
            F.lit(kind).alias("kind"), text.alias("text"), loss.alias("loss")
        )

    segments = F.array(
        *map(build_segment, ("open_turn", "role", "open_text", "text", "close_turn"))
    )
    return F.concat(
        F.when(is_first_turn, F.array(build_segment("open_chat"))).otherwise(F.array()),
        segments,
    )
