"""Format conversations for training using only built-in Spark functions.

A declarative template defines each role's delimiters, which text contributes to the loss, and
a finite-state machine of the allowed role order.

Conversations are split into parts that each cover a bounded range of turns. The state machine is
evaluated on each part from every start state, and the resulting transitions are then composed, so
even a conversation that dominates the table is validated and formatted across many tasks.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

VALID = "valid"
UNFINISHED = "unfinished"
OUT_OF_ORDER = "out_of_order"
_ESCAPE = "\\"


@dataclass(frozen=True)
class RoleStyle:
    """A role's delimiters, and whether its text and closing delimiter contribute to the loss."""

    opening: str
    closing: str
    loss: bool = False
    closing_loss: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """Turn delimiters and the allowed role order for a chat format.

    ``transitions`` maps each state to its allowed roles and their next states. The first state is
    the initial state, and ``final`` holds the accepting states. A role without a style is
    formatted as ``other[0]``, its name, ``other[1]``, its text, ``other[2]``.
    """

    styles: Mapping[str, RoleStyle]
    transitions: Mapping[str, Mapping[str, str]]
    final: frozenset[str]
    other: tuple[str, str, str] = ("[ROLE]", "[TEXT]", "[/TEXT]")

    def __post_init__(self) -> None:
        edges = [
            edge for allowed in self.transitions.values() for edge in allowed.items()
        ]
        if not edges or any(
            role not in self.styles or state not in self.transitions
            for role, state in edges
        ):
            raise ValueError(
                "the transitions must lead by the template's roles to its states"
            )
        if len(
            {self.other[0], *(style.opening for style in self.styles.values())}
        ) <= len(self.styles):
            raise ValueError("each role needs an opening of its own")
        for delimiter in self.controls:
            suffixes = tuple(delimiter[start:] for start in range(1, len(delimiter)))
            overlaps = (
                other.startswith(suffixes) or delimiter != other and delimiter in other
                for other in self.controls
            )
            if len(delimiter) < 2 or _ESCAPE in delimiter or any(overlaps):
                raise ValueError(
                    f"{delimiter!r} is too short, holds a backslash or overlaps a control string"
                )

    @property
    def controls(self) -> list[str]:
        """All distinct turn delimiters (control strings), sorted."""
        delimiters = (
            delimiter
            for style in self.styles.values()
            for delimiter in (style.opening, style.closing)
        )
        return sorted({*self.other, *delimiters})


INSTRUCT_TEMPLATE = ChatTemplate(
    styles={
        "system": RoleStyle("[SYSTEM]", "[/SYSTEM]"),
        "user": RoleStyle("[INST]", "[/INST]"),
        "assistant": RoleStyle("[ANSWER]", "</s>", loss=True),
    },
    transitions={
        "start": {"system": "instructed", "user": "asked"},
        "instructed": {"user": "asked"},
        "asked": {"assistant": "answered"},
        "answered": {"user": "asked"},
    },
    final=frozenset({"answered"}),
)


def format_parts(
    turns: DataFrame, template: ChatTemplate = INSTRUCT_TEMPLATE, part_turns: int = 1024
) -> DataFrame:
    """Format (``conv_id``, ``turn``, ``role``, ``text``) rows into one row per ``part_turns`` turn numbers.

    Each output row has ``conv_id``, a zero-based ``part`` index, the conversation's number of ``parts``
    and its ``status``, and ``segments``: the formatted text as an array of (``text``, ``loss``).

    Every input row is formatted as a turn, including duplicates. The status is ``out_of_order`` if the
    state machine rejects a role, ``unfinished`` if it ends in a non-final state, and ``valid`` otherwise.
    Turns are sorted by number (nulls first), then role, then text. A null text or role is treated as
    empty, and rows with a null ``conv_id`` form one conversation. Texts are never truncated, other
    columns are ignored, and an empty input produces an empty result.
    """
    # Struct fields compare null-safely, so the join can reuse the aggregation's shuffle.
    grouped = turns.select(
        F.expr(f"struct(conv_id, bigint(turn) div {part_turns} AS stretch) AS key"),
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    ).groupBy("key")
    turns_by_part = grouped.agg(
        F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns")
    )
    roles_by_part = grouped.agg(
        F.sort_array(F.collect_list(F.struct("turn", "role")))["role"].alias("roles")
    )
    parts = turns_by_part.join(_validate_role_order(roles_by_part, template), "key")
    segments = F.flatten(
        F.transform(
            "turns", lambda turn: _turn_segments(turn["role"], turn["text"], template)
        )
    )
    return parts.select(
        "conv_id", "part", "parts", "status", segments.alias("segments")
    )


def format_conversations(
    turns: DataFrame, template: ChatTemplate = INSTRUCT_TEMPLATE, part_turns: int = 1024
) -> DataFrame:
    """Return one row per conversation with ``conv_id``, ``status``, ``segments`` and ``text``.

    Merges the output of :func:`format_parts`. Only multi-part conversations are shuffled again.
    Each conversation must fit in one row.
    """
    parts = format_parts(turns, template, part_turns)
    merged_segments = F.flatten(
        F.sort_array(F.collect_list(F.struct("part", "segments")))["segments"]
    )
    multi_part = (
        parts.filter("parts > 1").groupBy("conv_id", "status").agg(merged_segments)
    )
    conversations = (
        parts.filter("parts = 1")
        .select("conv_id", "status", "segments")
        .union(multi_part)
    )
    return conversations.withColumn("text", F.array_join("segments.text", ""))


def escape(text: Column, template: ChatTemplate = INSTRUCT_TEMPLATE) -> Column:
    """Double each backslash, then escape each delimiter with a backslash after its first character."""
    replacements = [
        (_ESCAPE, 2 * _ESCAPE),
        *(
            (delimiter, delimiter[0] + _ESCAPE + delimiter[1:])
            for delimiter in template.controls
        ),
    ]
    return reduce(
        lambda acc, replacement: F.replace(acc, *map(F.lit, replacement)),
        replacements,
        text,
    )


def unescape(text: Column) -> Column:
    """Remove the escaping added by :func:`escape`."""
    return F.when(
        text.contains(_ESCAPE), F.regexp_replace(text, r"(?s)\\(.)", "$1")
    ).otherwise(text)


def parse(formatted: Column, template: ChatTemplate = INSTRUCT_TEMPLATE) -> Column:
    """Parse a formatted conversation back into an array of (``role``, ``text``) structs."""
    role_prefix, text_prefix, text_suffix = template.other
    opening_pattern = "|".join(
        map(
            re.escape,
            (role_prefix, *(style.opening for style in template.styles.values())),
        )
    )

    def make_turn(role: Column, text: Column) -> Column:
        return F.struct(role.alias("role"), text.alias("text"))

    def strip_delimiters(raw_turn: Column, opening: str, closing: str) -> Column:
        return raw_turn.substr(
            F.lit(len(opening) + 1), F.length(raw_turn) - len(opening) - len(closing)
        )

    def parse_turn(raw_turn: Column) -> Column:
        body = strip_delimiters(raw_turn, role_prefix, text_suffix)
        parsed_turn = make_turn(
            unescape(F.substring_index(body, text_prefix, 1)),
            F.substring_index(body, text_prefix, -1),
        )
        for role, style in template.styles.items():
            styled_turn = make_turn(
                F.lit(role), strip_delimiters(raw_turn, style.opening, style.closing)
            )
            parsed_turn = F.when(
                raw_turn.startswith(style.opening), styled_turn
            ).otherwise(parsed_turn)
        return parsed_turn

    escaped_turns = F.transform(
        F.filter(
            F.split(formatted, f"(?={opening_pattern})"),
            lambda raw_turn: raw_turn != "",
        ),
        parse_turn,
    )
    return F.transform(
        escaped_turns, lambda turn: make_turn(turn["role"], unescape(turn["text"]))
    )


def _validate_role_order(parts: DataFrame, template: ChatTemplate) -> DataFrame:
    """Run the state machine over each part's ``roles`` and number the parts of each conversation."""
    states = list(template.transitions)
    reject_state = len(states)

    def get_next_states(role: str) -> Column:
        transitions = (*template.transitions.values(), {})
        return F.lit(
            [
                states.index(allowed[role]) if role in allowed else reject_state
                for allowed in transitions
            ]
        )

    transition_table = F.create_map(
        *(
            entry
            for role in template.styles
            for entry in (F.lit(role), get_next_states(role))
        )
    )

    def get_end_state(start_state: Column) -> Column:
        return F.aggregate(
            "roles",
            start_state,
            lambda state, role: F.coalesce(
                transition_table[role][state], F.lit(reject_state)
            ),
        )

    part_transitions = F.struct(
        "key",
        F.transform(F.lit(list(range(reject_state + 1))), get_end_state).alias("moves"),
    )
    transition_chains = parts.groupBy("key.conv_id").agg(
        F.sort_array(F.collect_list(part_transitions)).alias("chain")
    )
    end_state = F.aggregate("chain", F.lit(0), lambda state, part: part["moves"][state])
    statuses = F.lit(
        [
            *(VALID if state in template.final else UNFINISHED for state in states),
            OUT_OF_ORDER,
        ]
    )
    validated = transition_chains.select(
        "conv_id",
        "chain.key",
        F.size("chain").alias("parts"),
        statuses[end_state].alias("status"),
    )
    return validated.select(
        "conv_id", "parts", "status", F.posexplode("key").alias("part", "key")
    )


def _turn_segments(role: Column, text: Column, template: ChatTemplate) -> Column:
    """Build a turn's opening, text and closing segments with their loss flags."""
    role_prefix, text_prefix, text_suffix = template.other

    def lookup_style(field: str, default: Column) -> Column:
        entries = (
            entry
            for name, style in template.styles.items()
            for entry in (name, getattr(style, field))
        )
        return F.coalesce(F.create_map(*map(F.lit, entries))[role], default)

    segments = (
        (
            lookup_style(
                "opening",
                F.concat(
                    F.lit(role_prefix), escape(role, template), F.lit(text_prefix)
                ),
            ),
            F.lit(False),
        ),
        (escape(text, template), lookup_style("loss", F.lit(False))),
        (
            lookup_style("closing", F.lit(text_suffix)),
            lookup_style("closing_loss", F.lit(False)),
        ),
    )
    return F.array(
        *(
            F.struct(segment.alias("text"), loss.alias("loss"))
            for segment, loss in segments
        )
    )
