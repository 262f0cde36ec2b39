"""Tests for conversation format/parse round trips and role order validation.

All chat turns here are synthetic test data.
"""

from __future__ import annotations

import itertools
import random
import re
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from farelake.llm import chat
from farelake.operators.frames import literal_frame
from tests import compare
from tests.builders import values
from tests.llm.corpus import EDGE_CASE_TEXTS, with_conflicting_columns


def make_turns(spark, rows):
    return literal_frame(
        spark, rows, "conv_id BIGINT, turn BIGINT, role STRING, text STRING"
    )


def test_formats_conversation_with_loss_on_assistant_text_only(spark):
    formatted_df = chat.format_conversations(
        make_turns(spark, [(1, 1, "assistant", "Use </s>."), (1, 0, "user", "How?")])
    )
    assert not re.search("Python|Pandas|Arrow", compare.get_query_plan(formatted_df))
    (row,) = formatted_df.collect()
    assert (row.status, row.text) == (
        "valid",
        r"[INST]How?[/INST][ANSWER]Use <\/s>.</s>",
    )
    assert [segment.text for segment in row.segments if segment.loss] == [r"Use <\/s>."]


@pytest.mark.parametrize("part_turns", [2, 1024])
def test_adversarial_and_edge_case_turns_round_trip(spark, part_turns):
    rng = random.Random(0)
    fragments = [
        *chat.INSTRUCT_TEMPLATE.controls,
        "\\",
        "\\\\",
        "[",
        "<",
        "/s>",
        "INST]",
        "\n",
        "$1",
        "🙂",
        " ",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=rng.randrange(8))) for _ in range(300)),
    ]
    roles = ["user", "assistant", "assistant", "system", None, "tool", "[TEXT]\\"]
    rows = [
        (
            rng.choice([None, *range(30)]),
            rng.choice([None, *range(-3, 6)]),
            rng.choice(roles),
            text,
        )
        for text in texts
    ]
    rows += rows[-5:]

    formatted_df = chat.format_conversations(
        with_conflicting_columns(make_turns(spark, rows)), part_turns=part_turns
    )
    loss_text_col = F.array_join(
        F.filter("segments", lambda segment: segment["loss"])["text"], ""
    )
    actual = formatted_df.select(
        "conv_id", chat.parse(F.col("text")), chat.unescape(loss_text_col)
    ).collect()
    assert len(actual) == len({row[0] for row in rows})
    for conv_id, parsed_turns, loss_text in actual:
        expected_turns = sorted(
            (-99 if turn is None else turn, role or "", text or "")
            for row_conv_id, turn, role, text in rows
            if row_conv_id == conv_id
        )
        assert parsed_turns == [turn[1:] for turn in expected_turns]
        assert loss_text == "".join(
            text for _, role, text in expected_turns if role == "assistant"
        )


@pytest.mark.parametrize("part_turns", [2, 1024])
def test_state_machine_accepts_only_alternating_roles(spark, part_turns):
    role_names = {"s": "system", "u": "user", "a": "assistant", "t": "tool"}
    role_orders = [
        "".join(order)
        for length in range(1, 6)
        for order in itertools.product(role_names, repeat=length)
    ]
    rows = [
        (conv_id, turn, role_names[role], "")
        for conv_id, order in enumerate(role_orders)
        for turn, role in enumerate(order)
    ]

    def get_expected_status(order: str) -> str:
        if re.fullmatch("s?(ua)+", order):
            return chat.VALID
        return (
            chat.UNFINISHED if re.fullmatch("s?(ua)*u?", order) else chat.OUT_OF_ORDER
        )

    formatted_df = chat.format_conversations(
        make_turns(spark, rows), part_turns=part_turns
    )
    assert values(formatted_df, "conv_id", "status") == list(
        enumerate(map(get_expected_status, role_orders))
    )


def test_long_conversation_is_split_into_bounded_parts(spark):
    turns_df = spark.range(10_000).selectExpr(
        "1 AS conv_id",
        "id AS turn",
        "if(id % 2 = 0, 'user', 'assistant') AS role",
        "'x' AS text",
    )
    parts_df = chat.format_parts(turns_df, part_turns=999).withColumn(
        "turns", F.size("segments") / 3
    )
    assert values(parts_df, "part", "status", "turns") == [
        (part, "valid", 999 if part < 10 else 10) for part in range(11)
    ]


def test_empty_input_returns_no_conversations(spark):
    assert chat.format_conversations(make_turns(spark, [])).collect() == []


@pytest.mark.parametrize(
    "style",
    [
        chat.RoleStyle("[INST]", "<end>"),
        chat.RoleStyle("<a>", "]<"),
        chat.RoleStyle("#", "<end>"),
    ],
)
def test_rejects_template_that_cannot_round_trip(style):
    with pytest.raises(ValueError):
        replace(
            chat.INSTRUCT_TEMPLATE,
            styles={**chat.INSTRUCT_TEMPLATE.styles, "tool": style},
        )
