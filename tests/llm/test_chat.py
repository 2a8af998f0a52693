"""Tests for chat formatting. All conversations defined here are synthetic."""

import random
from dataclasses import replace

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import create_corpus_df, add_conflicting_columns
from tests.sessions import get_query_plan
from tickloom.llm.chat import DEFAULT_TEMPLATE, Role, format_chats

SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
    }
)
TAGGED_TEMPLATE = replace(
    DEFAULT_TEMPLATE,
    roles={
        name: Role(f"<|start|>{name}\n", role.loss)
        for name, role in DEFAULT_TEMPLATE.roles.items()
    },
    opener="<|start|>",
    closer="<|end|>",
    closer_in_loss=True,
)


def format_chat_rows(spark, rows, *args, **kwargs):
    parts = format_chats(
        add_conflicting_columns(create_corpus_df(spark, rows, SCHEMA)), *args, **kwargs
    )
    return parts.orderBy("conv_id", "part")


def test_segments_match_template(spark):
    rows = [(1, 1, "assistant", "a </turn>"), (1, 0, "user", "\\###")]
    assert format_chat_rows(spark, rows).first().segments == [
        ("### User: ", False),
        ("\\0\\1", False),
        ("</turn>\n", False),
        ("### Assistant: ", False),
        ("a \\2", True),
        ("</turn>\n", False),
    ]
    assert format_chat_rows(spark, rows, TAGGED_TEMPLATE).first().segments[-2:] == [
        ("a </turn>", True),
        ("<|end|>\n", True),
    ]


@pytest.mark.parametrize("template", [DEFAULT_TEMPLATE, TAGGED_TEMPLATE])
def test_adversarial_texts_and_roles_round_trip(spark, template):
    rng = random.Random(1)
    fragments = [
        *"\\#012()\né",
        "###",
        "</turn>",
        "</turn",
        "### Assistant: ",
        "<|end|>",
        "<|start|>",
        "<|",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(9))) for _ in range(600)]
    turns = [
        (rng.choice(["user", "assistant", rng.choice(texts)]), text) for text in texts
    ]
    parts = format_chat_rows(
        spark, [(1, i, *turn) for i, turn in enumerate(turns)], template, part_turns=50
    )
    loss_text = F.array_join(
        F.filter("segments", lambda segment: segment.loss).text, ""
    )
    parsed = parts.select(
        template.read_turns(F.array_join("segments.text", "")),
        template.unescape(loss_text),
    ).collect()
    assert [tuple(turn) for part in parsed for turn in part[0]] == turns
    suffix = "<|end|>\n" if template.closer_in_loss else ""
    assert "".join(part[1] for part in parsed) == "".join(
        text + suffix for role, text in turns if role == "assistant"
    )


@pytest.mark.parametrize("part_turns", [1, 2, 256])
def test_state_machine_validation_is_independent_of_part_size(spark, part_turns):
    cases = {
        "system user assistant tool assistant user assistant": ("answered", None, True),
        "user assistant user": ("asked", None, False),
        "assistant user assistant": (None, 0, False),
        "user assistant user assistant system user assistant": (None, 4, False),
        "user assistant user user user assistant": (None, 3, False),
        "user narrator": (None, 1, False),
    }
    rows = [
        (conv_id, turn, role, "x")
        for conv_id, roles in enumerate(cases)
        for turn, role in enumerate(roles.split())
    ]
    parts = format_chat_rows(spark, rows, part_turns=part_turns).groupBy("conv_id")
    validation_df = parts.agg(
        F.max_by("state", "part"), F.sum("bad_turn"), F.max_by("is_final", "part")
    )
    assert [row[1:] for row in validation_df.orderBy("conv_id").collect()] == list(
        cases.values()
    )


def test_edge_case_rows_are_preserved_in_deterministic_order(spark):
    long_text = "#" * 1_000_000
    rows = [
        (None, 0, "user", "b"),
        (None, 0, "user", "b"),
        (None, 0, "user", long_text),
        (None, None, None, None),
    ]
    parsed_df = format_chat_rows(spark, rows).select(
        DEFAULT_TEMPLATE.read_turns(F.array_join("segments.text", ""))
    )
    turns = [tuple(turn) for part in parsed_df.collect() for turn in part[0]]
    assert turns == [("", ""), ("user", long_text), ("user", "b"), ("user", "b")]
    assert format_chat_rows(spark, []).collect() == []


@pytest.mark.parametrize(
    "change",
    [
        {"closer": "##"},
        {"closer": "\\end"},
        {"opener": "<start>"},
        {"transitions": {"start": {"user": "nowhere"}}},
        {"roles": {**DEFAULT_TEMPLATE.roles, "tool": Role("### ")}},
    ],
)
def test_rejects_ambiguous_template(change):
    with pytest.raises(ValueError):
        replace(DEFAULT_TEMPLATE, **change)


def test_query_plan_has_no_python_udfs(spark, small_dir):
    plan = get_query_plan(
        format_chats(spark.read.parquet(f"{small_dir}/conversations.parquet"))
    )
    assert not any(node in plan for node in ("Python", "Arrow", "Pandas"))
