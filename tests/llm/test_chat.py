"""Chat formatting: texts and loss spans read back exactly, turn order is checked."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from examflow.llm import chat

SCHEMA = "conv_id long, turn long, role string, text string"


def _formatted(spark, rows):
    out = chat.format_conversations(spark.createDataFrame(rows, SCHEMA))
    out = out.withColumn("back", chat.read_turns(F.col("formatted"))).withColumn("learnt", chat.learnt_text(F.col("segments")))
    return {r.conv_id: r for r in out.collect()}


def test_format_of_a_plain_conversation(spark):
    # Chat turns made up for the test.
    row = _formatted(spark, [(1, 2, "assistant", "Hi."), (1, 0, "system", "Be kind."), (1, 1, "user", "Hello")])[1]
    assert row.formatted == "[SYS] Be kind. [/SYS][INST] Hello [/INST] Hi.</s>"
    assert row.valid_order
    assert [s.text for s in row.segments if s.loss] == ["Hi."]


def test_any_text_reads_back(spark):
    rng = random.Random(3)
    parts = [*chat.INSTRUCT.controls, "[", "<", "/s>", "INST]", "\\", "\\\\", " ", "\n", "é", "$1", ":]", "a", ""]
    rows = []
    for conv in range(150):
        for turn in range(rng.randint(1, 5)):
            # Random strings of markers, made up for the test.
            text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 8)))
            role = rng.choice(["user", "assistant", "system", "tool", "[:]", "", None])
            rows.append((conv, turn, role, rng.choice([text, text, text, None])))
    got = _formatted(spark, rows)
    for conv, row in got.items():
        turns = [(r[2] or "", r[3] or "") for r in rows if r[0] == conv]
        assert [tuple(t) for t in row.back] == turns
        assert row.learnt == "".join(text for role, text in turns if role == "assistant")


@pytest.mark.parametrize(
    ("roles", "valid"),
    [
        (["user", "assistant", "user"], True),
        (["system", "user", "assistant"], True),
        (["assistant", "user"], False),
        (["user", "user"], False),
        (["user", "assistant", "system"], False),
        (["tool"], False),
        ([None, "user"], False),
    ],
)
def test_turn_order(spark, roles, valid):
    assert _formatted(spark, [(1, i, r, "x") for i, r in enumerate(roles)])[1].valid_order is valid


def test_odd_rows(spark):
    rows = [(1, 0, "user", "b"), (1, 0, "user", "a"), (1, 0, "user", "a"), (1, None, "user", "first"), (2, 0, "assistant", "long " * 200_000)]
    got = _formatted(spark, rows)
    assert [t.text for t in got[1].back] == ["first", "a", "a", "b"]
    assert got[2].learnt == "long " * 200_000
    assert _formatted(spark, []) == {}


def test_markers_that_cannot_be_escaped_are_refused():
    with pytest.raises(ValueError):
        chat.ChatTemplate(roles={}, follows={}, controls=("[[x",), other=("[[x", "[[x", "[[x"))
