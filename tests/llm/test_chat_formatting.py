"""Formatted conversations must read back exactly, whatever their texts hold. All turns are made up for these tests."""

from __future__ import annotations

import hashlib

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from listwarden.llm.chat_formatting import INSTRUCTIONS, format_turns, read_back

SCHEMA = "conv_id long, turn int, role string, text string"
pieces = st.lists(st.sampled_from([*INSTRUCTIONS.controls, "\\", "<", "[", "/", "s>", " ", "\n", "é🙂", "word"]), max_size=12).map("".join)


@given(st.lists(st.tuples(st.sampled_from(["system", "user", "assistant", "tool", "", "[/ROLE]"]), pieces), max_size=6))
def test_any_turns_read_back(turns):
    segments = [s for role, text in turns for s in INSTRUCTIONS.segments(role, text)]
    formatted = "".join(s["text"] for s in segments)
    assert list(INSTRUCTIONS.turns(formatted)) == turns
    learned = [INSTRUCTIONS.unescape(s["text"]) for s in segments if s["loss"]]
    assert learned == [text for role, text in turns if role == "assistant"]


@given(pieces)
def test_escaped_text_holds_no_control_string(text):
    escaped = INSTRUCTIONS.escape(text)
    assert not any(c in escaped for c in INSTRUCTIONS.controls)
    assert INSTRUCTIONS.unescape(escaped) == text


def test_roles_out_of_order_are_named(spark):
    turns = [(1, 0, "system", "a"), (1, 1, "user", "b"), (1, 2, "assistant", "c"), (1, 3, "user", "d"),
             (2, 0, "assistant", "a"), (2, 1, "user", "b"), (2, 2, "user", "c"), (2, 3, "system", "d"), (3, 0, "tool", "a"), (3, 1, None, "b")]
    found = {(r.conv_id, r.turn): r.fault for r in format_turns(spark.createDataFrame(turns, SCHEMA)).collect()}
    assert {k: v for k, v in found.items() if v} == {
        (2, 0): "assistant after start", (2, 2): "user after user", (2, 3): "system after user",
        (3, 0): "tool after start", (3, 1): "no role after tool"}


def test_conversations_read_back_in_order(spark, odd_texts):
    turns = [(c, t, ["user", "assistant"][t % 2], text) for c in range(40) for t, text in enumerate(odd_texts)]
    turns += [(None, 0, None, None), (50, None, "user", "first"), (50, 1, "assistant", "</s>"), (50, 1, "assistant", "</s>")]
    turns += [(60, t, "assistant", f"{t} ") for t in range(25_000)]  # longer than a record batch
    rows = spark.createDataFrame(turns, SCHEMA).repartition(7).withColumn("fault", F.lit("other"))
    want = {}
    for conv, _, role, text in sorted(turns, key=lambda r: (r[0] or -1, -1 if r[1] is None else r[1])):
        want.setdefault(conv, []).append((role or "", text or ""))
    found = {r.conv_id: r for r in read_back(format_turns(rows)).collect()}
    assert found.keys() == want.keys()
    for conv, said in want.items():
        learned = "".join(text for role, text in said if role == "assistant")
        row = found[conv]
        assert row.n_turns == len(said)
        assert row.turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in said).encode()).hexdigest()
        assert (row.loss_chars, row.loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())


def test_no_turns(spark):
    assert read_back(format_turns(spark.createDataFrame([], SCHEMA))).collect() == []
