"""Tests for chat template formatting. All conversations are synthetic."""

import hashlib

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from sievelab.llm.chat import (
    format_conversations,
    compute_conversation_digests,
    parse_tagged,
    render_parts,
    tagged,
    unescape,
)
from sievelab.runtime import create_small_table
from tests.support import rows

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
ADVERSARIAL_FRAGMENTS = st.lists(
    st.sampled_from(
        ["<turn>", "</turn>", "<text>", "\\", "<", "turn>", "\n", "a", ""]
    )
)
MESSAGES = st.lists(
    st.tuples(
        st.sampled_from(["user", "assistant", "<text>"]),
        ADVERSARIAL_FRAGMENTS.map("".join),
    ),
    min_size=1,
)


def get_loss_texts(part: dict) -> list[str]:
    return [
        part["text"][turn["text_start"] : turn["text_end"]]
        for turn in part["turns"]
        if turn["loss"]
    ]


def sha256_hex(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@given(MESSAGES)
def test_messages_with_control_strings_round_trip(messages):
    (part,) = render_parts(tagged, messages, ["assistant"])
    assert parse_tagged(part["text"]) == messages
    assert [part["text"][turn["start"] : turn["end"]] for turn in part["turns"]] == [
        tagged([m]) for m in messages
    ]
    assert list(map(unescape, get_loss_texts(part))) == [
        text for role, text in messages if role == "assistant"
    ]


def test_finds_spans_when_template_adds_preamble_and_transforms_text():
    def uppercase_template(messages):
        return "<s>" + "".join(
            f"[{n}] {role}: {text.strip().upper()} END\n"
            for n, (role, text) in enumerate(messages)
        )

    (part,) = render_parts(
        uppercase_template,
        [("user", "assistant: end"), ("assistant", " end ")],
        ["assistant"],
    )
    assert (get_loss_texts(part), part["rewrites_history"]) == (["END"], False)
    assert (
        part["text"][: part["turns"][1]["text_start"]]
        == "<s>[0] user: ASSISTANT: END END\n[1] assistant: "
    )


def test_template_that_drops_earlier_reasoning_starts_new_example(spark):
    def drop_reasoning_template(messages):
        texts = [text.rpartition("|")[2] for _, text in messages[:-1]] + [
            messages[-1][1]
        ]
        return "".join(f"{role[0]}:{text};" for (role, _), text in zip(messages, texts))

    records = [
        (1, 0, "user", "q"),
        (1, 1, "assistant", "hm|x"),
        (1, 2, "user", "r"),
        (1, 3, "assistant", "so|y"),
    ]
    parts = (
        format_conversations(
            create_small_table(spark, records, TURN_SCHEMA), drop_reasoning_template
        )
        .toArrow()
        .sort_by("first_turn")
    )
    result = [
        (
            part["first_turn"],
            part["rewrites_history"],
            part["text"],
            get_loss_texts(part),
        )
        for part in parts.to_pylist()
    ]
    assert result == [
        (0, False, "u:q;a:hm|x;", ["hm|x"]),
        (2, True, "u:q;a:x;u:r;a:so|y;", ["so|y"]),
    ]


def test_history_dependent_template_receives_all_turns_of_long_conversation(spark):
    def numbered_template(messages):
        return "".join(
            f"[{n} {messages[0][1]}] {role}: {text}\n"
            for n, (role, text) in enumerate(messages)
        )

    messages = [
        (["user", "assistant"][turn % 2], f"line {turn}") for turn in range(150)
    ]
    turns = create_small_table(
        spark,
        [(1, turn, *message) for turn, message in enumerate(messages)],
        TURN_SCHEMA,
    )
    parts = (
        format_conversations(turns, numbered_template)
        .toArrow()
        .sort_by("first_turn")
        .to_pylist()
    )
    assert "".join(part["text"] for part in parts) == numbered_template(messages)
    assert [text for part in parts for text in get_loss_texts(part)] == [
        text for _, text in messages[1::2]
    ]


def test_late_rewrite_of_early_turn_emits_example_with_full_history(spark):
    def retraction_template(messages):
        retracted = {text for role, text in messages if role == "retract"}
        return "".join(
            f"{role}:{text};"
            for role, text in messages
            if role == "retract" or text not in retracted
        )

    messages = [("user", f"line {turn}") for turn in range(100)] + [
        ("retract", "line 3"),
        ("retract", "line 99"),
    ]
    turns = create_small_table(
        spark,
        [(1, turn, *message) for turn, message in enumerate(messages)],
        TURN_SCHEMA,
    )
    result = rows(
        format_conversations(turns, retraction_template).select(
            "first_turn", "rewrites_history", "text"
        )
    )
    assert result == [
        (0, False, retraction_template(messages[:100])),
        (100, True, retraction_template(messages[:101])),
        (101, True, retraction_template(messages)),
    ]
    with pytest.raises(PythonException, match="not turn_local"):
        format_conversations(turns, retraction_template, turn_local=True).collect()


def test_long_conversation_renders_same_text_across_multiple_partitions(
    spark, like_a_cluster
):
    messages = [
        (["user", "assistant"][turn % 2], f"line {turn}\\") for turn in range(1000)
    ]
    turns = create_small_table(
        spark,
        [(7, turn, *message) for turn, message in enumerate(messages)][::-1],
        TURN_SCHEMA,
    )
    parts = format_conversations(turns)
    result = rows(parts.select("first_turn", "text", F.spark_partition_id()))
    assert "".join(text for _, text, _ in result) == tagged(messages)
    assert [first_turn for first_turn, _, _ in result] == list(
        range(0, 1000, 64)
    ) and len({partition_id for *_, partition_id in result}) > 3
    assert compute_conversation_digests(parts).first().loss_sha256 == sha256_hex(
        "".join(text for _, text in messages[1::2])
    )


def test_handles_nulls_ties_duplicates_and_conflicting_columns(spark):
    long_text = "é" * 1_000_000
    records = [
        (1, None, "user", "last"),
        (1, 5, "user", "b"),
        (1, 5, "assistant", long_text),
        (1, 5, "user", "b"),
    ]
    records += [(1, 0, None, None), (None, 0, "assistant", None)]
    turns = create_small_table(spark, records, TURN_SCHEMA).withColumns(
        {name: F.lit(0) for name in ("position", "window", "digest")}
    )
    expected_text = f"\n\nassistant\n{long_text}\nuser\nb\nuser\nb\nuser\nlast\n"
    assert rows(
        compute_conversation_digests(format_conversations(turns)).drop(
            "formatted_chars"
        )
    ) == [
        (None, 1, sha256_hex("assistant\n\n"), 0, sha256_hex("")),
        (1, 5, sha256_hex(expected_text), len(long_text), sha256_hex(long_text)),
    ]
    assert compute_conversation_digests(format_conversations(turns.limit(0))).isEmpty()
