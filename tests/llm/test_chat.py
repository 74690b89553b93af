"""Tests for chat formatting. All chat turns are synthetic."""

from __future__ import annotations

import random
from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from playmart.llm.chat import ChatTemplate, format_and_audit, format_conversations
from playmart.operators.frames import create_local_df
from tests.comparing import to_multiset, to_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_text,
    uses_python_udf,
    stored_rows,
    add_conflicting_columns,
)

TAGGED_TEMPLATE = ChatTemplate(
    {"assistant": ("<|bot|>", "<|end|>")}, ("<|name|>", "<|says|>", "<|done|>")
)


def turns(spark, rows):
    return add_conflicting_columns(
        create_local_df(
            spark, rows, "conv_id long, turn long, role string, text string"
        )
    )


def expected_audit(rows):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    for conv_id, messages in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(messages))
        assistant_text = "".join(
            text for *_, role, text in sorted(messages) if role == "assistant"
        )
        yield conv_id, len(messages), sha256(transcript.encode()).hexdigest(), len(
            assistant_text
        ), sha256(assistant_text.encode()).hexdigest()


def test_only_conflicting_content_is_escaped(spark):
    rows = [
        (1, 2, "assistant", "é</s>[INST]"),
        (1, 0, "system", r"a\b <c>"),
        (1, 1, "user", r"<\s>"),
        (1, 3, "x", ""),
    ]
    [row] = format_conversations(turns(spark, rows)).collect()
    assert (
        row.formatted
        == r"[SYS]a\b <c>[/SYS][INST]<\\s>[/INST]<s>é<\/s>[\INST]</s>[ROLE]x[TEXT][/ROLE]"
    )
    assert [row.formatted[start:end] for start, end in row.loss_spans] == [
        r"é<\/s>[\INST]"
    ]


@pytest.mark.parametrize("template", [ChatTemplate(), TAGGED_TEMPLATE])
def test_adversarial_and_edge_case_turns_round_trip(spark, template):
    rng = random.Random(1)
    fragments = [
        *template.controls,
        *(part for control in template.controls for part in (control[0], control[1:])),
        *"\\\\\\\n$🙂",
    ]

    def generate_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randrange(8)))

    rows = [
        (
            n % 40,
            n,
            rng.choice(["user", "assistant", "system", generate_adversarial_text()]),
            generate_adversarial_text(),
        )
        for n in range(1500)
    ]
    rows += [
        (100, turn, "assistant", text)
        for turn, text in enumerate([*EDGE_CASE_TEXTS, generate_text(1, 100_000)], -3)
    ]
    rows += [
        (101, None, "user", "last"),
        (101, 1, None, "b"),
        (101, 1, None, "a"),
        (101, 1, None, "a"),
    ]
    rows += [
        (None, 0, "user", "no id"),
        *(
            (102, turn or None, "assistant", generate_adversarial_text())
            for turn in range(-300, 500)
        ),
    ]
    audit_df = format_and_audit(turns(spark, rows), template, turns_per_part=64)
    assert not uses_python_udf(audit_df)
    assert to_multiset([row[:-1] for row in to_tuples(audit_df)]) == to_multiset(
        list(expected_audit(rows))
    )


def test_concatenated_parts_match_full_conversation(spark):
    turns_df = turns(
        spark, [(1, turn, "assistant", str(turn)) for turn in range(-5, 25)]
    )
    parts = format_conversations(turns_df, turns_per_part=10).orderBy("part").collect()
    assert [len(part.loss_spans) for part in parts] == [5, 10, 10, 5]
    assert (
        "".join(part.formatted for part in parts)
        == format_conversations(turns_df).first().formatted
    )


def test_parse_returns_null_for_malformed_input(spark):
    malformed_df = create_local_df(
        spark,
        zip(["[INST]open", "<s>a</s>stray", "[INST]a</s>", "<s><s>a</s>"]),
        "text string",
    )
    assert (
        to_tuples(
            malformed_df.select(ChatTemplate().parse(F.col("text")).alias("turns"))
        )
        == [(None,)] * 4
    )


def test_rejects_overlapping_control_strings():
    with pytest.raises(ValueError, match="overlap"):
        ChatTemplate({"assistant": ("<<a>>", "</a>")})


def test_empty_input(spark):
    assert format_and_audit(turns(spark, [])).collect() == []


def test_conversations_table_audit_matches_reference(spark, small_dir):
    rows = stored_rows(small_dir, "conversations", "conv_id", "turn", "role", "text")
    assert to_multiset(
        [row[:-1] for row in to_tuples(format_and_audit(turns(spark, rows)))]
    ) == to_multiset(list(expected_audit(rows)))
