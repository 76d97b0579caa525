"""Tests for folding chat events into messages and rendering them. All turns are synthetic."""

from __future__ import annotations

import random

import pytest
from pyspark.sql.functions import col, lit

from candlewick.frames import create_report_frame
from candlewick.llm.chat import (
    EVENT_KINDS,
    ChatTemplate,
    fold_events,
    format_chats,
    extract_masked_texts,
    render_conversations,
)
from candlewick.operators.skew import MAX_KEY_ROWS_SETTING
from tests.llm.corpus import EDGE_CASE_TEXTS

EVENT_SCHEMA = (
    "conv_id long, message long, sequence long, kind string, role string, text string"
)
MESSAGE_SCHEMA = "conv_id long, message long, role string, text string"
TEMPLATE = ChatTemplate()


def reference_fold(events) -> set[tuple]:
    roles, texts = {}, {}
    for conv_id, message_id, _, kind, role, text in events:
        key = conv_id, message_id
        if kind not in EVENT_KINDS:
            continue
        roles[key] = roles.get(key, "") if role is None else role
        if kind != "delta":
            texts[key] = None if kind == "delete" else text or ""
        elif texts.setdefault(key, "") is not None:
            texts[key] += text or ""
    return {(*key, roles[key], text) for key, text in texts.items() if text is not None}


def test_fold_events_matches_sequential_replay(spark, uses_python):
    rng = random.Random(0)
    kinds = [*EVENT_KINDS, *["delta"] * 6, "typing", None]
    roles = ["user", "assistant", None, None]
    events = [
        (rng.choice([None, *range(20)]), rng.choice([None, *range(8)]), sequence)
        + (rng.choice(kinds), rng.choice(roles), rng.choice(EDGE_CASE_TEXTS))
        for sequence in range(1500)
    ]
    delivered_events = rng.sample(events + events[::3], k=2000)
    conflicting_cols = {"log": lit(1), "standing": lit(2)}
    events_df = create_report_frame(spark, delivered_events, EVENT_SCHEMA).withColumns(
        conflicting_cols
    )
    messages_df = fold_events(events_df)
    rows = messages_df.collect()
    assert set(rows) == reference_fold(events) and len(rows) == len(set(rows))
    assert not uses_python(render_conversations(messages_df))


def test_tied_and_null_sequences_are_ordered_deterministically(spark):
    events = [
        (5, "delta", "b"),
        (5, "delta", "a"),
        (5, "edit", "x"),
        (None, "delta", "lost"),
    ]
    events_df = create_report_frame(
        spark, [(1, 1, n, kind, "user", text) for n, kind, text in events], EVENT_SCHEMA
    )
    assert fold_events(events_df).first().text == "xab"


def test_template_delimits_turns_and_escapes_only_control_strings(spark):
    rows = [
        (1, 2, "assistant", "</s>[INST] ok"),
        (1, 1, "user", "é < b [c] \\n<|im_end|>"),
    ]
    (row,) = render_conversations(
        create_report_frame(spark, rows, MESSAGE_SCHEMA)
    ).collect()
    assert row.formatted == (
        "<|im_start|>user<|im_sep|>é < b [c] \\n<\\|im_end|><|im_end|>"
        "<|im_start|>assistant<|im_sep|><\\/s>[\\INST] ok<|im_end|>"
    )
    ((start, length),) = row.loss_spans
    assert row.formatted.encode()[start : start + length] == b"<\\/s>[\\INST] ok"


def test_adversarial_turns_round_trip(spark):
    rng = random.Random(1)
    fragments = [
        *TEMPLATE.controls,
        *(c[1:] for c in TEMPLATE.controls),
        *"<<[\\\\\n$😀",
        "assistant",
    ]

    def make_adversarial_text(count: int) -> str:
        return "".join(rng.choices(fragments, k=count))

    turns = [
        (
            rng.choice(["assistant", make_adversarial_text(2), ""]),
            make_adversarial_text(n % 12),
        )
        for n in range(600)
    ]
    turns.append(("assistant", "<" + "\\" * 200_000 + "s>" + "long " * 200_000))
    messages_df = create_report_frame(
        spark, [(n % 7, n, *turn) for n, turn in enumerate(turns)], MESSAGE_SCHEMA
    )
    formatted = col("formatted")
    parsed_df = render_conversations(messages_df).select(
        "conv_id",
        TEMPLATE.parse(formatted),
        extract_masked_texts(formatted, col("loss_spans"), TEMPLATE),
    )
    rows = parsed_df.collect()
    assert len(rows) == 7
    for conv_id, parsed, masked in rows:
        assert parsed == turns[conv_id::7]
        assert masked == [
            text for role, text in turns[conv_id::7] if role == "assistant"
        ]


def test_long_conversation_parts_concatenate_to_unsplit_output(
    spark, setting, uses_python
):
    events = [(None, n, n, "create", "assistant", f"turn {n}") for n in range(95)]
    unsplit = format_chats(create_report_frame(spark, events, EVENT_SCHEMA)).first()
    setting(MAX_KEY_ROWS_SETTING, 10)
    parts_df = format_chats(
        create_report_frame(spark, events, EVENT_SCHEMA), part_bytes=500
    )
    masked = extract_masked_texts(col("formatted"), col("loss_spans"), TEMPLATE)
    rows = parts_df.withColumn("masked", masked).orderBy("part").collect()
    assert (
        len(rows) == 10 and "".join(row.formatted for row in rows) == unsplit.formatted
    )
    assert [text for row in rows for text in row.masked] == [
        event[-1] for event in events
    ]
    assert unsplit.is_last and [row.is_last for row in rows] == [False] * 9 + [True]
    assert not uses_python(parts_df)


def test_format_chats_uses_a_single_shuffle(spark, capsys):
    events = [(n % 3, n, n, "create", "user", "hello") for n in range(9)]
    format_chats(create_report_frame(spark, events, EVENT_SCHEMA)).explain("formatted")
    assert capsys.readouterr().out.count(") Exchange\n") == 1


def test_empty_log_returns_no_conversations(spark):
    assert format_chats(create_report_frame(spark, [], EVENT_SCHEMA)).collect() == []


def test_template_rejects_unescapable_markers():
    with pytest.raises(ValueError, match="Control strings"):
        ChatTemplate(opening="<<SYS>>")
