"""Tests for chat formatting. All conversations are synthetic."""

import random
from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from emberwatch.llm.chat import (
    ChatTemplate,
    audit_formatting,
    format_conversations,
    turns_to_events,
)
from emberwatch.llm.tables import SCHEMAS, read_corpus
from tests.llm.corpus import LONG_TEXT, create_df, with_conflicting_columns

EVENTS_SCHEMA = "conv_id BIGINT, turn BIGINT, message_id BIGINT, seq BIGINT, kind STRING, role STRING, text STRING"
TEMPLATE = ChatTemplate()


def compute_expected_digests(turns):
    """Return the expected audit result for each conversation. ``turns`` must already be in order."""
    conversations = defaultdict(list)
    for conv_id, _, role, text in turns:
        conversations[conv_id].append((role or "", text or ""))
    results = {}
    for conv_id, messages in conversations.items():
        full_text = "".join(f"{role}\n{text}\n" for role, text in messages)
        loss_text = "".join(text for role, text in messages if role == "assistant")
        results[conv_id] = (
            len(messages),
            sha256(full_text.encode()).hexdigest(),
            len(loss_text),
            sha256(loss_text.encode()).hexdigest(),
        )
    return results


def run_formatting_audit(parts, template=TEMPLATE):
    return {
        row.conv_id: row[1:5] for row in audit_formatting(parts, template).collect()
    }


def test_merges_deltas_edits_and_regenerations_into_final_messages(spark):
    event_rows = [
        (0, 1, "message", "user", "Helo"),
        (0, 4, "edit", None, "Hello"),
        (1, 2, "message", "assistant", "Wh"),
        (1, 3, "delta", None, "at?"),
        (1, 5, "regenerate", None, None),
        (1, 6, "delta", None, "Hi"),
        (1, 6, "delta", None, "Hi"),
        (1, 7, "typing", None, "..."),
        (1, 8, "delta", None, None),
        (1, 9, "delta", None, "!"),
        (1, 10, "delta", None, "!"),
        (2, 11, "message", "user", "oops"),
        (2, 12, "delete", None, None),
        (2, 13, "delta", None, "late"),
        (3, 14, "delta", "tool", "b"),
        (3, 14, "delta", "tool", "a"),
        (3, 14, "edit", None, "tie:"),
        (3, None, "delete", None, None),
        (3, 15, None, "nobody", "ignored"),
    ]
    random.Random(0).shuffle(event_rows)
    events = with_conflicting_columns(
        create_df(
            spark, [(1, turn, turn, *rest) for turn, *rest in event_rows], EVENTS_SCHEMA
        ),
        "part step body end",
    )
    (row,) = format_conversations(events).collect()
    assert (
        row.formatted
        == "<s>user<|text|>Hello</s><s>assistant<|text|>Hi!!</s><s>tool<|text|>tie:ab</s>"
    )
    assert row.n_turns == 3 and [
        row.formatted[start:end] for start, end in row.loss_spans
    ] == ["Hi!!"]


@pytest.mark.parametrize(
    "template",
    [TEMPLATE, ChatTemplate("<|im_start|>", "<|im_sep|>", "<|im_end|>\n", ("</s>",))],
)
def test_escapes_control_strings_in_text_and_roles(spark, template):
    rng = random.Random(0)
    fragments = [*template.controls, *"\\\\<[/s>|$\n😀", "</", "<\\/s>", "INST]"]
    roles = ["user", "assistant", f"user{template.role_end}", "\\"]
    turns = [
        (
            turn // 6,
            turn,
            rng.choice(roles),
            "".join(rng.choices(fragments, k=turn % 9)),
        )
        for turn in range(600)
    ]
    parts = format_conversations(
        turns_to_events(create_df(spark, turns, SCHEMAS["conversations"])), template
    )
    assert run_formatting_audit(parts, template) == compute_expected_digests(turns)
    for row in parts.collect():
        assert [row.formatted.count(control) for control in template.controls] == [
            6
        ] * 3 + [0] * len(template.reserved)


def test_sample_conversations_round_trip(spark, sample_dir):
    turns = read_corpus(spark, sample_dir, "conversations")
    assert run_formatting_audit(
        format_conversations(turns_to_events(turns))
    ) == compute_expected_digests(sorted(turns.collect()))


def test_handles_edge_case_rows_and_empty_input(spark):
    turns = [
        (1, -3, None, "no role"),
        (1, 0, "assistant", None),
        *[(1, 1, "assistant", "twice")] * 2,
    ]
    turns += [
        (1, 1, "user", ""),
        (1, None, "assistant", LONG_TEXT),
        (None, None, None, None),
    ]
    events = turns_to_events(
        with_conflicting_columns(
            create_df(spark, reversed(turns), SCHEMAS["conversations"]), "seq kind"
        )
    )
    assert run_formatting_audit(
        format_conversations(events)
    ) == compute_expected_digests(turns)
    assert run_formatting_audit(format_conversations(events.filter("false"))) == {}


def test_splits_long_conversation_into_parts(spark):
    turns = [
        (1, turn, ("user", "assistant")[turn % 2], f"turn {turn}")
        for turn in range(500)
    ]
    parts = format_conversations(
        turns_to_events(create_df(spark, turns, SCHEMAS["conversations"])),
        turns_per_part=20,
    )
    assert parts.agg(F.count("*"), F.max("n_turns")).first() == (25, 20)
    assert run_formatting_audit(parts) == compute_expected_digests(turns)
