"""Reconstruct conversations from event logs and render them as training text.

An event log has the columns ``conv_id``, ``turn``, ``message_id``, ``seq``, ``kind``, ``role`` and ``text``.
The first three identify a message, whose events are applied in ``seq`` order:

- ``message``, ``edit`` and ``regenerate`` overwrite the message text,
- ``delta`` appends a streamed chunk, and
- ``delete`` removes the message until a later event overwrites its text.

Only built-in SQL functions are used, and the text is shuffled once.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberwatch.plans.grouping import aggregate

_EVENT_KINDS = ("message", "edit", "regenerate", "delete", "delta")
_PART_KEYS = ("conv_id", "part")
_MESSAGE_KEYS = (*_PART_KEYS, "turn", "message_id")


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as ``turn_start``, the role, ``role_end``, the text and ``turn_end``.

    The three delimiters and the ``reserved`` strings are control strings and must not appear in a role or text.
    Escaping inserts a backslash after the first character of each one and doubles existing backslashes.
    """

    turn_start: str = "<s>"
    role_end: str = "<|text|>"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = (
        "[INST]",
        "[/INST]",
        "<<SYS>>",
        "<</SYS>>",
        "<|endoftext|>",
    )

    def __post_init__(self) -> None:
        if any(len(control) < 2 or "\\" in control for control in self.controls):
            raise ValueError(
                "a control string needs two characters or more, and no backslash"
            )
        markers = self.controls[:3]
        suffixes = [
            marker[offset:] for marker in markers for offset in range(1, len(marker))
        ]
        has_nested_marker = any(
            sum(marker in other for other in markers) > 1 for marker in markers
        )
        if has_nested_marker or any(
            marker.startswith(suffix) for marker in markers for suffix in suffixes
        ):
            raise ValueError("the markers of a turn must not overlap")

    @property
    def controls(self) -> tuple[str, ...]:
        """All control strings."""
        return self.turn_start, self.role_end, self.turn_end, *self.reserved

    def escape(self, text: Column) -> Column:
        """Escape control strings and backslashes in ``text``."""
        control_patterns = (
            f"{re.escape(control[0])}(?={re.escape(control[1:])})"
            for control in self.controls
        )
        return F.regexp_replace(text, "|".join([r"\\", *control_patterns]), r"$0\\")

    def unescape(self, text: Column) -> Column:
        """Reverse the escaping applied by ``escape``."""
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")

    def read_turns(self, formatted: Column) -> Column:
        """Parse ``formatted`` back into an array of (``role``, ``text``) structs."""

        def parse_turn(turn: Column) -> Column:
            role = F.substr(
                F.substring_index(turn, self.role_end, 1),
                F.lit(len(self.turn_start) + 1),
            )
            text = F.substring_index(turn, self.role_end, -1)
            return F.struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        return F.transform(
            F.array_remove(F.split(formatted, re.escape(self.turn_end)), ""), parse_turn
        )

    def read_spans(self, formatted: Column, spans: Column) -> Column:
        """Return an array of the unescaped substrings of ``formatted`` covered by ``spans``."""
        return F.transform(
            spans,
            lambda span: self.unescape(
                formatted.substr(span.start + 1, span.end - span.start)
            ),
        )


def format_conversations(
    events: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    trained_role: str = "assistant",
    turns_per_part: int = 1000,
) -> DataFrame:
    """Render one row per conversation part: ``conv_id``, ``part``, ``n_turns``, ``formatted`` and ``loss_spans``.

    Final messages are ordered by ``turn``, with ties broken by role and text. ``loss_spans`` cover
    the escaped text of ``trained_role``, as end-exclusive code point offsets. Conversations are split
    into parts of ``turns_per_part`` turn numbers so that a very long one is not held in a single value
    or processed by a single task. Concatenating the parts in order gives the full text.

    A null text or role is treated as empty, and text is never truncated. Messages with a null turn sort
    last in the first part, and null IDs are valid keys. Events are deduplicated, and unknown kinds are
    ignored. Events with a null ``seq`` sort first. Ties on ``seq`` are broken by kind, in ``_EVENT_KINDS``
    order (deltas last), and then by text. An empty log returns no rows.
    """
    messages = resolve_final_messages(events, turns_per_part)
    header = F.concat(
        F.lit(template.turn_start),
        template.escape(F.col("role")),
        F.lit(template.role_end),
    )
    escaped = messages.withColumns(
        {
            "body": template.escape(F.col("text")),
            "trained": F.col("role") == trained_role,
        }
    )
    rendered = escaped.withColumn(
        "piece", F.concat(header, "body", F.lit(template.turn_end))
    )
    window_order = "turn NULLS LAST, role, text ROWS UNBOUNDED PRECEDING"
    end_expr = f"sum(length(piece)) OVER (PARTITION BY conv_id, part ORDER BY {window_order}) - {len(template.turn_end)} AS end"
    turn_expr = "struct(end, end - length(body) AS start, trained, piece)"
    return aggregate(
        rendered.selectExpr("*", end_expr),
        _PART_KEYS,
        f"sort_array(collect_list({turn_expr})) AS turns",
    ).selectExpr(
        *_PART_KEYS,
        "bigint(size(turns)) AS n_turns",
        "concat_ws('', turns.piece) AS formatted",
        "transform(filter(turns, own -> own.trained), own -> struct(own.start AS start, own.end AS end)) AS loss_spans",
    )


def resolve_final_messages(events: DataFrame, turns_per_part: int = 1000) -> DataFrame:
    """Replay the event log and return the final state of each message that is not deleted.

    The columns are ``conv_id``, ``part``, ``turn``, ``message_id``, the latest non-null ``role`` and ``text``.
    """
    valid_events = events.filter(F.col("kind").isin(*_EVENT_KINDS))
    part_expr = f"greatest(turn, 0) div {turns_per_part} AS part"
    events_with_part = valid_events.selectExpr(
        "conv_id", part_expr, "turn", "message_id", "seq", "kind", "role", "text"
    )
    # If no conversation has multiple parts, downstream per-conversation steps can reuse this shuffle.
    partition_keys = (
        _PART_KEYS if events_with_part.filter("part > 0").head() else ["conv_id"]
    )
    deduplicated = events_with_part.repartition(*partition_keys).distinct()

    message_window = f"PARTITION BY {', '.join(_MESSAGE_KEYS)}"
    event_order = f"seq, array_position(array{_EVENT_KINDS}, kind), text, role"
    ranked = deduplicated.selectExpr(
        "*", f"row_number() OVER ({message_window} ORDER BY {event_order}) AS step"
    )
    flagged = ranked.selectExpr(
        "*",
        f"step >= max(IF(kind = 'delta', 0, step)) OVER ({message_window}) AS current",
    )
    messages = aggregate(
        flagged,
        _MESSAGE_KEYS,
        "coalesce(max_by(role, step) FILTER (WHERE role IS NOT NULL), '') AS role",
        "concat_ws('', sort_array(collect_list(struct(step, text)) FILTER (WHERE current)).text) AS text",
        "bool_or(current AND kind = 'delete') AS deleted",
    )
    return messages.filter("NOT deleted").drop("deleted")


def turns_to_events(conversations: DataFrame) -> DataFrame:
    """Convert each final turn (``conv_id``, ``turn``, ``role``, ``text``) to a message event, keeping duplicates."""
    message_id_expr = "monotonically_increasing_id() AS message_id"
    return conversations.selectExpr(
        "conv_id",
        "turn",
        message_id_expr,
        "0L AS seq",
        "'message' AS kind",
        "role",
        "text",
    )


def audit_formatting(
    parts: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse the output of ``format_conversations`` and compute checksums for each conversation.

    ``turns_sha256`` covers the role and text of every turn, each followed by a newline.
    ``loss_chars`` and ``loss_sha256`` cover all unescaped text under the loss mask. Per-part SHA-256
    digests cannot be merged, so this step holds each conversation in a single value.
    """
    formatted = F.col("formatted")
    turns = F.transform(
        template.read_turns(formatted),
        lambda turn: F.format_string("%s\n%s\n", turn.role, turn.text),
    )
    parsed_part = F.struct(
        "part",
        turns.alias("turns"),
        F.concat_ws("", template.read_spans(formatted, F.col("loss_spans"))).alias(
            "loss"
        ),
    )
    conversations = parts.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(parsed_part)).alias("parts"),
        F.sum(F.length(formatted)).alias("formatted_chars"),
    )
    return conversations.selectExpr(
        "conv_id",
        "bigint(size(flatten(parts.turns))) AS n_turns",
        "sha2(concat_ws('', flatten(parts.turns)), 256) AS turns_sha256",
        "bigint(length(concat_ws('', parts.loss))) AS loss_chars",
        "sha2(concat_ws('', parts.loss), 256) AS loss_sha256",
        "formatted_chars",
    )
