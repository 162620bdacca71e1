"""Credential detection and redaction, using a trigram index to prefilter the texts each rule scans."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberwatch.functions.quoting import identifier
from emberwatch.llm.frames import (
    deduplicate_by_doc_id,
    merge_spans,
    with_join_hint,
    stored,
    unique_column_name,
)
from emberwatch.llm.spans import replace_spans
from emberwatch.llm.trigrams import (
    search_index,
    build_trigram_index,
    build_trigram_query,
)
from emberwatch.llm.words import slice_batches

_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
)


@dataclass(frozen=True)
class SecretRule:
    """Regex rule that flags ``group`` of each leftmost, non-overlapping match if it has ``min_length`` or more characters.

    ``pattern`` is compiled with ``re.ASCII``. A match that is too short is dropped but still consumes its text.
    With ``whole_match``, the span covers the full match, including e.g. the name a secret is assigned to.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    whole_match: bool = False


GENERIC_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)""",
        2,
        12,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", r"[0-9a-f]{16,}"),
)

# Publicly documented key and token formats.
FORMAT_RULES = (
    SecretRule("github", r"\b(?:gh[pousr]_[A-Za-z0-9]{36,}|github_pat_\w{60,})"),
    SecretRule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe", r"\b[rs]k_(?:live|test)_[A-Za-z0-9]{16,}"),
    SecretRule("google", r"\bAIza[\w-]{35}"),
    SecretRule("jwt", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule("bearer", r"\bBearer ([\w.~+/-]{20,}=*)", 1),
    SecretRule("url_password", r"://[^\s:/@]+:([^\s/@]+)@", 1, 4),
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:[^-]|-(?!----))*+-----END [A-Z ]*PRIVATE KEY-----",
    ),
)

RULES = GENERIC_RULES + FORMAT_RULES


def find_secrets(
    documents: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    index: DataFrame | None = None,
) -> DataFrame:
    """Return ``doc_id`` and secret ``spans`` (``kind``, ``start``, ``end``) for each document (``doc_id``, ``text``).

    Spans are end-exclusive code point offsets, sorted by start and then by rule. Each rule runs only
    on documents that pass its trigram prefilter; a rule with no required trigrams runs on all of
    them. ``index`` may be a materialised ``build_trigram_index`` result for the documents. If omitted,
    an index is built for just the trigrams the rules need.

    Null or empty texts have no spans, and texts are scanned in full regardless of length. Rows with a
    null ``doc_id`` are dropped, and duplicate IDs keep the lexicographically greatest text. Empty input
    returns no rows.
    """
    return _find_secret_spans(
        deduplicate_by_doc_id(documents.selectExpr("bigint(doc_id) AS doc_id", "text")),
        rules,
        index,
    )


def redact_secrets(
    documents: DataFrame, rules: Sequence[SecretRule] = RULES, mask: str = "[SECRET]"
) -> DataFrame:
    """Replace each secret in ``text`` with ``mask``, merging overlapping secrets first.

    Other columns pass through. Edge cases are handled as in ``find_secrets``, and null text stays null.
    """
    documents = deduplicate_by_doc_id(documents)
    findings = _find_secret_spans(
        documents.selectExpr("bigint(doc_id) AS doc_id", "text"), rules, None
    ).filter("size(spans) > 0")
    spans_col = unique_column_name(documents, "secrets")
    merged_spans = with_join_hint(
        stored(
            findings.selectExpr("doc_id", f"{merge_spans('spans')} AS {spans_col}"),
            "secrets",
        )
    )
    with_spans = documents.join(merged_spans, "doc_id", "left")
    redacted = with_spans.withColumn(
        "text", replace_spans(F.col("text"), F.col(spans_col), mask)
    )
    return redacted.select(*map(identifier, documents.columns))


def _find_secret_spans(
    texts: DataFrame, rules: Sequence[SecretRule], index: DataFrame | None
) -> DataFrame:
    patterns = [re.compile(rule.pattern, re.ASCII) for rule in rules]
    queries = {
        rule_id: query
        for rule_id, rule in enumerate(rules)
        if (query := build_trigram_query(rule.pattern))
    }
    unindexed_rule_ids = [
        rule_id for rule_id in range(len(rules)) if rule_id not in queries
    ]
    if index is None:
        index = build_trigram_index(
            texts, set().union(*(query.trigrams() for query in queries.values()))
        )
    candidates = with_join_hint(stored(search_index(index, queries), "candidates"))

    def scan_text(text: str, rule_ids: list[int]) -> list[tuple[str, int, int]]:
        findings = []
        for rule_id in rule_ids:
            for match in patterns[rule_id].finditer(text):
                start, end = match.span(rules[rule_id].group)
                if start >= 0 and end - start >= rules[rule_id].min_length:
                    start, end = (
                        match.span() if rules[rule_id].whole_match else (start, end)
                    )
                    findings.append((start, rule_id, end))
        return [
            (rules[rule_id].kind, start, end)
            for start, rule_id, end in sorted(findings)
        ]

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in slice_batches(batches):
            rows = zip(chunk["text"].to_pylist(), chunk["met"].to_pylist(), strict=True)
            spans = [
                scan_text(text or "", unindexed_rule_ids + (candidate_rule_ids or []))
                for text, candidate_rule_ids in rows
            ]
            yield pa.record_batch(
                {"doc_id": chunk["doc_id"], "spans": pa.array(spans, _SPANS_TYPE)}
            )

    schema = "doc_id BIGINT, spans ARRAY<STRUCT<kind STRING, start INT, end INT>>"
    return texts.join(candidates, "doc_id", "left").mapInArrow(scan_batches, schema)
