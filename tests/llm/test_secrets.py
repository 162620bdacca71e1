"""Tests for secret detection and redaction. All credentials in this module are fake."""

import re
from hashlib import sha256

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from emberwatch.llm.queries import secret_findings
from emberwatch.llm.secrets import RULES, SecretRule, find_secrets, redact_secrets
from emberwatch.llm.tables import read_corpus
from emberwatch.llm.trigrams import (
    search_index,
    build_trigram_index,
    build_trigram_query,
)
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    deduplicate_documents,
    create_df,
    with_conflicting_columns,
)

TEXTS = [
    'é😀 API_Key\' : "abcdef012345.6789" and apikey=short and PassWd=0123456789abcdef0',
    "token=secret = uses-up-its-own-text, \u212aey to\u212aen=only-ascii-letters-fold",
    f"AKIA{'A' * 13} AKIA{'1' * 16} {'f' * 15} {'0' * 16}",
    f"ghp_{'Z' * 36} xoxb-{'Z' * 12} sk_test_{'Z' * 20} AIza{'Z' * 35}",
    f"Bearer eyJ{'Z' * 9}.eyJ{'Z' * 9}.{'Z' * 9} at db://user:made-up@host.test",
    "-----BEGIN RSA PRIVATE KEY-----\nProc-Type: none\nZZZZ\n-----END RSA PRIVATE KEY-----",
    f"{LONG_TEXT} secret: at-the-very-end",
]

REGEX_ATOMS = st.sampled_from(
    [
        "a",
        "B",
        "ab",
        "abc",
        "é",
        "[ab]",
        "[^a]",
        "[a-c]",
        ".",
        r"\w",
        r"\b",
        "(?=a)",
        "(?i:Ab)",
    ]
)
PATTERNS = st.recursive(
    REGEX_ATOMS,
    lambda inner: st.lists(inner, min_size=2, max_size=4).map("".join)
    | st.builds("(?:{}|{})".format, inner, inner)
    | st.builds(
        "({}){}".format, inner, st.sampled_from(["?", "*", "+", "{2}", "{1,4}"])
    ),
    max_leaves=6,
)


def find_expected_secrets(text, rules=RULES, whole=False):
    matches = [
        (
            match.start(0 if whole else rule.group),
            rule_index,
            match.end(0 if whole else rule.group),
        )
        for rule_index, rule in enumerate(rules)
        for match in re.finditer(rule.pattern, text, re.ASCII)
        if len(match[rule.group]) >= rule.min_length
    ]
    return [
        (rules[rule_index].kind, start, end)
        for start, rule_index, end in sorted(matches)
    ]


def holds(query, text):
    if isinstance(query, int):
        return query.to_bytes(3, "little") in text.encode().lower()
    return query is None or {"AND": all, "OR": any}[query.operator](
        holds(term, text) for term in query.terms
    )


@given(
    PATTERNS,
    st.lists(
        st.lists(st.sampled_from(["a", "ab", "B", "abc", "é", " "]), max_size=7),
        min_size=20,
    ),
)
@settings(
    derandomize=True,
    suppress_health_check=[HealthCheck.too_slow],
    deadline=None,
    max_examples=150,
)
def test_trigram_query_has_no_false_negatives(pattern, texts):
    query = build_trigram_query(pattern)
    assert all(
        holds(query, text)
        for text in map("".join, texts)
        if re.search(pattern, text, re.ASCII)
    )


def test_only_rule_without_required_trigrams_needs_full_scan():
    assert [
        rule.kind for rule in RULES if build_trigram_query(rule.pattern) is None
    ] == ["hex"]


def test_full_trigram_index_is_reusable_for_new_patterns(spark):
    documents = create_df(
        spark,
        enumerate(["a Grey cat", "gray dog", "gre", "y dog", "grey", "cat rey gre"]),
    )
    index = build_trigram_index(documents)
    queries = {
        7: build_trigram_query("gr[ae]y.*(cat|dog)"),
        8: build_trigram_query("dog"),
    }
    assert sorted(search_index(index, queries).collect()) == [
        (0, [7]),
        (1, [7, 8]),
        (3, [8]),
        (5, [7]),
    ]
    actual = find_secrets(
        documents, [SecretRule("pet", "gr[ae]y.*(cat|dog)", 1)], index
    ).filter("size(spans) > 0")
    assert actual.collect() == [(1, [("pet", 5, 8)])]


def test_indexed_search_matches_full_scan(spark, no_broadcasts):
    rows = [*enumerate(TEXTS), *EDGE_CASE_ROWS]
    actual = sorted(
        find_secrets(
            with_conflicting_columns(create_df(spark, rows), "met spans")
        ).collect()
    )
    assert actual == [
        (doc_id, find_expected_secrets(text))
        for doc_id, text in deduplicate_documents(rows).items()
    ]
    assert {span.kind for row in actual for span in row.spans} == {
        rule.kind for rule in RULES
    }
    assert dict(actual)[1] == []


def test_matches_reference_regexes_on_sample_corpus(spark, sample_dir):
    assignment_pattern = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    reference_rules = [
        SecretRule("assign", assignment_pattern, 2, 12),
        SecretRule("access", "AKIA[A-Z0-9]+", 0, 18),
    ]
    reference_rules.append(SecretRule("hex", "[0-9a-f]+", 0, 16))
    expected = {}
    for doc_id, text in deduplicate_documents(
        read_corpus(spark, sample_dir, "documents").collect()
    ).items():
        spans = find_expected_secrets(text, reference_rules, whole=True)
        digest = sha256(
            ",".join("{}:{}:{}".format(*span) for span in spans).encode()
        ).hexdigest()
        expected[doc_id] = (
            *(sum(span[0] == rule.kind for span in spans) for rule in reference_rules),
            digest,
        )
    assert {
        row.doc_id: row[1:5] for row in secret_findings(spark, sample_dir).collect()
    } == expected
    assert any(counts[0] for counts in expected.values())


def test_redaction_masks_overlapping_secrets_once_and_keeps_other_columns(spark):
    documents = with_conflicting_columns(
        create_df(spark, [(1, TEXTS[0]), (2, None), (3, "clean")]), "secrets spans"
    )
    assert sorted(redact_secrets(documents, mask="*").collect()) == [
        (1, 'é😀 API_Key\' : "*" and apikey=short and PassWd=*', "extra", "extra"),
        (2, None, "extra", "extra"),
        (3, "clean", "extra", "extra"),
    ]


@pytest.mark.parametrize("rules", [RULES, RULES[2:3]])
def test_empty_input_returns_no_rows(spark, rules):
    assert find_secrets(create_df(spark, []), rules).collect() == []


def test_assignment_span_includes_name_and_min_length_applies_to_value(spark, tmp_path):
    documents = create_df(
        spark, [(1, "😀 Token = '0123456789abcdef' password=too-short")]
    )
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    spans = "assign:2:27,hex:11:27"
    assert secret_findings(spark, str(tmp_path)).collect() == [
        (1, 1, 0, 1, sha256(spans.encode()).hexdigest(), spans)
    ]
