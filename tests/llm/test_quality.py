import random
import re
from collections import Counter

import numpy as np
import pytest

from emberwatch.llm.outliers import chi_square_quantile, with_robust_distances
from emberwatch.llm.quality import judge_quality, text_statistics
from emberwatch.llm.queries import quality_verdicts
from emberwatch.llm.tables import read_corpus
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    create_df,
    generate_text,
    split,
    with_conflicting_columns,
)

DOCUMENTS_SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING"


def brute_force(text):
    tokens = split(text)
    lines = [line for line in (text or "").split("\n") if split(line)]
    ngrams = [tuple(tokens[start : start + 5]) for start in range(len(tokens) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    num_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(tokens),
        len("".join(tokens)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_text_statistics_match_brute_force(spark):
    rng = random.Random(0)
    fragments = ["a ", "a ", "b\t", "A\n", "\n", " \r\n", "é#\u2028 ", "😀<\x0c"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 80))) for _ in range(300)]
    texts += [
        LONG_TEXT,
        "again " * 30_000,
        "a " * 5,
        "a " * 6,
        *(text for _, text in EDGE_CASE_ROWS),
    ]
    stats_df = text_statistics(
        create_df(
            spark,
            [(doc_id, text, "en", "web") for doc_id, text in enumerate(texts)],
            DOCUMENTS_SCHEMA,
        )
    )
    assert [row[3:8] for row in sorted(stats_df.collect())] == list(
        map(brute_force, texts)
    )


def test_drops_low_quality_and_keeps_high_quality_on_sample_corpus(spark, sample_dir):
    texts = dict(
        read_corpus(spark, sample_dir, "documents").select("doc_id", "text").collect()
    )
    labels = dict(
        read_corpus(spark, sample_dir, "labels").select("doc_id", "quality").collect()
    )
    rows = quality_verdicts(spark, sample_dir).collect()
    assert {row.doc_id: row[1:6] for row in rows} == {
        doc_id: brute_force(text) for doc_id, text in texts.items()
    }
    assert all(
        row.base_failed
        == (row.n_words < 10 or 100 * row.n_repeat_words > 20 * row.n_words)
        for row in rows
    )
    assert not any(row.kept for row in rows if row.base_failed)
    low_quality_kept, high_quality_kept = (
        [
            row.kept
            for row in rows
            if not row.base_failed and labels.get(row.doc_id) == label
        ]
        for label in (0, 1)
    )
    assert np.mean(high_quality_kept) > 0.99 and np.mean(low_quality_kept) < 0.1


def test_detects_outliers_per_cohort_and_evaluates_edge_case_rows_individually(spark):
    rows = [(doc_id, generate_text(doc_id, 100), "en", None) for doc_id in range(40)]
    rows += [
        (doc_id, generate_text(doc_id, 100).upper(), None, "shouting")
        for doc_id in range(40, 80)
    ]
    rows += [
        (doc_id, generate_text(doc_id, 100), "de", f"site{doc_id}")
        for doc_id in range(80, 120)
    ]
    rows += [
        (200, generate_text(200, 100).upper(), "en", None),
        (201, generate_text(201, 100), None, "shouting"),
    ]
    rows += [
        (202, generate_text(202, 100).upper(), "de", "pooled"),
        (203, generate_text(203, 100).upper(), "fr", "alone"),
    ]
    rows += [
        (None, generate_text(204, 100), "en", None),
        rows[0],
        *((*row, "en", None) for row in EDGE_CASE_ROWS),
    ]
    documents = with_conflicting_columns(
        create_df(spark, rows, DOCUMENTS_SCHEMA), "words n_words cohort kept distance"
    )
    verdicts = judge_quality(documents).collect()
    assert len(verdicts) == len(rows)
    assert sum(row.base_failed for row in verdicts) == len(EDGE_CASE_ROWS)
    assert {row.doc_id for row in verdicts if not row.kept and not row.base_failed} == {
        200,
        201,
        202,
    }
    assert [row.doc_id for row in verdicts if row.kept and row.distance is None] == [
        203
    ]


def test_mahalanobis_distances_are_robust_to_one_third_outliers(spark):
    rng = np.random.default_rng(0)
    covariance = np.array([[4, 1.8], [1.8, 1]])
    inliers = rng.multivariate_normal([10, -5], covariance, 4000)
    # The outlier cluster is within each feature's marginal range but violates their correlation.
    points = np.vstack([inliers, rng.normal([13, -7], 0.2, (2000, 2))])
    rows = [(key, 0, *point) for key, point in enumerate(points.tolist())]
    df = create_df(spark, rows, "key INT, cohort INT, x DOUBLE, y DOUBLE")
    actual = np.array(
        [
            row.distance
            for row in sorted(
                with_robust_distances(df, {"x": 0.01, "y": 0.01}).collect()
            )
        ]
    )
    expected = np.einsum(
        "ij,jk,ik->i", points - [10, -5], np.linalg.inv(covariance), points - [10, -5]
    )
    # Reweighting inflates the covariance to correct for tails that are not trimmed here, reducing distances by 5%.
    assert np.sqrt(actual) == pytest.approx(
        0.95 * np.sqrt(expected), rel=0.05, abs=0.08
    )


def test_chi_square_quantiles_match_reference_values():
    actual = [chi_square_quantile(*args) for args in [(0.95, 1), (0.5, 2), (0.975, 5)]]
    assert actual == pytest.approx([3.8415, 1.3863, 12.8325], abs=1e-4)


def test_empty_input_returns_no_rows(spark):
    assert judge_quality(create_df(spark, [], DOCUMENTS_SCHEMA)).collect() == []
