import math
import re
from collections import Counter

import pytest

from emberwatch.llm import limits
from emberwatch.llm.language_models import cross_entropy_difference
from emberwatch.llm.queries import language_model_scores
from emberwatch.llm.tables import read_corpus
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    deduplicate_documents,
    create_df,
    lower,
    generate_text,
    with_conflicting_columns,
)


def brute_force_losses(rows, target_ids, order, prior):
    """Return each document's token count, leave-one-out target and general losses, and their difference."""
    token_pattern = re.compile(r"[^\x20\x09-\x0D.,;:]+")
    tokens_by_doc = {
        doc_id: [None, *token_pattern.findall(lower(text)), None]
        for doc_id, text in deduplicate_documents(rows).items()
    }

    def get_ngrams_ending_at(tokens, end):
        return [
            tuple(tokens[end - size : end]) for size in range(1, min(order, end) + 1)
        ]

    def count_ngrams(doc_ids):
        ngrams = [
            ngram
            for doc_id in doc_ids
            for end in range(2, len(tokens_by_doc[doc_id]) + 1)
            for ngram in get_ngrams_ending_at(tokens_by_doc[doc_id], end)
        ]
        return Counter(ngrams) + Counter((*ngram[:-1], "any word") for ngram in ngrams)

    corpus_counts = count_ngrams(tokens_by_doc)
    target_counts = count_ngrams(target_ids & tokens_by_doc.keys())
    vocab_size = len(set().union(*tokens_by_doc.values()))

    def compute_loss(doc_id, counts, held_out_counts, target_size):
        weight = target_size / max(
            counts["any word",] - held_out_counts["any word",], 1
        )
        bits = 0
        for end in range(2, len(tokens_by_doc[doc_id]) + 1):
            probability = 1 / vocab_size
            prior_strength = vocab_size
            for ngram in get_ngrams_ending_at(tokens_by_doc[doc_id], end):
                ngram_count, context_count = (
                    weight * (counts[key] - held_out_counts[key])
                    for key in (ngram, (*ngram[:-1], "any word"))
                )
                probability = (ngram_count + prior_strength * probability) / (
                    context_count + prior_strength
                )
                prior_strength = prior
            bits -= math.log2(probability)
        return bits / (len(tokens_by_doc[doc_id]) - 1)

    results = {}
    for doc_id, tokens in tokens_by_doc.items():
        doc_counts = count_ngrams([doc_id])
        doc_target_counts = doc_counts if doc_id in target_ids else Counter()
        target_size = target_counts["any word",] - doc_target_counts["any word",]
        losses = compute_loss(
            doc_id, target_counts, doc_target_counts, target_size
        ), compute_loss(doc_id, corpus_counts, doc_counts, target_size)
        results[doc_id] = pytest.approx(
            (len(tokens) - 1, *losses, losses[0] - losses[1]), abs=1e-9
        )
    return results


@pytest.mark.parametrize(("order", "merged_parts"), [(2, 4), (3, 100)])
def test_losses_match_brute_force(
    spark, monkeypatch, no_broadcasts, order, merged_parts
):
    monkeypatch.setattr(limits, "COUNTING_BYTES", 1000)
    monkeypatch.setattr(limits, "MERGED_PARTS", merged_parts)
    rows = [
        (
            doc_id,
            f"{generate_text(doc_id % 7, 30)}. Common, words;\n{generate_text(doc_id, doc_id)}",
        )
        for doc_id in range(40)
    ]
    rows += [(40, LONG_TEXT), *EDGE_CASE_ROWS]
    target_ids = [*range(0, 40, 3), 3, -1, 999, None]
    documents = with_conflicting_columns(
        create_df(spark, rows), "in_target block score"
    )
    scores = cross_entropy_difference(
        documents, create_df(spark, zip(target_ids), "doc_id BIGINT"), order, 5
    ).collect()
    assert {row.doc_id: row[1:] for row in scores} == brute_force_losses(
        rows, set(target_ids), order, 5
    )


def test_high_quality_documents_score_lower_than_low_quality(spark, sample_dir):
    scored_rows = (
        language_model_scores(spark, sample_dir)
        .join(read_corpus(spark, sample_dir, "labels"), "doc_id")
        .collect()
    )
    good_scores, bad_scores = (
        [row.score for row in scored_rows if row.quality == label] for label in (1, 0)
    )
    assert sum(
        good_score < bad_score for good_score in good_scores for bad_score in bad_scores
    ) > 0.7 * len(good_scores) * len(bad_scores)


def test_handles_empty_tables(spark):
    empty_target = create_df(spark, [], "doc_id BIGINT")
    scores = cross_entropy_difference(
        create_df(spark, [(1, "a b"), (2, "c")]), empty_target
    ).collect()
    assert sorted(scores) == [(1, 3, 2, 2, 0), (2, 2, 2, 2, 0)]
    assert cross_entropy_difference(create_df(spark, []), empty_target).collect() == []
