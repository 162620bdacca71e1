import random
import re
from hashlib import sha256

import pytest

from emberwatch.llm.decontamination import find_benchmark_overlaps
from emberwatch.llm.queries import benchmark_contamination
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

ITEMS_SCHEMA = "item_id BIGINT, text STRING"


def brute_force_contamination(rows, items, window_size=10):
    """Return each document's word count, matched word positions and matching benchmark item IDs."""

    def tokenize(text):
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text or "")))

    ngram_index = {}
    for item_id, text in items:
        if item_id is not None and (tokens := tokenize(text)):
            for start in range(max(len(tokens) - window_size + 1, 1)):
                ngram_index.setdefault(tokens[start : start + window_size], set()).add(
                    item_id
                )
    results = {}
    ngram_sizes = set(map(len, ngram_index))
    for doc_id, text in deduplicate_documents(rows).items():
        tokens = tokenize(text)
        matched_positions = set()
        matched_item_ids = set()
        for size in ngram_sizes:
            for start in range(len(tokens) - size + 1):
                if item_ids := ngram_index.get(tokens[start : start + size]):
                    matched_positions |= set(range(start, start + size))
                    matched_item_ids |= item_ids
        results[doc_id] = (
            len(tokens),
            sorted(matched_positions),
            sorted(matched_item_ids),
        )
    return results


def outcome(overlaps):
    rows = overlaps.collect()
    matched_positions = {
        row.doc_id: [position for span in row.spans for position in range(*span)]
        for row in rows
    }
    assert all(
        (row.n_hit, row.contaminated)
        == (len(matched_positions[row.doc_id]), bool(row.spans))
        for row in rows
    )
    assert len(matched_positions) == len(rows)
    return {
        row.doc_id: (row.n_words, matched_positions[row.doc_id], row.item_ids)
        for row in rows
    }


def test_matches_brute_force_on_sample_corpus(spark, sample_dir):
    tables = (
        read_corpus(spark, sample_dir, name).collect()
        for name in ("documents", "benchmark")
    )
    expected = [
        (
            doc_id,
            num_words,
            len(positions),
            len(item_ids),
            sha256(",".join(sorted(map(str, item_ids))).encode()).hexdigest(),
            bool(positions),
        )
        for doc_id, (num_words, positions, item_ids) in brute_force_contamination(
            *tables
        ).items()
    ]
    assert sorted(benchmark_contamination(spark, sample_dir).collect()) == expected
    assert any(contaminated for *_, contaminated in expected)


@pytest.mark.parametrize("gram_words", [2, 6])
def test_handles_frequent_hash_ties_with_two_word_vocabulary(
    spark, no_broadcasts, gram_words
):
    rng = random.Random(gram_words)
    rows = [
        (doc_id, " ".join(rng.choices("ab", k=rng.randint(0, 60))))
        for doc_id in range(150)
    ] + [(150, "a " * 40)]
    items = [
        (item_id, " ".join(rng.choices("ab", k=7 + item_id))) for item_id in range(9)
    ] + [(9, "a " * 12)]
    overlaps = find_benchmark_overlaps(
        create_df(spark, rows),
        create_df(spark, items, ITEMS_SCHEMA),
        gram_words=gram_words,
    )
    assert outcome(overlaps) == brute_force_contamination(rows, items)


def test_handles_boilerplate_shared_by_many_documents_and_items(spark):
    short_phrase = generate_text(1, 9)
    long_phrase = generate_text(2, 25)
    items = [
        (
            item_id,
            f"{generate_text(100 + item_id, 4)} {(short_phrase, long_phrase)[item_id % 2]} {generate_text(200 + item_id, 4)}",
        )
        for item_id in range(60)
    ]
    rows = [
        (
            doc_id,
            f"before{doc_id} {(short_phrase, long_phrase, items[doc_id][1])[doc_id % 3]} after{doc_id}",
        )
        for doc_id in range(60)
    ]
    actual = outcome(
        find_benchmark_overlaps(
            create_df(spark, rows), create_df(spark, items, ITEMS_SCHEMA)
        )
    )
    assert actual == brute_force_contamination(rows, items)
    assert [actual[doc_id][2] for doc_id in range(3)] == [
        [],
        list(range(1, 60, 2)),
        [2],
    ]


def test_handles_edge_case_rows(spark):
    items = [
        (1, generate_text(901, 100)),
        (2, "Said, TWICE!"),
        (2, "greater"),
        (3, "greater"),
        (3, "greater"),
    ]
    items += [(4, None), (5, "?!"), (None, "the"), (6, generate_text(7, 30))]
    rows = [
        (1, LONG_TEXT),
        (2, generate_text(7, 9)),
        (3, generate_text(7, 10).replace(" ", "_")),
        (4, "said"),
        (5, "twice"),
        *EDGE_CASE_ROWS,
    ]
    documents = with_conflicting_columns(
        create_df(spark, rows), "item_id n_words fingerprints spans"
    )
    actual = outcome(
        find_benchmark_overlaps(
            documents,
            with_conflicting_columns(
                create_df(spark, items, ITEMS_SCHEMA), "doc_id place"
            ),
        )
    )
    assert actual == brute_force_contamination(rows, items)
    assert {
        doc_id: item_ids for doc_id, (_, _, item_ids) in actual.items() if item_ids
    } == {1: [1], 3: [6], -5: [2], -6: [2, 3]}


def test_handles_empty_tables(spark):
    assert outcome(
        find_benchmark_overlaps(
            create_df(spark, [(1, "one two")]), create_df(spark, [], ITEMS_SCHEMA)
        )
    ) == {1: (2, [], [])}
    assert (
        find_benchmark_overlaps(
            create_df(spark, []), create_df(spark, [(1, "one")], ITEMS_SCHEMA)
        ).collect()
        == []
    )
