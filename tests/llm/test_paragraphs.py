import pytest

from emberwatch.llm.minhash import SimilarityConfig
from emberwatch.llm.paragraphs import LshBanding, remove_repeated_passages
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    replace_random_words,
    create_df,
    generate_text,
    shingles,
    cluster_by_similarity,
    split,
    with_conflicting_columns,
)


def collect_by_doc_id(df):
    return {row.doc_id: row for row in df.collect()}


def test_paragraph_clusters_match_brute_force(spark, tiny_blocks, no_broadcasts):
    paragraphs = {
        (doc_id, position): replace_random_words(
            generate_text((doc_id + position) % 4, 100),
            3 * doc_id + position,
            doc_id % 4,
        )
        for doc_id in range(24)
        for position in range(3)
    }
    cluster_ids = cluster_by_similarity(
        {key: shingles(text, 5) for key, text in paragraphs.items()}, 80
    )
    expected_paragraphs = {
        key: text if cluster_ids[key][0] == key[0] else ""
        for key, text in paragraphs.items()
    }

    def build_documents(paragraph_texts):
        return [
            (
                doc_id,
                "Ünï 😀\n"
                + "\n".join(paragraph_texts[doc_id, position] for position in range(3)),
            )
            for doc_id in range(24)
        ]

    # No text is long enough for substring matching, so only whole paragraphs are removed.
    result = remove_repeated_passages(
        create_df(spark, build_documents(paragraphs)), certain_words=1000
    )
    assert sorted(result.select("doc_id", "text").collect()) == build_documents(
        expected_paragraphs
    )
    assert 20 < list(expected_paragraphs.values()).count("") < 68


def test_removes_duplicate_passage_at_any_offset(spark):
    passage = generate_text(1, 25) + "\n" + generate_text(2, 25)
    rows = [
        (
            seed,
            f"{generate_text(10 + seed, 7 * seed)} {passage} {generate_text(50 + seed, 60)}",
        )
        for seed in range(20)
    ]
    rows += [
        (
            100 + seed,
            f"{generate_text(100 + seed, 80)} {generate_text(3, 39)} {generate_text(200 + seed, 80)}",
        )
        for seed in range(5)
    ]
    actual = collect_by_doc_id(
        remove_repeated_passages(create_df(spark, reversed(rows)))
    )
    assert {doc_id for doc_id, row in actual.items() if row.changed} == set(
        range(1, 20)
    )
    for doc_id, text in rows[1:20]:
        ((start, end),) = actual[doc_id].spans
        assert text[start:end] in passage and len(split(text[start:end])) >= 40
        assert (actual[doc_id].text, actual[doc_id].removed_chars) == (
            text[:start] + text[end:],
            end - start,
        )


def test_handles_edge_case_rows(spark):
    repeated_text = f"{generate_text(5, 60)}\n{generate_text(5, 60)}"
    rows = [
        (1, LONG_TEXT),
        (2, f"{generate_text(6, 200)} {generate_text(901, 100)}"),
        (3, LONG_TEXT),
        (4, repeated_text),
        *EDGE_CASE_ROWS,
    ]
    actual = collect_by_doc_id(
        remove_repeated_passages(
            with_conflicting_columns(
                create_df(spark, rows), "spans start end node changed"
            )
        )
    )
    assert sorted(actual) == [-6, -5, -4, -3, -2, -1, 1, 2, 3, 4]
    assert {doc_id for doc_id, row in actual.items() if row.changed} == {2, 3}
    assert [actual[doc_id].text for doc_id in (-1, -2, -6, 1, 3, 4)] == [
        None,
        "",
        "the greater text",
        LONG_TEXT,
        "",
        repeated_text,
    ]
    assert (
        actual[2].text.startswith(generate_text(6, 200))
        and len(split(actual[2].text)) <= 220
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(create_df(spark, [])).collect() == []


@pytest.mark.parametrize("percent", [50, 80, 95])
def test_tuned_banding_meets_recall_target(percent):
    assert (
        LshBanding.tuned(SimilarityConfig(percent=percent)).recall(
            SimilarityConfig(percent=percent)
        )
        >= 0.999
    )
