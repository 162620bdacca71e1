import random
from itertools import combinations
from unittest.mock import Mock

import pytest

from emberwatch.llm import limits, similarity
from emberwatch.llm.components import connected_components
from emberwatch.llm.minhash import SimilarityConfig
from emberwatch.llm.near_duplicates import MultiIndex, cluster_near_duplicates
from emberwatch.llm.prefixes import select_rarest_shingles
from emberwatch.llm.queries import near_duplicates
from emberwatch.llm.tables import read_corpus
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    deduplicate_documents,
    replace_random_words,
    create_df,
    find_connected_components,
    generate_text,
    shingles,
    cluster_by_similarity,
    with_conflicting_columns,
    words,
)


def brute_force_near_duplicates(rows, shingle_size, threshold_percent):
    shingle_sets = {
        doc_id: shingles(text, shingle_size)
        for doc_id, text in deduplicate_documents(rows).items()
    }
    return [
        (doc_id, len(shingle_sets[doc_id]), component_id, doc_id == component_id)
        for doc_id, component_id in cluster_by_similarity(
            shingle_sets, threshold_percent
        ).items()
    ]


def test_matches_brute_force_on_sample_corpus(spark, sample_dir):
    expected = brute_force_near_duplicates(
        read_corpus(spark, sample_dir, "documents").collect(), 3, 85
    )
    assert sorted(near_duplicates(spark, sample_dir).collect()) == expected
    assert not all(is_kept for *_, is_kept in expected)


def test_handles_edge_case_rows_and_similarity_threshold_boundary(spark):
    # Sharing 17 of 20 shingles gives exactly 85% Jaccard similarity; 16 of 19 is just below the threshold.
    rows = [
        (1, generate_text(1, 22)),
        (2, generate_text(1, 19)),
        (3, generate_text(3, 21)),
        (4, generate_text(3, 18)),
    ]
    rows += [
        (5, "Two WORDS"),
        (6, "two\nwords "),
        (7, "words two"),
        (8, "ÜBER"),
        (9, "über"),
    ]
    rows += [
        (10, LONG_TEXT),
        (11, replace_random_words(LONG_TEXT, 0, 300)),
        (12, LONG_TEXT[: len(LONG_TEXT) // 2]),
        *EDGE_CASE_ROWS,
    ]
    documents = with_conflicting_columns(
        create_df(spark, rows), "node digest signature component_id kept n_shingles"
    )
    actual = sorted(
        cluster_near_duplicates(documents, SimilarityConfig(3, 85)).collect()
    )
    assert actual == brute_force_near_duplicates(rows, 3, 85)
    assert [(row.doc_id, row.component_id) for row in actual if not row.kept] == [
        (2, 1),
        (6, 5),
        (11, 10),
    ]


def test_oversized_buckets_do_not_miss_duplicates(spark, tiny_blocks, no_broadcasts):
    original = generate_text(1, 120)
    boilerplate = generate_text(2, 100)
    word_sequence = words(3, 300)
    texts = [original] * 20 + [
        replace_random_words(original, seed, 1 + seed % 5) for seed in range(50)
    ]
    texts += [
        replace_random_words(text, 100 + seed, 2)
        for seed, text in enumerate(texts[20:])
    ]
    texts += [
        f"{boilerplate} {generate_text(10 + seed // 2, 25)} {seed}"
        for seed in range(40)
    ]
    texts += [
        " ".join(word_sequence[start : start + 100]) for start in range(0, 200, 8)
    ]
    random.Random(0).shuffle(texts)
    rows = list(enumerate(texts))
    expected = brute_force_near_duplicates(rows, 5, 80)
    assert sorted(cluster_near_duplicates(create_df(spark, rows)).collect()) == expected
    assert 30 < sum(is_kept for *_, is_kept in expected) < 100


def test_oversized_buckets_scale_linearly_above_and_below_similarity_threshold(
    spark, monkeypatch
):
    monkeypatch.setattr(limits, "BLOCK_TEXTS", 20)
    link_tiles_spy = Mock(wraps=similarity.link_tiles)
    monkeypatch.setattr(similarity, "link_tiles", link_tiles_spy)
    template = generate_text(1, 100)
    original = generate_text(2, 200)
    texts = [
        f"{template} {generate_text(10 + seed, seed % 40 + 5)}" for seed in range(400)
    ] + [template, original]
    texts += [replace_random_words(original, seed, 3 + seed % 5) for seed in range(400)]
    # The small vocabulary means the suffixes after this boilerplate also share many shingles by chance.
    texts += [
        f"{generate_text(3, 100)} {' '.join(random.Random(seed).choices('abcdefghi', k=50))}"
        for seed in range(400)
    ]
    rows = list(enumerate(texts))
    assert sorted(
        cluster_near_duplicates(create_df(spark, rows)).collect()
    ) == brute_force_near_duplicates(rows, 5, 80)
    assert sum(
        call.args[0].count() for call in link_tiles_spy.call_args_list
    ) < 1.3 * len(rows)


@pytest.mark.parametrize("percent", [50, 85])
def test_prefix_filter_has_no_false_negatives(spark, percent):
    rng = random.Random(percent)
    shingle_sets = [
        set(rng.sample(range(size + 4), size))
        for size in rng.choices(range(1, 30), k=500)
    ]
    members = create_df(
        spark,
        enumerate(" ".join(map(str, shingle_set)) for shingle_set in shingle_sets),
        "node BIGINT, text STRING",
    )
    prefix_keys = {
        row.node: set(row["keys"])
        for row in select_rarest_shingles(
            members, SimilarityConfig(1, percent)
        ).collect()
    }
    pairs = combinations(range(len(shingle_sets)), 2)
    similar_pairs = [
        (a, b)
        for a, b in pairs
        if 100 * len(shingle_sets[a] & shingle_sets[b])
        >= percent * len(shingle_sets[a] | shingle_sets[b])
    ]
    assert len(similar_pairs) > 100 and all(
        prefix_keys[a] & prefix_keys[b] for a, b in similar_pairs
    )


def test_empty_input_returns_no_rows(spark):
    assert cluster_near_duplicates(create_df(spark, [])).collect() == []


@pytest.mark.parametrize(
    "index", [MultiIndex(5, 4, 0), MultiIndex(4, 6, 1), MultiIndex(3, 5, 2)]
)
def test_signatures_share_key_iff_any_chunk_is_within_error_tolerance(spark, index):
    rng = random.Random(0)

    def build_signature(matching_chunk):
        """Return (Hamming distance, signature), exceeding the error limit by one in all but `matching_chunk`."""
        symbols = [b"aa"] * index.symbols
        for chunk in range(index.chunks):
            for offset in rng.sample(
                range(index.chunk_symbols), index.errors + (chunk != matching_chunk)
            ):
                symbols[chunk * index.chunk_symbols + offset] = b"zz"
        return symbols.count(b"zz"), b"".join(symbols)

    rows = [
        (0, b"aa" * index.symbols),
        *(
            build_signature(matching_chunk)
            for matching_chunk in [*range(index.chunks), None] * 5
        ),
    ]
    signatures = create_df(spark, rows, "distance INT, signature BINARY")
    (_, reference_keys), *perturbed_rows = signatures.selectExpr(
        "distance", index.keys()
    ).collect()
    assert {
        (distance, bool({*reference_keys} & {*keys}))
        for distance, keys in perturbed_rows
    } == {
        (index.radius, True),
        (index.radius + 1, False),
    }


@pytest.mark.parametrize("percent", [50, 80, 85, 100])
def test_tuned_index_meets_false_negative_bound(percent):
    config = SimilarityConfig(percent=percent)
    assert MultiIndex.tuned(config).miss_chance(config) <= 1e-6


def test_graph_contraction_labels_chains_and_stars_with_min_node_id(spark, monkeypatch):
    monkeypatch.setattr(limits, "TASK_EDGES", 100)
    nodes = random.Random(0).sample(range(-1000, 1000), 700)
    edges = [
        *zip(nodes[:500], nodes[1:501], strict=True),
        *((nodes[501], leaf) for leaf in nodes[501:]),
    ]
    random.Random(1).shuffle(edges)
    labels = connected_components(
        create_df(spark, edges, "a BIGINT, b BIGINT")
    ).collect()
    assert sorted(labels) == sorted(find_connected_components(nodes, edges).items())
