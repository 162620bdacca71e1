from collections import Counter

import pytest

from emberwatch.llm.mixing import (
    assign_schedules_round_robin,
    plan_mix,
    build_training_order,
)
from emberwatch.llm.queries import source_mix
from emberwatch.llm.tables import read_corpus
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    create_df,
    generate_text,
    split,
    with_conflicting_columns,
)

DOCUMENTS_SCHEMA = "doc_id BIGINT, text STRING, source STRING"
SCHEDULES_SCHEMA = "source STRING, weights ARRAY<DOUBLE>"


def allocate_capped_targets(sizes, weights):
    """Allocate targets by weight, redistributing the excess until no source exceeds three epochs."""
    targets, capped_sources = {}, set()
    while True:
        remaining_budget = sum(sizes.values()) - sum(
            3 * sizes[source] for source in capped_sources
        )
        uncapped_weight = sum(
            weights[source] for source in sizes if source not in capped_sources
        )
        targets = {
            source: (
                3 * size
                if source in capped_sources
                else remaining_budget * weights[source] / uncapped_weight
            )
            for source, size in sizes.items()
        }
        if not (
            sources_over_cap := {
                source for source in sizes if targets[source] > 3 * sizes[source]
            }
        ):
            return targets
        capped_sources |= sources_over_cap


def test_sample_corpus_mix_meets_targets_in_training_order(spark, sample_dir):
    documents = read_corpus(spark, sample_dir, "documents").collect()
    sizes = sum(
        (Counter({row.source: len(split(row.text))}) for row in documents), Counter()
    )
    targets = allocate_capped_targets(
        sizes, {source: rank % 3 + 1 for rank, source in enumerate(sorted(sizes))}
    )
    rows = source_mix(spark, sample_dir).collect()
    assert {row.doc_id: row[1:4] for row in rows} == {
        row.doc_id: (
            len(split(row.text)),
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        for row in documents
    }
    for source, target in targets.items():
        source_rows = [row for row in rows if row.source == source]
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
    assert all(row.taken <= 3 * row.size for row in rows)
    positions = [row.first_position for row in rows if row.taken]
    assert positions == sorted(positions)


def test_redistributes_excess_iteratively_regardless_of_partitioning(
    spark, tiny_chunks, no_broadcasts
):
    doc_counts = {"B": 200, "a": 1, "b": 30, "é": 15, "😀": 20, None: 2}
    sources = [
        source for source, num_docs in doc_counts.items() for _ in range(num_docs)
    ]
    documents = create_df(
        spark,
        [
            (doc_id, generate_text(doc_id, 10), source)
            for doc_id, source in enumerate(sources)
        ],
        DOCUMENTS_SCHEMA,
    )
    plan, repartitioned_plan = (
        sorted(
            plan_mix(df, assign_schedules_round_robin(df, [[1], [2], [3]])).collect()
        )
        for df in (documents, documents.repartition(5))
    )
    targets = allocate_capped_targets(
        {source: 10 * num_docs for source, num_docs in doc_counts.items()},
        dict(zip(doc_counts, [1, 2, 3] * 2, strict=True)),
    )
    assert {row.source: row.target for row in plan} == pytest.approx(targets)
    assert {len(row.positions) for row in plan if row.source in ("a", None)} == {3}
    assert plan == repartitioned_plan


def test_mix_follows_schedules_throughout_training(spark):
    rows = [
        (doc_id, generate_text(doc_id, 10), ("early", "late", "steady")[doc_id % 3])
        for doc_id in range(900)
    ]
    documents = with_conflicting_columns(
        create_df(spark, rows, DOCUMENTS_SCHEMA), "position size"
    )
    schedules = create_df(
        spark,
        [("early", [4.0, 0.0, 0.0]), ("late", [0.0, 0.0, 4.0]), ("steady", [2.0])],
        SCHEDULES_SCHEMA,
    )
    ordered_rows = build_training_order(
        documents, plan_mix(documents, schedules)
    ).collect()
    cumulative_targets = {
        "early": lambda progress: 2250 * (1 - max(1 - 2 * progress, 0) ** 2),
        "late": lambda progress: 2250 * max(2 * progress - 1, 0) ** 2,
        "steady": lambda progress: 4500 * progress,
    }
    for progress in (0.1, 0.3, 0.5, 0.8, 1):
        docs_read = Counter(
            row.source
            for row in ordered_rows
            if row.position
            <= sum(target_fn(progress) for target_fn in cumulative_targets.values())
        )
        assert all(
            abs(10 * docs_read[source] - target_fn(progress)) <= 6
            for source, target_fn in cumulative_targets.items()
        )
    assert all(
        abs(row.position - 10 * index) <= 25 for index, row in enumerate(ordered_rows)
    )
    assert (
        Counter(row.epoch for row in ordered_rows) == {0: 750, 1: 150}
        and ordered_rows[0].size == "extra"
    )


def test_sources_with_long_documents_meet_targets(spark):
    rows = [
        (doc_id, "word " * (10 if doc_id // 4 % 50 else 500), f"source{doc_id % 4}")
        for doc_id in range(1200)
    ]
    documents = create_df(spark, rows, DOCUMENTS_SCHEMA)
    plan = plan_mix(
        documents, assign_schedules_round_robin(documents, [[1]]), budget=1.333
    ).collect()
    for source in {row.source for row in plan}:
        source_rows = [row for row in plan if row.source == source]
        assert (
            abs(
                sum(row.size * len(row.positions) for row in source_rows)
                - source_rows[0].target
            )
            <= 5
        )
    assert {(row.size, len(row.positions)) for row in plan} == {
        (10, 1),
        (10, 2),
        (500, 1),
        (500, 2),
    }


def test_handles_edge_case_rows(spark):
    rows = [
        (1, LONG_TEXT, "long"),
        (2, "no schedule", "unlisted"),
        (3, None, "hollow"),
        (4, "no weight", "muted"),
    ]
    schedules = [
        ("long", [1.0]),
        ("long", [1.0]),
        (None, [None, 2.0]),
        ("hollow", [1.0]),
    ]
    schedules += [("muted", [-1.0]), ("absent", None)]
    documents = with_conflicting_columns(
        create_df(
            spark, [*rows, *((*row, None) for row in EDGE_CASE_ROWS)], DOCUMENTS_SCHEMA
        ),
        "size target draw",
    )
    plan = plan_mix(documents, create_df(spark, schedules, SCHEDULES_SCHEMA)).collect()
    assert sorted((row.doc_id, row.size, len(row.positions)) for row in plan) == [
        *[(-6, 3, 3), (-5, 2, 3), (-4, 4, 3), (-3, 0, 0), (-2, 0, 0), (-1, 0, 0)],
        *[(1, 90_101, 1), (2, 2, 0), (3, 0, 0), (4, 2, 0)],
    ]


def test_empty_input_returns_no_rows(spark):
    documents = create_df(spark, [], DOCUMENTS_SCHEMA)
    assert (
        build_training_order(
            documents,
            plan_mix(documents, assign_schedules_round_robin(documents, [[1]])),
        ).collect()
        == []
    )
