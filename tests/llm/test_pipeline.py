from itertools import pairwise

import pytest

from corpus_pipeline import STAGES, run
from emberwatch.llm.frames import stored
from emberwatch.llm.tables import SCHEMAS
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    replace_random_words,
    create_df,
    generate_text,
    with_conflicting_columns,
)

CONFLICTING_COLUMNS = "kept spans secrets position size a.b"


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    create_df(spark, [(1, generate_text(500, 30))], SCHEMAS["benchmark"]).write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    create_df(spark, [], SCHEMAS["documents"]).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    return str(corpus_dir)


def documents(spark, rows):
    return with_conflicting_columns(
        create_df(
            spark, [(*row, "en", None, None) for row in rows], SCHEMAS["documents"]
        ),
        CONFLICTING_COLUMNS,
    )


def test_each_stage_changes_only_expected_documents(spark, tables):
    rows = [(doc_id, generate_text(doc_id, 200)) for doc_id in range(40)]
    rows += [
        (50, generate_text(50, 200).replace(" ", "### ")),
        (51, "too short"),
        (52, generate_text(1, 200)),
    ]
    rows += [
        (53, replace_random_words(generate_text(2, 200), 0, 2)),
        (54, f"{generate_text(54, 200)} {generate_text(500, 12)}"),
    ]
    # Fake test credential.
    rows.append((55, f"{generate_text(55, 200)} token=not-a-real-token"))
    df = documents(spark, rows)
    snapshots = [dict(rows)]
    for name, stage in STAGES[:-1]:
        input_columns = df.columns
        df = stored(stage(spark, df, tables), name)
        assert df.columns == input_columns
        snapshots.append(dict(df.select("doc_id", "text").collect()))
    changed_ids = [
        {doc_id for doc_id, _ in before.items() - after.items()}
        for before, after in pairwise(snapshots)
    ]
    assert changed_ids == [{50, 51}, {52, 53}, {54}, {55}]
    assert snapshots[-1][55].endswith("token=[SECRET]")

    mixed_rows = STAGES[-1][1](spark, df, tables).collect()
    assert {row.doc_id: row.text for row in mixed_rows} == snapshots[-1]
    assert all(
        row.n_chars == len(row.text) and row.kept == "extra" for row in mixed_rows
    )
    assert [row.position for row in mixed_rows] == sorted(
        row.position for row in mixed_rows
    )


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("quality_rules", [1]),
        ("near_dedup", [-6, -5, -4, -3, -2, -1, 1]),
        ("decontamination", [-6, -5, -4, -3, -2, -1, 1]),
        ("secret_scan", [-6, -5, -4, -3, -2, -1, 1]),
        ("source_mixing", [-6, -5, -4, 1]),
    ],
)
def test_handles_edge_case_rows(spark, tables, name, kept):
    rows = dict(STAGES)[name](
        spark,
        documents(spark, [(1, LONG_TEXT), (1, LONG_TEXT), *EDGE_CASE_ROWS]),
        tables,
    ).collect()
    assert sorted(row.doc_id for row in rows) == kept
    assert {(row.doc_id, row.text) for row in rows} <= {
        (1, LONG_TEXT),
        (-6, "the greater text"),
        *EDGE_CASE_ROWS[:5],
    }


def test_all_stages_handle_empty_corpus(spark, tables):
    assert run(spark, tables).collect() == []
