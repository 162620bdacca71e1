import zlib

import numpy as np
import pytest

from emberwatch.llm.classifier import TrainingConfig, fit_classifier
from emberwatch.llm.queries import quality_scores
from emberwatch.llm.tables import read_corpus
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    create_df,
    generate_text,
    with_conflicting_columns,
    words,
)

LABELS_SCHEMA = "doc_id BIGINT, label INT"
SMALL_TRAINING_CONFIG = TrainingConfig(classes=3, buckets=4096)


def generate_class_text(seed, num_words=30):
    """Generate synthetic text whose class is encoded only in its word suffixes."""
    return " ".join(
        word + ("", "zz", "##")[seed % 3] for word in words(seed, num_words)
    )


def test_predicts_held_out_labels_on_sample_corpus(spark, sample_dir):
    labels = dict(
        read_corpus(spark, sample_dir, "labels").select("doc_id", "quality").collect()
    )
    rows = quality_scores(spark, sample_dir).collect()
    assert len(rows) == read_corpus(spark, sample_dir, "documents").count()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    held_out = [row for row in rows if row.held_out and row.doc_id in labels]
    assert np.mean([row.predicted == labels[row.doc_id] for row in held_out]) > 0.95


def test_subword_features_classify_unseen_words_without_truncating_text(spark):
    labels = create_df(
        spark, [(doc_id, doc_id % 3) for doc_id in range(90)], LABELS_SCHEMA
    )
    model = fit_classifier(
        create_df(
            spark, [(doc_id, generate_class_text(doc_id)) for doc_id in range(90)]
        ),
        labels,
        SMALL_TRAINING_CONFIG,
    )
    unseen_rows = [
        (doc_id, generate_class_text(doc_id)) for doc_id in range(100, 130)
    ] + [(131, f"{generate_text(1, 3000)} {generate_class_text(131, 60_000)}")]
    assert all(
        np.argmax(row.chances) == row.doc_id % 3
        for row in model.classify(create_df(spark, unseen_rows)).collect()
    )


def test_training_sample_is_bounded_and_independent_of_partitioning(spark):
    documents = create_df(
        spark, [(doc_id, generate_class_text(doc_id)) for doc_id in range(60)]
    )
    labels = create_df(
        spark, [(doc_id, doc_id % 3) for doc_id in range(60)], LABELS_SCHEMA
    )
    config = TrainingConfig(classes=3, max_examples=2)
    model, repartitioned_model = (
        fit_classifier(df, labels, config)
        for df in (documents, documents.repartition(5))
    )
    assert np.array_equal(model.embeddings, repartitioned_model.embeddings)
    assert 0 < model.embeddings.any(axis=1).sum() < 1200
    assert not fit_classifier(
        documents, labels, TrainingConfig(classes=3, max_bytes=10)
    ).embeddings.any()


def test_handles_edge_case_rows(spark):
    documents = with_conflicting_columns(
        create_df(spark, [(1, LONG_TEXT), *EDGE_CASE_ROWS]), "label chances draw"
    )
    labels = [
        (1, 0),
        (-1, 1),
        (-2, 2),
        (-4, None),
        (-5, 1),
        (-5, 2),
        (-6, 7),
        (None, 1),
        (99, 1),
    ]
    model = fit_classifier(
        documents,
        with_conflicting_columns(create_df(spark, labels, LABELS_SCHEMA), "text"),
        SMALL_TRAINING_CONFIG,
    )
    rows = model.classify(documents).collect()
    assert [row.doc_id for row in rows] == [
        1,
        *(doc_id for doc_id, _ in EDGE_CASE_ROWS),
    ]
    assert all(sum(row.chances) == pytest.approx(1) for row in rows)
    assert rows[1].chances == rows[2].chances == rows[3].chances and rows[5] == rows[6]


def test_handles_empty_tables(spark):
    model = fit_classifier(create_df(spark, []), create_df(spark, [], LABELS_SCHEMA))
    assert model.classify(create_df(spark, [(1, "text")])).collect() == [
        (1, [0.5, 0.5])
    ]
    assert model.classify(create_df(spark, [])).collect() == []
