"""Five-stage pipeline that turns raw documents into a training data mix.

Each stage takes the SparkSession, the previous stage's output, and the directory of corpus tables.
Every stage except the last preserves its input columns, including any extra ones. All stages drop
rows with a null ``doc_id``, deduplicate by ``doc_id`` (keeping the row with the maximum ``text``),
process text without truncation, and return an empty DataFrame for empty input.

    spark-submit corpus_pipeline.py <tables directory> <output directory>
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberwatch.functions.quoting import identifier
from emberwatch.llm.decontamination import find_benchmark_overlaps
from emberwatch.llm.frames import deduplicate_by_doc_id, with_join_hint, stored
from emberwatch.llm.mixing import (
    assign_schedules_round_robin,
    plan_mix,
    build_training_order,
)
from emberwatch.llm.near_duplicates import cluster_near_duplicates
from emberwatch.llm.quality import judge_quality
from emberwatch.llm.queries import SCHEDULES
from emberwatch.llm.secrets import redact_secrets
from emberwatch.llm.tables import read_corpus
from emberwatch.session import get_session


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, empty, too short or repetitive, as well as outliers within each cohort."""
    docs = deduplicate_by_doc_id(docs)
    return _exclude_rejected(docs, judge_quality(docs).filter("NOT kept"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ``doc_id`` in each near-duplicate cluster.

    Clustering uses an 80% similarity threshold on five-word shingles. Documents with no words are always kept.
    """
    docs = deduplicate_by_doc_id(docs)
    return _exclude_rejected(docs, cluster_near_duplicates(docs).filter("NOT kept"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a ten-word n-gram with a benchmark item.

    Benchmark items shorter than ten words must appear in full. Documents with null text are kept.
    """
    docs = deduplicate_by_doc_id(docs)
    return _exclude_rejected(
        docs,
        find_benchmark_overlaps(docs, read_corpus(spark, sf_dir, "benchmark")).filter(
            "contaminated"
        ),
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials in ``text`` and recompute ``n_chars``. Both columns are null when the input text is null."""
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast("bigint"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the training sequence, with one row per document per ``epoch``, sorted by ``position``.

    Documents with no words are excluded.
    """
    docs = deduplicate_by_doc_id(docs)
    return build_training_order(
        docs, plan_mix(docs, assign_schedules_round_robin(docs, SCHEDULES))
    )


STAGES = [
    ("quality_rules", drop_low_quality),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secret_scan", mask_secrets),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages in order, materializing each intermediate result to the shared directory for the next stage."""
    docs = read_corpus(spark, sf_dir, "documents")
    *upstream_stages, (_, final_stage) = STAGES
    for name, stage in upstream_stages:
        docs = stored(stage(spark, docs, sf_dir), name)
    return final_stage(spark, docs, sf_dir)


def _exclude_rejected(docs: DataFrame, rejected_docs: DataFrame) -> DataFrame:
    rejected_ids = with_join_hint(stored(rejected_docs.select("doc_id"), "rejected"))
    return docs.join(rejected_ids, "doc_id", "anti").select(
        *map(identifier, docs.columns)
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training mix."
    )
    parser.add_argument(
        "tables", help="the folder that holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output", help="a new folder for the mix, whose files are in training order"
    )
    arguments = parser.parse_args()
    run(get_session(), arguments.tables).write.parquet(arguments.output)
