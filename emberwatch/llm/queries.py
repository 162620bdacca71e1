"""Predefined queries over a directory of corpus tables. Each applies one operator to a full table."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberwatch.llm.chat import format_conversations, turns_to_events
from emberwatch.llm.classifier import fit_classifier
from emberwatch.llm.decontamination import find_benchmark_overlaps
from emberwatch.llm.language_models import cross_entropy_difference
from emberwatch.llm.minhash import SimilarityConfig
from emberwatch.llm.mixing import assign_schedules_round_robin, plan_mix
from emberwatch.llm.near_duplicates import cluster_near_duplicates
from emberwatch.llm.paragraphs import remove_repeated_passages
from emberwatch.llm.quality import judge_quality
from emberwatch.llm.secrets import GENERIC_RULES, RULES, find_secrets
from emberwatch.llm.tables import read_corpus
from emberwatch.llm.urls import judge_urls

# Source weights at the start, middle and end of training, with means of 1, 2 and 3: a third of the
# sources decay, a third peak midway and a third ramp up.
SCHEDULES = ((1.5, 1.0, 0.5), (1.5, 2.5, 1.5), (2.0, 3.0, 4.0))

URL_RULES = """
    SELECT * FROM VALUES
        ('org', '/', 'allow'),
        ('example.org', '/es/', 'block'),
        ('example.org', '/en/1', 'block'),
        ('com', '/fr/', 'allow'),
        ('com', '/de/', 'block') AS rules(host, path, verdict)
"""

# Hold out 20% of the documents from training so the classifier can be evaluated.
HOLDOUT_CONDITION = "crc32(string(doc_id)) % 5 = 0"
GOOD_SCORE_THRESHOLD = 0.3


def formatted_conversations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Format each conversation as training text, with a loss mask over the assistant turns."""
    return format_conversations(
        turns_to_events(read_corpus(spark, sf_dir, "conversations"))
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove paragraphs and passages that already appear in an earlier document."""
    return remove_repeated_passages(read_corpus(spark, sf_dir, "documents"))


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score how much more each document resembles those labelled high quality than the full corpus."""
    positive_labels = read_corpus(spark, sf_dir, "labels").filter("quality = 1")
    return cross_entropy_difference(
        read_corpus(spark, sf_dir, "documents"), positive_labels
    )


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster documents, linking pairs whose three-word shingles have at least 85% Jaccard similarity."""
    return cluster_near_duplicates(
        read_corpus(spark, sf_dir, "documents"),
        SimilarityConfig(shingle_words=3, percent=85),
    )


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and hash the matching item IDs."""
    overlaps = find_benchmark_overlaps(
        read_corpus(spark, sf_dir, "documents"), read_corpus(spark, sf_dir, "benchmark")
    )
    return overlaps.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(concat_ws(',', sort_array(CAST(item_ids AS ARRAY<STRING>))), 256) AS items_sha256",
        "contaminated",
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each document's statistics and check whether they are typical for its language and source."""
    return judge_quality(read_corpus(spark, sf_dir, "documents"))


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the allow/block verdict and the matching rule for each page."""
    return judge_urls(read_corpus(spark, sf_dir, "pages"), spark.sql(URL_RULES))


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return how many words the curriculum samples from each document, ordered by first training position."""
    documents = read_corpus(spark, sf_dir, "documents")
    mix_plan = plan_mix(
        documents, assign_schedules_round_robin(documents, SCHEDULES)
    ).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * size(positions) AS taken",
        "source",
        "get(positions, 0) AS first_position",
    )
    return mix_plan.sort(F.asc_nulls_last("first_position"), "doc_id")


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality, training on labels outside the holdout set."""
    documents = read_corpus(spark, sf_dir, "documents")
    train_labels = (
        read_corpus(spark, sf_dir, "labels")
        .filter(f"NOT {HOLDOUT_CONDITION}")
        .selectExpr("doc_id", "quality AS label")
    )
    scored = fit_classifier(documents, train_labels).classify(documents)
    return scored.selectExpr(
        "doc_id",
        f"{HOLDOUT_CONDITION} AS held_out",
        "chances[1] AS score",
        f"int(score >= {GOOD_SCORE_THRESHOLD}D) AS predicted",
    )


def secret_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with counts and a digest of the generic rules' findings.

    Generic rules report the full match, so the span of an assignment starts at the variable name.
    """
    rules = [replace(rule, whole_match=rule in GENERIC_RULES) for rule in RULES]
    generic_kinds = tuple(rule.kind for rule in GENERIC_RULES)

    def format_spans_sql(spans: str) -> str:
        return f"concat_ws(',', transform({spans}, span -> concat_ws(':', span.kind, span.start, span.end)))"

    return find_secrets(read_corpus(spark, sf_dir, "documents"), rules).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(spans, span -> span.kind = '{kind}'))) AS n_{kind}"
            for kind in generic_kinds
        ),
        f"sha2({format_spans_sql(f'filter(spans, span -> span.kind IN {generic_kinds})')}, 256) AS base_sha256",
        f"{format_spans_sql('spans')} AS spans",
    )
