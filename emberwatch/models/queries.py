"""The models on a folder of tables. They are saved below ``spark.checkpoint.dir``."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from emberwatch.functions.times import epoch_ms
from emberwatch.models import executors, messages, stages, tasks
from emberwatch.session import truncate_lineage, new_scratch_path
from emberwatch.sources.tables import read_table, read_tables

TRAINING_END = datetime(2025, 3, 8, tzinfo=UTC)


def task_failure_model(
    spark: SparkSession, data_dir: str, train_until: datetime = TRAINING_END
) -> DataFrame:
    """Train on tasks launched before ``train_until`` and predict the failure probability of the rest."""
    examples = truncate_lineage(
        tasks.build_failure_examples(
            *read_tables(spark, data_dir, "event_lines", "app_configs")
        )
    )
    train_filter = f"launch_ms < {epoch_ms(train_until)}"
    path = new_scratch_path(spark, "failure-model")
    tasks.train_failure_model(examples.filter(train_filter), path)
    return tasks.score_failures(examples.filter(f"NOT {train_filter}"), path)


def task_duration_model(
    spark: SparkSession, data_dir: str, train_until: datetime = TRAINING_END
) -> DataFrame:
    """Train on tasks launched before ``train_until`` and predict the duration of the rest."""
    examples = truncate_lineage(
        tasks.build_duration_examples(
            *read_tables(spark, data_dir, "event_lines", "app_configs")
        )
    )
    train_filter = f"launch_ms < {epoch_ms(train_until)}"
    path = new_scratch_path(spark, "duration-model")
    is_trained = tasks.train_duration_model(examples.filter(train_filter), path)
    return tasks.score_durations(
        examples.filter(f"NOT {train_filter}"), path if is_trained else None
    )


def stage_workload_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stage attempt with its features and workload cluster."""
    return stages.stage_workload_clusters(
        read_table(spark, data_dir, "event_lines"), new_scratch_path(spark, "centres")
    )


def failure_message_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group task failures by cause and learnt message template."""
    return messages.failure_message_templates(
        read_table(spark, data_dir, "event_lines")
    )


def executor_anomaly_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the executor baseline, then rank all executors by anomaly score."""
    tables = read_tables(spark, data_dir, "event_lines", "app_configs", "snapshots")
    features = truncate_lineage(executors.executor_features(*tables))
    baseline = executors.fit_baseline(features)
    baseline.save(spark, new_scratch_path(spark, "executor-model"))
    return executors.rank_executors(features, baseline)
