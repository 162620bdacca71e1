"""The metric analyses on a folder of tables. What they store goes below ``spark.checkpoint.dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emberwatch.monitoring import (
    correlations,
    crosschecks,
    gauges,
    heap,
    series,
    sketches,
)
from emberwatch.session import new_scratch_path
from emberwatch.sources.tables import read_table, read_tables


def gauge_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write per-minute and hourly rollups of numeric gauges and return the stored table."""
    return gauges.write_gauge_rollups(
        read_table(spark, data_dir, "snapshots"), new_scratch_path(spark, "rollups")
    )


def approx_task_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each host's task duration quantiles over the trailing week from stored daily summaries."""
    event_lines = read_table(spark, data_dir, "event_lines")
    return sketches.trailing_duration_quantiles(
        sketches.write_duration_summaries(
            event_lines, new_scratch_path(spark, "durations")
        )
    )


def approx_fleet_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate fleet-wide hourly quantiles for each histogram and timer."""
    return sketches.approx_fleet_quantiles(read_table(spark, data_dir, "observations"))


def approx_series_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct metric names, processes and applications per day."""
    return sketches.approx_series_cardinality(read_table(spark, data_dir, "snapshots"))


def decaying_reservoir_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a bounded random sample of each histogram and timer, weighted towards recent values."""
    return sketches.decaying_reservoir_sample(
        read_table(spark, data_dir, "observations")
    )


def gauge_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect anomalous gauge readings by rolling z-score."""
    return gauges.gauge_anomalies(read_table(spark, data_dir, "snapshots"))


def gauge_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise gauge correlations within each application."""
    return correlations.gauge_correlations(read_table(spark, data_dir, "snapshots"))


def metric_key_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each metric with its document key and report key collisions."""
    return series.metric_key_catalog(read_table(spark, data_dir, "snapshots"))


def counter_increases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute counter increases and rates between reports, accounting for counter resets."""
    return series.counter_increases(read_table(spark, data_dir, "snapshots"))


def application_timer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each timer across an application's processes, per minute."""
    return series.application_timer_summary(read_table(spark, data_dir, "snapshots"))


def missed_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in which a process missed its expected reports."""
    return series.missed_reports(read_table(spark, data_dir, "snapshots"))


def heap_pressure_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of sustained high heap utilisation."""
    return heap.heap_pressure_episodes(read_table(spark, data_dir, "snapshots"))


def application_heap_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each application's total heap usage at ten-second intervals."""
    return heap.application_heap_timeline(read_table(spark, data_dir, "snapshots"))


def heap_growth_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each process's heap growth rate and the time until its heap is full."""
    return heap.heap_growth_trends(read_table(spark, data_dir, "snapshots"))


def failed_task_heap_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each failed task with its executor's latest heap reading as of the failure."""
    tables = read_tables(spark, data_dir, "event_lines", "app_configs", "snapshots")
    return crosschecks.failed_task_heap_context(*tables)


def stage_heap_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise executor heap usage during each stage attempt."""
    return crosschecks.stage_heap_profile(
        *read_tables(spark, data_dir, "event_lines", "app_configs", "snapshots")
    )


def executor_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile executors and their task counts between events and metrics."""
    return crosschecks.executor_reconciliation(
        *read_tables(spark, data_dir, "event_lines", "app_configs", "snapshots")
    )
