"""Cross-checks between event logs and metrics, joined on each log's configured application id."""

from __future__ import annotations

from pyspark.sql import DataFrame

from emberwatch.functions.names import is_full_name, split_metric_names
from emberwatch.monitoring.gauges import PROCESS_KEYS, extract_numeric_gauges
from emberwatch.monitoring.heap import MAX_STALENESS_MS, HEAP_USED
from emberwatch.operators.events import (
    HAS_STAGE_ATTEMPT,
    NOT_RESUBMITTED,
    STAGE_ATTEMPT_KEY,
    parse_distinct_events,
    failed_tasks,
)
from emberwatch.plans.chunks import chunk_by_hour
from emberwatch.plans.grouping import aggregate
from emberwatch.plans.intervals import (
    explode_intervals_to_cells,
    explode_points_to_cells,
)
from emberwatch.plans.joins import lookup_join, merge_join
from emberwatch.plans.scans import last_non_null, with_running_aggregates

_COMPLETED_TASKS = "executor.threadpool.completeTasks"


def failed_task_heap_context(
    event_lines: DataFrame, configs: DataFrame, readings: DataFrame
) -> DataFrame:
    """Return each failed task with its executor's latest heap reading from the minute before the failure."""
    task_ends = failed_tasks(
        event_lines, "executor_id", "end_reason", "finish_ms", "ingest_ts"
    )
    failures = _with_application_id(task_ends, configs, "left").selectExpr(
        "*", "coalesce(nullif(finish_ms, 0), unix_millis(ingest_ts)) AS ms"
    )
    # As-of join: union failure times with readings and forward-fill per process. Readings sort first on ties.
    join_keys = [*PROCESS_KEYS, "ms"]
    failure_times = failures.selectExpr(*join_keys, "true AS asked").dropna().distinct()
    heap = extract_numeric_gauges(readings, HEAP_USED).selectExpr(
        *join_keys, "false AS asked", "struct(ms, value) AS reading"
    )
    timeline = heap.unionByName(failure_times, allowMissingColumns=True)
    latest_readings = (
        with_running_aggregates(
            timeline,
            PROCESS_KEYS,
            chunk_by_hour("ms"),
            ["ms", "asked"],
            latest=last_non_null("reading"),
        )
        .filter(f"asked AND ms - latest.ms <= {MAX_STALENESS_MS}")
        .selectExpr(
            *join_keys,
            "timestamp_millis(latest.ms) AS reading_ts",
            "latest.value AS heap_used",
        )
    )
    return lookup_join(failures, latest_readings, join_keys, "left").selectExpr(
        "log_id",
        "seq",
        "executor_id",
        "end_reason",
        "timestamp_millis(ms) AS failed_ts",
        "reading_ts",
        "heap_used",
    )


def stage_heap_profile(
    event_lines: DataFrame, configs: DataFrame, readings: DataFrame
) -> DataFrame:
    """Summarise the heap usage of an application's executors during each completed stage attempt.

    Readings are pre-aggregated per executor into hierarchical time buckets (cells), so a long stage
    joins to a few summaries per executor rather than to every reading.
    """
    is_valid = (
        f"{HAS_STAGE_ATTEMPT} AND submitted_ms IS NOT NULL AND completed_ms IS NOT NULL"
    )
    attempts = aggregate(
        parse_distinct_events(
            event_lines,
            ["StageCompleted"],
            *STAGE_ATTEMPT_KEY,
            "submitted_ms",
            "completed_ms",
            where=is_valid,
        ),
        STAGE_ATTEMPT_KEY,
        "max_by(submitted_ms, seq) AS from_ms",
        "max_by(completed_ms, seq) AS to_ms",
    )
    cell_keys = ["application_id", "level", "cell"]
    summaries = aggregate(
        explode_points_to_cells(
            extract_numeric_gauges(readings, HEAP_USED).filter(
                "executor_id != 'driver'"
            ),
            "ms",
        ),
        [*cell_keys, "exact_ms", "executor_id"],
        "count(*) AS samples",
        "sum(value) AS heap_sum",
        "max(value) AS heap_max",
    )
    attempt_cells = explode_intervals_to_cells(
        _with_application_id(attempts, configs), "from_ms", "to_ms"
    )
    profiles = aggregate(
        lookup_join(attempt_cells, summaries, cell_keys).filter(
            "coalesce(exact_ms BETWEEN from_ms AND to_ms, true)"
        ),
        STAGE_ATTEMPT_KEY,
        "sum(samples) AS samples",
        "count(DISTINCT executor_id) AS reporting",
        "max(heap_max) AS peak_heap",
        "sum(heap_sum) / sum(samples) AS mean_heap",
    )
    return merge_join(attempts, profiles, STAGE_ATTEMPT_KEY, "left").selectExpr(
        *STAGE_ATTEMPT_KEY,
        "coalesce(samples, 0) AS readings",
        "coalesce(reporting, 0) AS executors",
        "peak_heap",
        "mean_heap",
    )


def executor_reconciliation(
    event_lines: DataFrame, configs: DataFrame, readings: DataFrame
) -> DataFrame:
    """Report whether each executor appears in events, metrics or both, and compare the task counts."""
    events = parse_distinct_events(
        event_lines,
        ("ExecutorAdded", "TaskEnd"),
        "executor_id",
        "end_reason",
        where="executor_id IS NOT NULL",
    )
    counts_per_log = aggregate(
        events,
        ["log_id", "executor_id"],
        f"count_if(event_class = 'TaskEnd' AND {NOT_RESUBMITTED}) AS ends",
    )
    event_counts = _with_application_id(counts_per_log, configs).selectExpr(
        *PROCESS_KEYS, "ends"
    )
    processes = (
        readings.filter(is_full_name()).selectExpr(*split_metric_names()).drop("metric")
    )
    metric_counts = extract_numeric_gauges(readings, _COMPLETED_TASKS).selectExpr(
        *PROCESS_KEYS, "ms", "value"
    )
    combined = event_counts.unionByName(
        processes, allowMissingColumns=True
    ).unionByName(metric_counts, allowMissingColumns=True)
    return aggregate(
        combined.filter("executor_id != 'driver'"),
        PROCESS_KEYS,
        "bool_or(ends IS NOT NULL) AS in_events",
        "bool_or(ends IS NULL) AS in_metrics",
        "coalesce(sum(ends), 0) AS task_ends",
        "max_by(value, ms) AS reported_tasks",
    ).selectExpr("*", "task_ends - reported_tasks AS difference")


def _with_application_id(
    df: DataFrame, configs: DataFrame, how: str = "inner"
) -> DataFrame:
    return lookup_join(
        df, configs.selectExpr("log_id", "app_id AS application_id"), ["log_id"], how
    )
