"""Application attempts and their jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from emberwatch.operators.events import (
    APPLICATION_CLASSES,
    JOB_CLASSES,
    classify_lines,
    parse_distinct_events,
    first_event_expr,
    last_event_expr,
    parse_events,
)
from emberwatch.plans.chunks import sample_chunks
from emberwatch.plans.grouping import aggregate, deduplicate_rows
from emberwatch.plans.joins import lookup_join, merge_join
from emberwatch.plans.scans import with_trailing_aggregates
from emberwatch.session import truncate_lineage


def application_runs(lines: DataFrame, configs: DataFrame) -> DataFrame:
    """Summarize each log that has events: user, start and end times, and job, task, failure and executor counts.

    Uses the first application start event and the last end event. The application ID and name fall
    back to the configuration if the start event does not provide them.
    """
    fields = (
        "own_ms",
        "given_id",
        "given_name",
        "user_name",
        "job_id",
        "job_result",
        "executor_id",
        "failed",
    )
    events = deduplicate_rows(
        classify_lines(lines, fields)
        .filter("event_class IS NOT NULL")
        .selectExpr(
            "log_id",
            "seq",
            "event_class",
            "own_ms",
            "given_id",
            "given_name",
            "user_name",
            "IF(event_class = 'ExecutorAdded', executor_id, string(job_id)) AS subject",
            "coalesce(failed, job_result = 'JobFailed') AS failed",
        )
    )
    subject_counts = aggregate(
        events,
        ["log_id", "event_class", "subject"],
        "count(*) AS events",
        "count_if(failed) AS failures",
    )
    log_counts = aggregate(
        subject_counts,
        ["log_id"],
        "count(subject) FILTER (WHERE event_class = 'JobStart') AS jobs",
        "count(subject) FILTER (WHERE event_class = 'JobEnd' AND failures > 0) AS failed_jobs",
        "sum(IF(event_class = 'TaskEnd', events, 0)) AS task_ends",
        "sum(IF(event_class = 'TaskEnd', failures, 0)) AS failed_tasks",
        "count(subject) FILTER (WHERE event_class = 'ExecutorAdded') AS executors",
    )
    app_configs = configs.selectExpr("log_id", "app_id", "app_name")
    return (
        merge_join(log_counts, _get_run_bounds(events), ["log_id"], "left")
        .join(app_configs, "log_id", "left")
        .selectExpr(
            "log_id",
            "coalesce(started.given_id, app_id) AS application_id",
            "coalesce(started.given_name, app_name) AS application_name",
            "started.user_name",
            "timestamp_millis(started.own_ms) AS start_ts",
            "timestamp_millis(ended.own_ms) AS end_ts",
            "ended.own_ms - started.own_ms AS duration_ms",
            "ended IS NOT NULL AS finished",
            *log_counts.columns[1:],
        )
    )


def job_runs(lines: DataFrame) -> DataFrame:
    """Return each job's duration, result and stage counts, based on its first start and last end event.

    A stage is skipped if the job lists it but the log has no submission event for it.
    """
    events = parse_distinct_events(
        lines,
        (*JOB_CLASSES, "StageSubmitted"),
        "job_id",
        "own_ms",
        "job_result",
        "stage_ids",
        "stage_id",
    )
    jobs = aggregate(
        events.filter("job_id IS NOT NULL"),
        ["log_id", "job_id"],
        f"{first_event_expr('JobStart', 'own_ms', 'stage_ids')} AS started",
        f"{last_event_expr('JobEnd', 'own_ms', 'job_result')} AS ended",
    )
    job_stages = jobs.selectExpr(
        "log_id",
        "job_id",
        "timestamp_millis(started.own_ms) AS submitted_ts",
        "timestamp_millis(ended.own_ms) AS completed_ts",
        "ended.own_ms - started.own_ms AS duration_ms",
        "ended.job_result",
        "started IS NOT NULL AS has_start",
        "explode_outer(array_distinct(started.stage_ids)) AS stage_id",
    )
    submitted_stages = (
        events.filter("stage_id IS NOT NULL")
        .selectExpr("log_id", "stage_id", "true AS submitted")
        .distinct()
    )
    return aggregate(
        lookup_join(job_stages, submitted_stages, ["log_id", "stage_id"], "left"),
        job_stages.columns[:-1],
        "IF(has_start, count(stage_id), NULL) AS stages",
        "IF(has_start, count(stage_id) - count(submitted), NULL) AS skipped_stages",
    ).drop("has_start")


def run_regressions(
    lines: DataFrame, history: int = 5, min_history: int = 3, threshold: float = 1.5
) -> DataFrame:
    """Compare each finished run's duration with the median of the previous ``history`` runs of the same name."""
    events = parse_events(
        lines, APPLICATION_CLASSES, "own_ms", "given_id", "given_name", "user_name"
    )
    runs = truncate_lineage(
        _get_run_bounds(events)
        .filter("started.given_name IS NOT NULL AND ended.own_ms > started.own_ms")
        .selectExpr(
            "log_id",
            "started.given_name AS application_name",
            "timestamp_millis(started.own_ms) AS start_ts",
            "ended.own_ms - started.own_ms AS duration_ms",
        )
    )
    partition_by = ["application_name"]
    order_by = ["start_ts", "log_id"]
    chunks = sample_chunks(runs, partition_by, order_by)
    return with_trailing_aggregates(
        runs,
        partition_by,
        chunks,
        order_by,
        history,
        earlier="collect_list(duration_ms)",
    ).selectExpr(
        *runs.columns,
        "size(earlier) AS earlier_runs",
        "get(sort_array(earlier), int(earlier_runs div 2)) AS baseline_ms",
        "duration_ms / baseline_ms AS ratio",
        f"coalesce(earlier_runs >= {min_history} AND ratio > {threshold}, false) AS regressed",
    )


def _get_run_bounds(events: DataFrame) -> DataFrame:
    """Return each log's first application start and last end event as the structs ``started`` and ``ended``."""
    return aggregate(
        events.filter("event_class IN ('ApplicationStart', 'ApplicationEnd')"),
        ["log_id"],
        f"{first_event_expr('ApplicationStart', 'own_ms', 'given_id', 'given_name', 'user_name')} AS started",
        f"{last_event_expr('ApplicationEnd', 'own_ms')} AS ended",
    )
