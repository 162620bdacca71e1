"""Stage attempt summaries, task skew and straggler detection."""

from __future__ import annotations

from pyspark.sql import DataFrame

from emberwatch.operators.events import (
    HAS_STAGE_ATTEMPT,
    NOT_RESUBMITTED,
    BYTES_READ_FIELDS,
    STAGE_CLASSES,
    STAGE_ATTEMPT_KEY,
    SUCCEEDED,
    TASK_BYTES,
    parse_distinct_events,
    get_finished_tasks,
)
from emberwatch.plans.grouping import aggregate
from emberwatch.plans.joins import lookup_join, merge_join
from emberwatch.plans.quantiles import exact_quantiles
from emberwatch.session import truncate_lineage

_TASK_TOTALS = {
    "task_ends": "1",
    "failed_tasks": "int(failed)",
    "run_ms": "run_ms",
    "gc_ms": "gc_ms",
    "input_bytes": "input_bytes",
    "shuffle_read_bytes": "coalesce(remote_bytes, 0) + coalesce(local_bytes, 0)",
    "shuffle_write_bytes": "shuffle_write_bytes",
    "output_bytes": "output_bytes",
    "spilled_bytes": "spilled_bytes",
}


def stage_attempts(lines: DataFrame) -> DataFrame:
    """Return each stage attempt's state, timestamps and task metric totals.

    The state and timestamps come from the last completion event, falling back to the last submission.
    """
    stage_fields = ("stage_name", "submitted_ms", "completed_ms", "failure_reason")
    metric_fields = (
        "failed",
        "run_ms",
        "gc_ms",
        *BYTES_READ_FIELDS,
        "shuffle_write_bytes",
        "output_bytes",
        "spilled_bytes",
    )
    events = parse_distinct_events(
        lines,
        (*STAGE_CLASSES, "TaskEnd"),
        *STAGE_ATTEMPT_KEY,
        "end_reason",
        *stage_fields,
        *metric_fields,
        where=f"{HAS_STAGE_ATTEMPT} AND {NOT_RESUBMITTED}",
    )
    attempts = aggregate(
        events.filter("event_class != 'TaskEnd'").selectExpr(
            "*", "event_class = 'StageCompleted' AS done"
        ),
        STAGE_ATTEMPT_KEY,
        f"max_by(struct(done, {', '.join(stage_fields)}), struct(done, seq)) AS info",
    )
    totals = aggregate(
        events.filter("event_class = 'TaskEnd'"),
        STAGE_ATTEMPT_KEY,
        *(f"sum({expr}) AS {name}" for name, expr in _TASK_TOTALS.items()),
    )
    return merge_join(attempts, totals, STAGE_ATTEMPT_KEY, "left").selectExpr(
        *STAGE_ATTEMPT_KEY,
        "info.stage_name",
        "CASE WHEN NOT info.done THEN 'running' WHEN info.failure_reason IS NULL THEN 'complete' ELSE 'failed' END"
        " AS stage_state",
        "timestamp_millis(info.submitted_ms) AS submitted_ts",
        "timestamp_millis(info.completed_ms) AS completed_ts",
        *(f"coalesce({name}, 0) AS {name}" for name in _TASK_TOTALS),
    )


def stage_skew(lines: DataFrame) -> DataFrame:
    """Compute time and data skew per stage attempt as max-to-median ratios over its successful tasks."""
    return _compute_stage_quantiles(_get_successful_tasks(lines)).selectExpr(
        "*",
        "try_divide(max_ms, median_ms) AS time_skew",
        "try_divide(max_bytes, median_bytes) AS data_skew",
    )


def straggler_tasks(lines: DataFrame, factor: float = 1.5) -> DataFrame:
    """Return successful tasks that took more than ``factor`` times their stage attempt's median duration.

    ``data_bound`` marks tasks that also read more than ``factor`` times the median bytes, which
    indicates data skew rather than a slow host.
    """
    tasks = _get_successful_tasks(lines, "seq", "task_id", "host_name")
    medians = _compute_stage_quantiles(tasks).selectExpr(
        *STAGE_ATTEMPT_KEY, "median_ms", "median_bytes"
    )
    return (
        lookup_join(tasks, medians, STAGE_ATTEMPT_KEY)
        .filter(f"duration_ms > {factor} * median_ms")
        .selectExpr(
            "log_id",
            "seq",
            "stage_id",
            "stage_attempt",
            "task_id",
            "host_name",
            "duration_ms",
            "median_ms",
            f"task_bytes > {factor} * median_bytes AS data_bound",
        )
    )


def _get_successful_tasks(lines: DataFrame, *columns: str) -> DataFrame:
    tasks = get_finished_tasks(
        lines,
        *STAGE_ATTEMPT_KEY,
        *BYTES_READ_FIELDS,
        *columns,
        where=f"{SUCCEEDED} AND {HAS_STAGE_ATTEMPT}",
    )
    return truncate_lineage(
        tasks.selectExpr(
            *STAGE_ATTEMPT_KEY, *columns, "duration_ms", f"{TASK_BYTES} AS task_bytes"
        )
    )


def _compute_stage_quantiles(tasks: DataFrame) -> DataFrame:
    """Compute exact quantiles of task duration and bytes read per stage attempt, ranking both in a single pass."""
    unpivoted = tasks.selectExpr(
        *STAGE_ATTEMPT_KEY,
        "stack(2, true, duration_ms, false, task_bytes) AS (is_time, amount)",
    )
    quantiles = exact_quantiles(
        unpivoted,
        [*STAGE_ATTEMPT_KEY, "is_time"],
        "amount",
        {"p50": 0.5, "p95": 0.95, "p100": 1},
    )
    return aggregate(
        quantiles,
        STAGE_ATTEMPT_KEY,
        "max(samples) AS tasks",
        "max(p50) FILTER (WHERE is_time) AS median_ms",
        "max(p95) FILTER (WHERE is_time) AS p95_ms",
        "max(p100) FILTER (WHERE is_time) AS max_ms",
        "max(p50) FILTER (WHERE NOT is_time) AS median_bytes",
        "max(p100) FILTER (WHERE NOT is_time) AS max_bytes",
    )
