"""Task attempt summaries and task time breakdowns."""

from __future__ import annotations

from pyspark.sql import DataFrame

from emberwatch.operators.events import (
    SUCCEEDED,
    TASK_CLASSES,
    get_finished_tasks,
    parse_events,
)
from emberwatch.plans.grouping import aggregate


def task_attempts(lines: DataFrame) -> DataFrame:
    """Return one row per task attempt, using the latest non-null value of each field across its events."""

    def latest_value_expr(expr: str) -> str:
        return f"max_by({expr}, seq) FILTER (WHERE {expr} IS NOT NULL)"

    def latest_time_expr(field: str) -> str:
        # A timestamp that is not set yet is logged as 0.
        return latest_value_expr(f"nullif({field}, 0)")

    scheduling_fields = (
        "stage_id",
        "stage_attempt",
        "attempt_no",
        "executor_id",
        "host_name",
        "locality",
    )
    time_fields = {
        "launch_ts": "launch_ms",
        "getting_result_ts": "fetch_ms",
        "finish_ts": "finish_ms",
    }
    end_fields = ("end_reason", "run_ms")
    return aggregate(
        parse_events(
            lines,
            TASK_CLASSES,
            "task_id",
            *scheduling_fields,
            *time_fields.values(),
            *end_fields,
            where="task_id IS NOT NULL",
        ),
        ["log_id", "task_id"],
        *(f"{latest_value_expr(name)} AS {name}" for name in scheduling_fields),
        *(
            f"timestamp_millis({latest_time_expr(field)}) AS {name}"
            for name, field in time_fields.items()
        ),
        *(f"{latest_value_expr(name)} AS {name}" for name in end_fields),
        f"{latest_time_expr('finish_ms')} - {latest_time_expr('launch_ms')} AS duration_ms",
        "bool_or(event_class = 'TaskStart') AS has_start",
        "bool_or(event_class = 'TaskEnd') AS has_end",
    )


def task_time_breakdown(lines: DataFrame) -> DataFrame:
    """Sum task time by phase for each log and locality level. Any remaining time counts as scheduler delay."""
    phases = ("deserialize_ms", "run_ms", "serialize_ms", "gc_ms", "fetch_wait_ms")
    tasks = get_finished_tasks(lines, "locality", "fetch_ms", *phases).selectExpr(
        "log_id",
        "coalesce(locality, '') AS locality",
        "duration_ms",
        *(f"coalesce({phase}, 0) AS {phase}" for phase in phases),
        "IF(fetch_ms BETWEEN 1 AND finish_ms, finish_ms - fetch_ms, 0) AS getting_result_ms",
    )
    scheduler_delay_expr = (
        "duration_ms - deserialize_ms - run_ms - serialize_ms - getting_result_ms"
    )
    return aggregate(
        tasks,
        ["log_id", "locality"],
        "count(*) AS tasks",
        *(
            f"sum({name}) AS {name}"
            for name in ("duration_ms", *phases, "getting_result_ms")
        ),
        f"sum(greatest({scheduler_delay_expr}, 0)) AS scheduler_delay_ms",
    )


def wasted_task_time(lines: DataFrame) -> DataFrame:
    """Return the time spent on failed and killed task attempts per log, with retry and speculative execution counts."""
    totals = aggregate(
        get_finished_tasks(lines, "failed", "killed", "speculative", "attempt_no"),
        ["log_id"],
        "sum(duration_ms) AS task_ms",
        "sum(IF(failed, duration_ms, 0)) AS failed_ms",
        "sum(IF(killed AND failed IS NOT TRUE, duration_ms, 0)) AS killed_ms",
        "count_if(attempt_no > 0 AND speculative IS NOT TRUE) AS retries",
        "count_if(speculative) AS speculative_tasks",
        f"count_if(speculative AND {SUCCEEDED}) AS speculative_wins",
    )
    return totals.selectExpr(
        "log_id",
        "task_ms",
        "failed_ms",
        "killed_ms",
        "try_divide(failed_ms + killed_ms, task_ms) AS waste_share",
        "retries",
        "speculative_tasks",
        "speculative_wins",
    )
