"""Host-level and cluster-level metrics across all applications."""

from __future__ import annotations

from pyspark.sql import DataFrame

from emberwatch.functions.times import DAY_MS, HOUR_MS, MINUTE_MS, floor_to, utc_day
from emberwatch.operators.events import (
    HAS_STAGE_ATTEMPT,
    STAGE_ATTEMPT_KEY,
    SUCCEEDED,
    get_finished_tasks,
)
from emberwatch.plans.grouping import aggregate
from emberwatch.plans.intervals import explode_boundaries, split_intervals
from emberwatch.plans.joins import lookup_join, merge_join


def host_health(lines: DataFrame) -> DataFrame:
    """Return each host's daily task failure rate and slowdown relative to the same stages on other hosts.

    The peer baseline is the stage attempt's totals minus the host's own, which avoids a self-join on tasks.
    """
    tasks = get_finished_tasks(
        lines,
        *STAGE_ATTEMPT_KEY,
        "host_name",
        "failed",
        where=f"{HAS_STAGE_ATTEMPT} AND host_name IS NOT NULL",
    )
    stage_host_key = (*STAGE_ATTEMPT_KEY, "host_name")
    host_totals = aggregate(
        tasks,
        [*stage_host_key, f"{utc_day('finish_ms')} AS finish_day"],
        "count(*) AS tasks",
        "count_if(failed) AS failures",
        f"count_if({SUCCEEDED}) AS successes",
        f"sum(IF({SUCCEEDED}, duration_ms, 0)) AS success_ms",
    )
    stage_totals = aggregate(
        tasks.filter(SUCCEEDED),
        STAGE_ATTEMPT_KEY,
        "count(*) AS all_successes",
        "sum(duration_ms) AS all_ms",
    )
    host_window = f"OVER (PARTITION BY {', '.join(stage_host_key)})"
    peer_mean_expr = f"try_divide(all_ms - sum(success_ms) {host_window}, all_successes - sum(successes) {host_window})"
    with_peer_mean = lookup_join(
        host_totals, stage_totals, STAGE_ATTEMPT_KEY, "left"
    ).selectExpr("*", f"nullif({peer_mean_expr}, 0) AS peer_ms")
    compared_tasks_expr = "sum(IF(peer_ms IS NULL, 0, successes))"
    return aggregate(
        with_peer_mean,
        ["host_name", "finish_day"],
        "sum(tasks) AS tasks",
        "sum(failures) AS failed_tasks",
        "sum(failures) / sum(tasks) AS failure_rate",
        f"{compared_tasks_expr} AS compared_tasks",
        f"try_divide(sum(success_ms / peer_ms), {compared_tasks_expr}) AS slowdown",
    )


def host_contention(lines: DataFrame) -> DataFrame:
    """Return the total pairwise overlap between each log's tasks and other logs' tasks on the same host.

    Pairs are never materialized. A task's overlap is the increase in the host's cumulative task time
    between its launch and finish, minus its own log's contribution. Tasks are split at hour boundaries
    so that each host and hour can be processed independently.
    """

    def cumulative_task_time_expr(partition_cols: str) -> str:
        running_window = f"OVER (PARTITION BY {partition_cols} ORDER BY at_ms ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
        return f"(at_ms * sum(change) {running_window} - sum(change * at_ms) {running_window})"

    log_host_key = ("log_id", "host_name")
    tasks = get_finished_tasks(
        lines, "host_name", where="host_name IS NOT NULL AND launch_ms < finish_ms"
    )
    hour_intervals = split_intervals(
        tasks, "launch_ms", "finish_ms", HOUR_MS
    ).selectExpr(
        *log_host_key,
        f"{floor_to('launch_ms', HOUR_MS)} AS hour",
        "launch_ms - hour AS from_ms",
        "finish_ms - hour AS to_ms",
    )
    deltas = aggregate(
        explode_boundaries(hour_intervals, [*log_host_key, "hour"], "from_ms", "to_ms"),
        [*log_host_key, "hour", "at_ms"],
        "sum(change) AS change",
    )
    other_logs_time_expr = f"{cumulative_task_time_expr('hour, host_name')} - {cumulative_task_time_expr('hour, host_name, log_id')}"
    cumulative_times = deltas.repartition("hour", "host_name").selectExpr(
        "*", f"{other_logs_time_expr} AS foreign_ms"
    )
    overlaps = aggregate(
        cumulative_times, log_host_key, "sum(-change * foreign_ms) AS overlap_ms"
    )
    totals = aggregate(
        tasks, log_host_key, "count(*) AS tasks", "sum(duration_ms) AS task_ms"
    )
    return merge_join(totals, overlaps, log_host_key).selectExpr(
        "*", "overlap_ms / task_ms AS mean_foreign_tasks"
    )


def cluster_task_concurrency(lines: DataFrame) -> DataFrame:
    """Return the peak and mean number of concurrent tasks per minute across all applications.

    Tasks are split at minute boundaries so that each minute can be processed independently.
    """
    tasks = get_finished_tasks(lines, where="launch_ms < finish_ms").selectExpr(
        "log_id", "launch_ms", "finish_ms"
    )
    # Split by day first to keep the per-row array of intervals small, even for extremely long tasks.
    day_intervals = split_intervals(tasks, "launch_ms", "finish_ms", DAY_MS)
    minute_intervals = split_intervals(
        day_intervals, "launch_ms", "finish_ms", MINUTE_MS
    ).selectExpr(
        "*", f"timestamp_millis({floor_to('launch_ms', MINUTE_MS)}) AS minute_start"
    )
    deltas = aggregate(
        explode_boundaries(
            minute_intervals, ["minute_start"], "launch_ms", "finish_ms"
        ),
        ["minute_start", "at_ms"],
        "sum(change) AS change",
    )
    concurrency = deltas.selectExpr(
        "minute_start",
        "sum(change) OVER (PARTITION BY minute_start ORDER BY at_ms) AS level",
    )
    usage = aggregate(
        minute_intervals,
        ["minute_start"],
        f"sum(finish_ms - launch_ms) / {MINUTE_MS} AS mean_tasks",
        "count(DISTINCT log_id) AS logs",
    )
    return merge_join(
        aggregate(concurrency, ["minute_start"], "max(level) AS peak_tasks"),
        usage,
        ["minute_start"],
    )
