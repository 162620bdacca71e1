"""Executor analyses: lifetimes, utilization and the impact of executor loss."""

from __future__ import annotations

from pyspark.sql import DataFrame

from emberwatch.functions.times import DAY_MS, utc_day
from emberwatch.operators.events import (
    BLOCK_MANAGER_CLASSES,
    EVENT_MS,
    EXECUTOR_CLASSES,
    NOT_RESUBMITTED,
    parse_distinct_events,
    first_event_expr,
    plan_log_chunks,
    parse_events,
)
from emberwatch.plans.chunks import chunk_by_hour
from emberwatch.plans.grouping import aggregate
from emberwatch.plans.intervals import split_intervals
from emberwatch.plans.joins import lookup_join, merge_join
from emberwatch.plans.scans import (
    last_non_null,
    max_before,
    with_running_aggregates,
    running_sum,
)

_EXECUTOR_KEY = ("log_id", "executor_id")
_LIFETIME_FIELDS = ("executor_id", "own_ms", "host_name", "cores", "removed_reason")


def executor_lifetimes(lines: DataFrame) -> DataFrame:
    """Return each executor's host, lifetime and removal reason. Only ``ExecutorAdded`` events provide the host."""
    return _compute_lifetimes(
        parse_events(lines, EXECUTOR_CLASSES, *_LIFETIME_FIELDS), lines
    ).selectExpr(
        *_EXECUTOR_KEY,
        "host_name",
        "cores",
        "timestamp_millis(added_ms) AS added_ts",
        "timestamp_millis(removed_ms) AS removed_ts",
        "removed_reason",
        "IF(end_ms < added_ms, 0, end_ms - added_ms) AS lifetime_ms",
    )


def executor_utilization(lines: DataFrame) -> DataFrame:
    """Return each executor's busy time, core utilization and longest idle period."""
    events = parse_distinct_events(
        lines,
        (*EXECUTOR_CLASSES, "TaskEnd"),
        *_LIFETIME_FIELDS,
        "launch_ms",
        "finish_ms",
        "end_reason",
    )
    lifetimes = (
        _compute_lifetimes(events, lines)
        .filter("end_ms > added_ms")
        .selectExpr(*_EXECUTOR_KEY, "cores", "added_ms", "end_ms")
    )
    tasks = events.filter(
        f"{NOT_RESUBMITTED} AND launch_ms > 0 AND finish_ms > launch_ms"
    )
    clipped_intervals = lookup_join(
        tasks.selectExpr(*_EXECUTOR_KEY, "launch_ms", "finish_ms"),
        lifetimes,
        _EXECUTOR_KEY,
    ).selectExpr(
        *_EXECUTOR_KEY,
        "greatest(launch_ms, added_ms) AS from_ms",
        "least(finish_ms, end_ms) AS to_ms",
    )
    intervals_by_start = aggregate(
        clipped_intervals.filter("to_ms > from_ms"),
        [*_EXECUTOR_KEY, "from_ms"],
        "max(to_ms) AS to_ms",
        "sum(to_ms - from_ms) AS task_ms",
    )
    # To avoid double-counting overlaps, a task only adds busy time after the latest end of earlier tasks.
    with_prior_end = with_running_aggregates(
        intervals_by_start,
        _EXECUTOR_KEY,
        chunk_by_hour("from_ms"),
        ["from_ms"],
        reached=max_before("to_ms"),
    )
    usage = aggregate(
        with_prior_end,
        _EXECUTOR_KEY,
        "sum(task_ms) AS worked",
        "sum(greatest(to_ms - greatest(from_ms, reached), 0)) AS covered",
        "max(from_ms - reached) AS longest_pause",
        "min(from_ms) AS first_ms",
        "max(to_ms) AS last_ms",
    )
    return merge_join(lifetimes, usage, _EXECUTOR_KEY, "left").selectExpr(
        *_EXECUTOR_KEY,
        "end_ms - added_ms AS lifetime_ms",
        "coalesce(worked, 0) AS task_ms",
        "coalesce(covered, 0) AS busy_ms",
        "coalesce(greatest(first_ms - added_ms, longest_pause, end_ms - last_ms), lifetime_ms) AS longest_idle_ms",
        "IF(cores > 0, task_ms / (double(cores) * lifetime_ms), NULL) AS utilization",
    )


def executor_loss_impact(lines: DataFrame) -> DataFrame:
    """Summarize the interrupted tasks, lost task time, and affected stages and jobs of each removed executor."""
    fields = (
        "executor_id",
        "own_ms",
        "removed_reason",
        "task_id",
        "stage_id",
        "job_id",
        "stage_ids",
    )
    events = parse_distinct_events(
        lines, ("ExecutorRemoved", "TaskStart", "TaskEnd", "JobStart"), *fields
    )
    removals = aggregate(
        events.filter(
            "event_class = 'ExecutorRemoved' AND executor_id IS NOT NULL AND own_ms IS NOT NULL"
        ),
        _EXECUTOR_KEY,
        "min_by(own_ms, seq) AS removed_ms",
        "min_by(removed_reason, seq) AS removed_reason",
    )
    tasks = aggregate(
        events.filter("task_id IS NOT NULL"),
        ["log_id", "task_id"],
        f"{first_event_expr('TaskStart', 'executor_id', 'stage_id', 'own_ms AS launch_ms')} AS started",
        "min(own_ms) FILTER (WHERE event_class = 'TaskEnd' AND own_ms > 0) AS finish_ms",
    ).selectExpr("log_id", "started.*", "finish_ms")
    interrupted_tasks = lookup_join(
        tasks.filter("launch_ms > 0"), removals, _EXECUTOR_KEY
    ).filter("launch_ms <= removed_ms AND coalesce(finish_ms >= removed_ms, true)")
    stage_losses = aggregate(
        interrupted_tasks,
        [*_EXECUTOR_KEY, "stage_id"],
        "count(*) AS tasks",
        "sum(removed_ms - launch_ms) AS lost_ms",
    )
    executor_losses = aggregate(
        stage_losses,
        _EXECUTOR_KEY,
        "sum(tasks) AS tasks",
        "sum(lost_ms) AS lost",
        "count(stage_id) AS stages",
    )
    job_stages = (
        events.selectExpr("log_id", "job_id", "explode(stage_ids) AS stage_id")
        .dropna()
        .distinct()
    )
    job_counts = aggregate(
        lookup_join(stage_losses, job_stages, ["log_id", "stage_id"]),
        _EXECUTOR_KEY,
        "count(DISTINCT job_id) AS jobs",
    )
    return merge_join(
        merge_join(removals, executor_losses, _EXECUTOR_KEY, "left"),
        job_counts,
        _EXECUTOR_KEY,
        "left",
    ).selectExpr(
        *_EXECUTOR_KEY,
        "timestamp_millis(removed_ms) AS removed_ts",
        "removed_reason",
        "coalesce(tasks, 0) AS interrupted_tasks",
        "coalesce(lost, 0) AS lost_ms",
        "coalesce(stages, 0) AS stages_hit",
        "coalesce(jobs, 0) AS jobs_hit",
    )


def daily_usage_by_user(lines: DataFrame) -> DataFrame:
    """Aggregate executor core time by user and day, splitting lifetimes that span midnight."""
    events = parse_distinct_events(
        lines, (*EXECUTOR_CLASSES, "ApplicationStart"), *_LIFETIME_FIELDS, "user_name"
    )
    day_intervals = split_intervals(
        _compute_lifetimes(events, lines).filter("end_ms > added_ms AND cores > 0"),
        "added_ms",
        "end_ms",
        DAY_MS,
    )
    per_log = aggregate(
        day_intervals,
        ["log_id", f"{utc_day('added_ms')} AS usage_day"],
        "sum(cores * (end_ms - added_ms)) AS core_ms",
        "count(*) AS executors",
    )
    owners = aggregate(
        events.filter("event_class = 'ApplicationStart'"),
        ["log_id"],
        "min_by(user_name, seq) AS owner",
    )
    per_user = aggregate(
        lookup_join(per_log, owners, ["log_id"], "left"),
        ["coalesce(owner, '') AS user_name", "usage_day"],
        "sum(core_ms) AS core_ms",
        "sum(executors) AS executors",
        "count(*) AS logs",
    )
    per_day = aggregate(per_log, ["usage_day"], "sum(core_ms) AS day_ms")
    return lookup_join(per_user, per_day, ["usage_day"]).selectExpr(
        *per_user.columns, "core_ms / day_ms AS day_share"
    )


def block_manager_memory(lines: DataFrame) -> DataFrame:
    """Return the log's live block manager count and total memory after each block manager event.

    Re-adding a live manager replaces its memory value, and removing an inactive one is a no-op.
    """
    events = parse_distinct_events(
        lines,
        BLOCK_MANAGER_CLASSES,
        "executor_id",
        "own_ms",
        "ingest_ts",
        "max_memory",
        where="executor_id IS NOT NULL",
    ).selectExpr(
        "log_id",
        "seq",
        "executor_id",
        f"timestamp_millis({EVENT_MS}) AS event_ts",
        "int(event_class = 'BlockManagerAdded') AS live",
        "coalesce(max_memory, 0) AS memory",
    )
    chunks = plan_log_chunks(lines)
    with_previous_state = with_running_aggregates(
        events,
        _EXECUTOR_KEY,
        chunks,
        ["seq"],
        was=last_non_null("struct(live, memory)", before=True),
    )
    return with_running_aggregates(
        with_previous_state,
        ["log_id"],
        chunks,
        ["seq"],
        live_managers=running_sum("live - coalesce(was.live, 0)"),
        total_memory=running_sum("memory - coalesce(was.memory, 0)"),
    ).drop("live", "memory", "was")


def _compute_lifetimes(events: DataFrame, lines: DataFrame) -> DataFrame:
    """Return each executor's first addition and removal. If never removed, it ends at the log's latest ingest time."""
    first_events = aggregate(
        events.filter(
            "startswith(event_class, 'Executor') AND executor_id IS NOT NULL AND own_ms IS NOT NULL"
        ),
        _EXECUTOR_KEY,
        f"{first_event_expr('ExecutorAdded', 'host_name', 'cores', 'own_ms AS added_ms')} AS added",
        f"{first_event_expr('ExecutorRemoved', 'own_ms AS removed_ms', 'removed_reason')} AS removed",
    )
    last_seen = aggregate(
        lines, ["log_id"], "unix_millis(max(ingest_ts)) AS last_seen_ms"
    )
    return lookup_join(first_events, last_seen, ["log_id"]).selectExpr(
        *_EXECUTOR_KEY,
        "added.*",
        "removed.*",
        "coalesce(removed.removed_ms, last_seen_ms) AS end_ms",
    )
