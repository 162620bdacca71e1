"""Test ties and boundary conditions in the workload and heap queries against hand-computed results."""

from emberwatch.monitoring.crosschecks import (
    failed_task_heap_context,
    stage_heap_profile,
)
from emberwatch.monitoring.heap import application_heap_timeline, heap_pressure_episodes
from emberwatch.workload.executors import executor_lifetimes, executor_loss_impact
from emberwatch.workload.failures import failure_incidents
from emberwatch.workload.hosts import cluster_task_concurrency, host_contention
from emberwatch.workload.stages import stage_skew, straggler_tasks
from tests.builders import (
    START_MS,
    event,
    line,
    reading,
    ms_since_start,
    table,
    task_event,
)
from tests.comparing import collect_sorted

MINUTE_MS = 60_000


def logs(spark, **texts_by_log):
    """Build an ``event_lines`` DataFrame from event strings keyed by log ID, duplicating every row."""
    rows = [
        line(seq, text, seq, log_id)
        for log_id, texts in texts_by_log.items()
        for seq, text in enumerate(texts)
    ]
    return table(spark, "event_lines", rows * 2)


def task(launch_ms, finish_ms, stage=0, read=0, reason="Success", **info):
    times = {"Launch Time": START_MS + launch_ms, "Finish Time": START_MS + finish_ms}
    fields = {name.replace("_", " "): value for name, value in info.items()}
    return task_event(
        "TaskEnd",
        times | fields,
        {"Reason": reason},
        stage,
        {"Input Metrics": {"Bytes Read": read}},
    )


def create_heap_readings_df(spark, *samples):
    """Build heap readings for app ``a`` from (executor, metric, offset_ms, value) tuples. IDs follow input order."""
    rows = [
        reading(
            reading_id,
            f"a.{executor}.jvm.heap.{metric}",
            at=offset_ms,
            value_json=str(value),
        )
        for reading_id, (executor, metric, offset_ms, value) in enumerate(samples)
    ]
    return table(spark, "snapshots", rows * 2)


def configs(spark):
    return table(
        spark, "app_configs", [{"log_id": "a", "app_id": "a", "driver_host": "edge"}]
    )


def test_stage_skew_uses_upper_median_and_is_null_for_zero_median(spark):
    task_ends = [
        *(task(0, ms) for ms in (1, 2, 3, 6)),
        task(9, 8),
        task(0, 99, reason="TaskKilled"),
    ]
    skew_df = stage_skew(logs(spark, a=task_ends))
    assert collect_sorted(
        skew_df, "tasks", "median_ms", "p95_ms", "time_skew", "data_skew"
    ) == [(4, 3, 6, 2.0, None)]


def test_stragglers_exceed_150_percent_of_median_duration(spark):
    task_ends = [
        *[task(0, 100, read=10)] * 4,
        task(0, 150, read=99),
        task(0, 151, read=15),
        task(0, 151, read=16),
    ]
    assert collect_sorted(
        straggler_tasks(logs(spark, a=task_ends)), "seq", "median_ms", "data_bound"
    ) == [
        (5, 100, False),
        (6, 100, True),
    ]


def test_failures_are_grouped_by_stage_or_by_host_within_one_minute(spark):
    def failed_task(finish_ms, stage, host):
        return task(
            0, finish_ms, stage, reason="ExceptionFailure", Failed=True, Host=host
        )

    lines_df = logs(
        spark,
        a=[
            failed_task(5, 0, "h"),
            failed_task(9 * MINUTE_MS, 0, None),
            failed_task(9 * MINUTE_MS, 1, None),
        ],
        b=[
            failed_task(5, 0, "h"),
            failed_task(MINUTE_MS + 5, 1, "h"),
            failed_task(2 * MINUTE_MS + 6, 2, "h"),
        ],
    )
    assert collect_sorted(failure_incidents(lines_df)) == [
        ("a", 0, "a", 0, 4, 2),
        ("a", 1, "a", 0, 4, 2),
        ("a", 2, "a", 2, 1, 1),
        ("b", 0, "a", 0, 4, 2),
        ("b", 1, "a", 0, 4, 2),
        ("b", 2, "b", 2, 1, 1),
    ]


def test_back_to_back_tasks_do_not_overlap(spark):
    lines_df = logs(
        spark,
        a=[
            task(0, 30_000, Host="h"),
            task(5, 5, Host="h"),
            task(2 * MINUTE_MS, 150_000, Host="h"),
        ],
        b=[
            task(30_000, 3 * MINUTE_MS, Host="h"),
            task(0, MINUTE_MS, reason="Resubmitted", Host="h"),
        ],
    )
    concurrency = collect_sorted(
        cluster_task_concurrency(lines_df),
        ms_since_start("minute_start"),
        "peak_tasks",
        "mean_tasks",
        "logs",
    )
    assert concurrency == [
        (0, 1, 1.0, 2),
        (MINUTE_MS, 1, 1.0, 1),
        (2 * MINUTE_MS, 2, 1.5, 2),
    ]
    assert collect_sorted(host_contention(lines_df)) == [
        ("a", "h", 2, 60_000, 30_000, 0.5),
        ("b", "h", 1, 150_000, 30_000, 0.2),
    ]


def test_tasks_starting_or_ending_exactly_at_executor_removal_are_interrupted(spark):
    task_starts = [
        task_event(
            "TaskStart",
            {"Task ID": task_id, "Executor ID": "1", "Launch Time": START_MS + ms},
            stage=task_id,
        )
        for task_id, ms in enumerate((10, 10, 100, 101))
    ]
    task_ends = [task(10, 99, Task_ID=0), task(10, 100, Task_ID=1)]
    jobs = [
        event("JobStart", {"Job ID": job, "Stage IDs": stages})
        for job, stages in enumerate(([0, 3], [1, 2]))
    ]
    removals = [
        event("ExecutorRemoved", {"Executor ID": "1", "Timestamp": START_MS + ms})
        for ms in (100, 50)
    ]
    impact_df = executor_loss_impact(
        logs(spark, a=[*task_starts, *task_ends, *jobs, *removals])
    )
    assert collect_sorted(
        impact_df, "interrupted_tasks", "lost_ms", "stages_hit", "jobs_hit"
    ) == [(2, 90, 2, 1)]


def test_executor_lifetime_ends_at_last_log_line_by_default_and_is_never_negative(
    spark,
):
    changes = [
        ("Added", "open", -10),
        ("Added", "early", 5),
        ("Removed", "early", 4),
        ("Removed", "unborn", 4),
    ]
    texts = [
        event(f"Executor{kind}", {"Executor ID": name, "Timestamp": START_MS + ms})
        for kind, name, ms in changes
    ]
    lifetimes_df = executor_lifetimes(logs(spark, a=[*texts, "no event"]))
    assert collect_sorted(lifetimes_df, "executor_id", "lifetime_ms") == [
        ("early", 0),
        ("open", 14),
        ("unborn", None),
    ]


def test_heap_pressure_episode_ends_only_on_a_sample_below_threshold(spark):
    samples = [
        (0, 10, 100),
        (0, 90, 100),
        (1, 1, -1),
        (99 * MINUTE_MS, 95, 100),
        (100 * MINUTE_MS, 89, 100),
    ]
    samples.append((101 * MINUTE_MS, 100, 100))
    readings = [
        ("1", *metric)
        for ms, used, limit in samples
        for metric in (("used", ms, used), ("max", ms, limit))
    ]
    episodes_df = heap_pressure_episodes(
        create_heap_readings_df(spark, *readings, ("1", "used", 2, 0))
    )
    assert collect_sorted(
        episodes_df,
        ms_since_start("start_ts"),
        ms_since_start("end_ts"),
        "samples",
        "peak_fill",
    ) == [
        (0, 99 * MINUTE_MS, 2, 0.95),
        (101 * MINUTE_MS, 101 * MINUTE_MS, 1, 1.0),
    ]


def test_heap_timeline_forward_fills_readings_for_less_than_one_minute(spark):
    readings_df = create_heap_readings_df(
        spark, ("1", "used", 0, 9), ("1", "used", 0, 5), ("driver", "used", 1, 2)
    )
    timeline_df = application_heap_timeline(readings_df)
    overlap_rows = [(ms, 2, 7) for ms in range(10_000, MINUTE_MS, 10_000)]
    assert collect_sorted(
        timeline_df, ms_since_start("grid_ts"), "processes", "heap_used"
    ) == [(0, 1, 5), *overlap_rows, (MINUTE_MS, 1, 2)]


def test_failed_task_joins_latest_heap_reading_within_preceding_minute(spark):
    task_ends = [
        task(-9, ms, reason="ExceptionFailure", Failed=True, Executor_ID="1")
        for ms in (-1, 0, MINUTE_MS, MINUTE_MS + 1)
    ]
    readings_df = create_heap_readings_df(
        spark, ("1", "used", 0, 9), ("1", "used", 0, 5), ("2", "used", 1, 7)
    )
    context_df = failed_task_heap_context(
        logs(spark, a=task_ends), configs(spark), readings_df
    )
    assert collect_sorted(context_df, "seq", "heap_used") == [
        (0, None),
        (1, 5),
        (2, 5),
        (3, None),
    ]


def test_stage_heap_profile_includes_executor_readings_at_both_boundaries(spark):
    info = {"Stage ID": 0, "Stage Attempt ID": 0, "Submission Time": START_MS}
    stage_ends = [
        event(
            "StageCompleted", {"Stage Info": info | {"Completion Time": START_MS + ms}}
        )
        for ms in (99, 10)
    ]
    samples = [
        ("1", -1, 99),
        ("1", 0, 2),
        ("2", 10, 4),
        ("2", 11, 99),
        ("driver", 5, 99),
    ]
    readings_df = create_heap_readings_df(
        spark, *((executor, "used", ms, value) for executor, ms, value in samples)
    )
    profile_df = stage_heap_profile(
        logs(spark, a=stage_ends), configs(spark), readings_df
    )
    assert collect_sorted(
        profile_df, "readings", "executors", "peak_heap", "mean_heap"
    ) == [(2, 2, 4, 3)]
