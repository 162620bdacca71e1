"""Entry points that run the workload analyses on a directory of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emberwatch.sources.tables import read_table, read_tables
from emberwatch.workload import (
    dependencies,
    executors,
    failures,
    hosts,
    logs,
    runs,
    stages,
    tasks,
)


def application_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each application attempt's user, timing, and job, task and executor counts."""
    return runs.application_runs(
        *read_tables(spark, data_dir, "event_lines", "app_configs")
    )


def job_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each job's duration, result and skipped stages."""
    return runs.job_runs(read_table(spark, data_dir, "event_lines"))


def run_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each run of a recurring application with its recent runs."""
    return runs.run_regressions(read_table(spark, data_dir, "event_lines"))


def stage_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stage attempt's state, timing and task totals."""
    return stages.stage_attempts(read_table(spark, data_dir, "event_lines"))


def stage_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure duration and data skew across each stage attempt's tasks."""
    return stages.stage_skew(read_table(spark, data_dir, "event_lines"))


def straggler_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tasks that ran far longer than their stage's median, and flag whether data skew explains it."""
    return stages.straggler_tasks(read_table(spark, data_dir, "event_lines"))


def stage_critical_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the critical path to each stage in the stage DAG."""
    return dependencies.stage_critical_paths(read_table(spark, data_dir, "event_lines"))


def stage_failure_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the stages downstream of each failed stage."""
    return dependencies.stage_failure_reach(read_table(spark, data_dir, "event_lines"))


def task_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed row per task attempt."""
    return tasks.task_attempts(read_table(spark, data_dir, "event_lines"))


def task_time_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down task time for each log and locality level."""
    return tasks.task_time_breakdown(read_table(spark, data_dir, "event_lines"))


def wasted_task_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the task time lost to failed and killed attempts."""
    return tasks.wasted_task_time(read_table(spark, data_dir, "event_lines"))


def task_failure_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate task failures by reason, exception class and message pattern."""
    return failures.task_failure_causes(read_table(spark, data_dir, "event_lines"))


def failure_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group task failures into incidents by stage attempt, or by host and time."""
    return failures.failure_incidents(read_table(spark, data_dir, "event_lines"))


def executor_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each executor's host, lifetime and removal reason."""
    return executors.executor_lifetimes(read_table(spark, data_dir, "event_lines"))


def executor_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each executor's busy time and core utilization."""
    return executors.executor_utilization(read_table(spark, data_dir, "event_lines"))


def executor_loss_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the running work interrupted by each executor removal."""
    return executors.executor_loss_impact(read_table(spark, data_dir, "event_lines"))


def daily_usage_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate executor core time by user and day."""
    return executors.daily_usage_by_user(read_table(spark, data_dir, "event_lines"))


def block_manager_memory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each application's storage memory as block managers are added and removed."""
    return executors.block_manager_memory(read_table(spark, data_dir, "event_lines"))


def host_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each host's daily failure rate and slowdown relative to other hosts."""
    return hosts.host_health(read_table(spark, data_dir, "event_lines"))


def host_contention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each application's task overlap with other applications on the same host."""
    return hosts.host_contention(read_table(spark, data_dir, "event_lines"))


def cluster_task_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cluster's peak and mean number of concurrent tasks per minute."""
    return hosts.cluster_task_concurrency(read_table(spark, data_dir, "event_lines"))


def event_log_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each log for completeness and event ordering."""
    return logs.event_log_audit(read_table(spark, data_dir, "event_lines"))


def event_volume_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events and active logs by minute, hour and day."""
    return logs.event_volume_rollup(read_table(spark, data_dir, "event_lines"))


def application_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine each application's events and metric reports into a single timeline."""
    return logs.application_timeline(
        *read_tables(spark, data_dir, "event_lines", "app_configs", "snapshots")
    )
