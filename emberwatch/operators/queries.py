"""Standalone queries that run each event and metric pipeline step against a directory of tables."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from emberwatch.functions import names, times
from emberwatch.operators import batching, reports, settings
from emberwatch.operators import event_documents as event_steps
from emberwatch.operators import events as parsing
from emberwatch.operators import metric_documents as metric_steps
from emberwatch.operators.documents import CURRENT
from emberwatch.operators.events import SCHEDULER_CLASSES
from emberwatch.operators.metric_documents import REPORT_KEY, MetricFilter
from emberwatch.sources.tables import RATES, STATISTICS, read_table, read_tables

REPORT_INSTANT = datetime(2025, 3, 7, 0, 1, 7, tzinfo=UTC)


def filter_reported_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter log lines to scheduler events."""
    return parsing.filter_reported_events(read_table(spark, data_dir, "event_lines"))


def strip_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scheduler event's payload with job and stage properties removed."""
    return event_steps.strip_properties(filter_reported_events(spark, data_dir)).drop(
        "ingest_ts"
    )


def attach_application(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each scheduler event with the application id and name as of that event."""
    lines, configs = read_tables(spark, data_dir, "event_lines", "app_configs")
    events = parsing.parse_distinct_events(
        lines, SCHEDULER_CLASSES, "given_id", "given_name"
    )
    return event_steps.attach_application(
        events, configs, parsing.plan_log_chunks(lines)
    ).drop("driver_host")


def event_documents(
    spark: SparkSession, data_dir: str, classes: tuple[str, ...] = SCHEDULER_CLASSES
) -> DataFrame:
    """Build a labelled document for each scheduler event."""
    return event_steps.event_documents(
        *read_tables(spark, data_dir, "event_lines", "app_configs"), classes
    )


def application_start_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build application start documents, labelled with the application id and name from the event itself."""
    return event_documents(spark, data_dir, ("ApplicationStart",))


def application_end_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build application end documents."""
    return event_documents(spark, data_dir, ("ApplicationEnd",))


def job_start_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build job start documents without properties, timestamped by submission time."""
    return event_documents(spark, data_dir, ("JobStart",))


def job_end_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build job end documents, timestamped by completion time."""
    return event_documents(spark, data_dir, ("JobEnd",))


def stage_submitted_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build stage submission documents without properties, timestamped by submission time (ingest time if absent)."""
    return event_documents(spark, data_dir, ("StageSubmitted",))


def stage_completed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build stage completion documents, timestamped by completion time (ingest time if absent)."""
    return event_documents(spark, data_dir, ("StageCompleted",))


def task_start_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build task start documents with the task's launch time, host and executor."""
    return event_documents(spark, data_dir, ("TaskStart",))


def task_getting_result_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build result fetch documents with the fetch time and the task's host and executor."""
    return event_documents(spark, data_dir, ("TaskGettingResult",))


def task_end_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build task end documents with the task's finish time, host and executor."""
    return event_documents(spark, data_dir, ("TaskEnd",))


def executor_added_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build documents for added executors, labelled with the new executor's host."""
    return event_documents(spark, data_dir, ("ExecutorAdded",))


def executor_removed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build documents for removed executors. The host is empty because the event does not include one."""
    return event_documents(spark, data_dir, ("ExecutorRemoved",))


def block_manager_added_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build documents for added block managers, labelled with the manager's host and executor."""
    return event_documents(spark, data_dir, ("BlockManagerAdded",))


def block_manager_removed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build documents for removed block managers, labelled with the manager's host and executor."""
    return event_documents(spark, data_dir, ("BlockManagerRemoved",))


def event_bulk_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bulk API action and document lines for each scheduler event."""
    bulk_lines = event_steps.event_bulk_lines(event_documents(spark, data_dir))
    return bulk_lines.selectExpr("log_id", "seq", "action_line", "document")


def assign_bulk_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each scheduler event to a bulk batch."""
    lines = read_table(spark, data_dir, "event_lines")
    events = parsing.parse_events(lines, SCHEDULER_CLASSES, "ingest_ts")
    return batching.assign_bulk_batches(events, parsing.plan_log_chunks(lines))


def event_bulk_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each bulk batch, including its flush reason and event wait times."""
    return batching.summarise_batches(assign_bulk_batches(spark, data_dir))


def filter_metrics(
    spark: SparkSession, data_dir: str, include: tuple[str, ...] = ("jvm.", "shuffle.")
) -> DataFrame:
    """Return deduplicated readings for the selected metric families."""
    readings = read_table(spark, data_dir, "snapshots")
    return metric_steps.filter_metrics(
        readings, MetricFilter(include=include)
    ).distinct()


def metric_documents(
    spark: SparkSession,
    data_dir: str,
    selection: MetricFilter = metric_steps.ALL_METRICS,
) -> DataFrame:
    """Build a labelled document for each reading."""
    documents = metric_steps.metric_documents(
        read_table(spark, data_dir, "snapshots"), selection
    )
    return documents.selectExpr(
        "reading_id", *REPORT_KEY, "kind", "metric_key", "document"
    )


def gauge_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build gauge documents. The payload is the gauge value, which can be any JSON type."""
    return metric_documents(spark, data_dir, MetricFilter(kinds=("gauge",)))


def counter_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build counter documents. The payload is the scalar count."""
    return metric_documents(spark, data_dir, MetricFilter(kinds=("counter",)))


def histogram_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build histogram documents with a count and ten statistics."""
    return metric_documents(spark, data_dir, MetricFilter(kinds=("histogram",)))


def meter_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build meter documents with a count and four rates."""
    return metric_documents(spark, data_dir, MetricFilter(kinds=("meter",)))


def timer_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build timer documents with a count, four rates and ten duration statistics."""
    return metric_documents(spark, data_dir, MetricFilter(kinds=("timer",)))


def render_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialise each reading as one JSON line in the current format, leaving histograms unscaled."""
    documents = metric_steps.metric_documents(
        read_table(spark, data_dir, "snapshots"), form=CURRENT
    )
    return documents.selectExpr("reading_id", "document")


def metric_bulk_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bulk API action and document lines for each reading."""
    bulk_lines = metric_steps.metric_bulk_lines(metric_documents(spark, data_dir))
    return bulk_lines.selectExpr("reading_id", "action_line", "document")


def assemble_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading's report key and position within that report."""
    readings = _read_distinct_readings(
        spark, data_dir, "metric_name", "kind", "host_name", "ts"
    )
    report_items = metric_steps.assemble_report(metric_steps.enrich_readings(readings))
    return report_items.selectExpr("reading_id", *REPORT_KEY, "item_no")


def format_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each reading's timestamp as it appears in documents."""
    return _read_distinct_readings(spark, data_dir, "ts").selectExpr(
        "*", f"{times.format_timestamps('ts')} AS timestamp_text"
    )


def split_metric_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each reading's name into application id, executor id and metric."""
    return _read_distinct_readings(spark, data_dir, "metric_name").selectExpr(
        "*", *names.split_metric_names()
    )


def flatten_metric_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each reading's metric name into the key used in its document."""
    key_expr = names.flatten_metric_names(names.extract_metric_name())
    return _read_distinct_readings(spark, data_dir, "metric_name").selectExpr(
        "*", f"{key_expr} AS metric_key"
    )


def convert_durations(
    spark: SparkSession, data_dir: str, unit: str = "milliseconds"
) -> DataFrame:
    """Convert timer statistics to ``unit``."""
    timers = read_table(spark, data_dir, "snapshots").filter("kind = 'timer'")
    return metric_steps.convert_units(timers, duration_unit=unit).selectExpr(
        "reading_id", *STATISTICS
    )


def convert_rates(spark: SparkSession, data_dir: str, unit: str = "hours") -> DataFrame:
    """Convert meter and timer rates to events per ``unit``."""
    readings = read_table(spark, data_dir, "snapshots")
    return metric_steps.convert_units(readings, rate_unit=unit).selectExpr(
        "reading_id", *RATES
    )


def metric_unit_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return meters and timers with durations in microseconds and rates per minute."""
    return metric_steps.convert_units(
        read_table(spark, data_dir, "snapshots"), "microseconds", "minutes"
    )


def metric_payload_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot histogram, meter and timer payloads to one row per numeric field."""
    return metric_steps.payload_fields(read_table(spark, data_dir, "snapshots"))


def sink_settings_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each application's resolved metrics sink, or the validation error that prevents it from starting."""
    return settings.validate_sink_settings(read_table(spark, data_dir, "app_configs"))


def configs_from_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each log's application id, name and driver host from its contents, where available."""
    configs = settings.configs_from_logs(read_table(spark, data_dir, "event_lines"))
    return configs.select("log_id", "app_id", "app_name", "driver_host")


def imported_log_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each imported log's application identity and event and metric sinks from its Spark properties."""
    return settings.configs_from_logs(read_table(spark, data_dir, "imported_lines"))


def periodic_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report all metrics at ten-second intervals."""
    return reports.periodic_snapshots(read_table(spark, data_dir, "observations"))


def snapshot_at(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_INSTANT
) -> DataFrame:
    """Build a point-in-time report of all metrics at ``as_of``."""
    return reports.snapshot_at(read_table(spark, data_dir, "observations"), as_of)


def gauge_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each gauge's latest value at ten-second intervals."""
    return reports.gauge_values(read_table(spark, data_dir, "observations"))


def running_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report cumulative counts at ten-second intervals."""
    return reports.running_counts(read_table(spark, data_dir, "observations"))


def distribution_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report min, max, mean and standard deviation over a trailing five-minute window at ten-second intervals."""
    return reports.distribution_stats(read_table(spark, data_dir, "observations"))


def distribution_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report exact quantiles over a trailing five-minute window at ten-second intervals."""
    return reports.distribution_quantiles(read_table(spark, data_dir, "observations"))


def mean_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report lifetime mean rates at ten-second intervals."""
    return reports.mean_rates(read_table(spark, data_dir, "observations"))


def moving_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report 1-, 5- and 15-minute moving rates at ten-second intervals."""
    return reports.moving_rates(read_table(spark, data_dir, "observations"))


def configured_period_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report gauges and counters at each application's configured period."""
    return reports.configured_period_reports(
        *read_tables(spark, data_dir, "observations", "app_configs")
    )


def decayed_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute time-decayed histogram and timer statistics that weight recent values more heavily."""
    return reports.decayed_distributions(read_table(spark, data_dir, "observations"))


def _read_distinct_readings(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    return (
        read_table(spark, data_dir, "snapshots")
        .selectExpr("reading_id", *columns)
        .distinct()
    )
