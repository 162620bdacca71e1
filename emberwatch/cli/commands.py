"""CLI commands. Each connects a job to its inputs and settings, and its docstring is used as the help text."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame

from emberwatch.archive import documents, reindexing, requests, restoring, timestamps
from emberwatch.cli.options import Run
from emberwatch.models import tasks
from emberwatch.monitoring import gauges, sketches
from emberwatch.shipping import combined, events, metrics, reports, routing
from emberwatch.sinks.bulk import DeliveryError, require_delivered
from emberwatch.sinks.tables import Table
from emberwatch.sources import event_logs, metric_files
from emberwatch.streaming import events as event_streams
from emberwatch.streaming import metrics as metric_streams
from emberwatch.streaming import shipping as shipping_streams

Job = Callable[[Run], None]


class Command(NamedTuple):
    job: Job
    options: tuple[str, ...]


COMMANDS: dict[str, Command] = {}


def command(*option_groups: str) -> Callable[[Job], Job]:
    """Register a job as a command under its kebab-case name, with the given option groups."""

    def register(job: Job) -> Job:
        COMMANDS[job.__name__.replace("_", "-")] = Command(job, option_groups)
        return job

    return register


@command("raw", "prepared", "default target", "sender", "format", "batches")
def ship_events(run: Run) -> None:
    """Send scheduler events to a single index."""
    lines, configs = run.lines_and_configs()
    require_delivered(
        events.ship_events(
            lines, configs, run.output, run.sender, run.target, run.form, run.rule
        )
    )


@command("raw", "prepared", "properties", "sender", "format", "batches")
def route_events(run: Run) -> None:
    """Route each application's events to its own index."""
    routing.route_events(
        *run.lines_and_configs(), run.output, run.sender, run.form, run.rule
    ).show(truncate=False)


@command("raw", "required target", "sender", "format", "selection")
def ship_metrics(run: Run) -> None:
    """Send metric snapshots to a single index, one request per report."""
    require_delivered(
        metrics.ship_metrics(
            run.readings(), run.sender, run.target, run.selection, run.form
        )
    )


@command("raw", "required target", "sender", "format", "selection")
def export_metrics(run: Run) -> None:
    """Export selected metrics to a single index in full-size bulk requests."""
    require_delivered(
        metrics.export_metrics(
            run.readings(), run.sender, run.target, run.selection, run.form
        )
    )


@command("sender", "format")
def route_metrics(run: Run) -> None:
    """Route each application's metric snapshots to its own index."""
    snapshots = run.table("snapshots")
    configs = run.table("app_configs")
    routing.route_metrics(snapshots, configs, run.output, run.sender, run.form).show(
        truncate=False
    )


@command("default target", "sender")
def ship_current_format(run: Run) -> None:
    """Send events and metric snapshots to an index in the current format, with document IDs."""
    tables = map(run.table, ("event_lines", "app_configs", "snapshots"))
    require_delivered(combined.ship_current_format(*tables, run.sender, run.target))


@command("period", "default target", "sender", "format")
def report(run: Run) -> None:
    """Compute, store and send periodic reports from metric updates."""
    period, unit = run.given.period, run.given.unit
    reports.report_periodically(
        run.table("observations"),
        run.output,
        run.sender,
        run.target,
        period,
        unit,
        run.form,
    )


@command("instant", "default target", "sender", "format")
def report_once(run: Run) -> None:
    """Compute, store and send a single report as of a given timestamp."""
    reports.report_on_demand(
        run.table("observations"),
        run.given.at,
        run.output,
        run.sender,
        run.target,
        run.form,
    )


@command("sender", "format")
def route_reports(run: Run) -> None:
    """Report each application's metrics at its configured period, and route them to its own index."""
    tables = map(run.table, ("observations", "app_configs"))
    results = reports.report_as_configured(*tables, run.output, run.sender, run.form)
    results.groupBy("index_url", "delivered").count().show(truncate=False)


@command("raw", "prepared", "properties")
def derive_settings(run: Run) -> None:
    """Derive an app_configs table from the event logs and write it to a new directory."""
    run.configs_from(run.lines()).write.parquet(run.output)


@command()
def store_documents(run: Run) -> None:
    """Upsert events and metric snapshots into a document store."""
    combined.upsert_documents(
        run.table("event_lines"), run.table("snapshots"), run.output
    )


@command("buckets")
def load_event_logs(run: Run) -> None:
    """Load the rolling event logs under a root directory into a table."""
    event_logs.load_event_logs(
        run.spark, run.given.input, run.output, run.given.buckets
    )


@command("buckets")
def load_history(run: Run) -> None:
    """Load all logs in a history directory, in any layout and codec, and record each file's status."""
    event_logs.load_history_folder(
        run.spark, run.given.input, run.output, run.given.buckets
    )
    Table(run.spark, f"{run.output}/files").read().groupBy("state").count().show()


@command("raw", "buckets")
def load_metric_files(run: Run) -> None:
    """Load per-metric CSV files into a table."""
    metric_files.load_metric_files(run.metric_files(), run.output, run.given.buckets)


@command("days")
def roll_up_gauges(run: Run) -> None:
    """Write gauges downsampled to minute and hour resolution."""
    gauges.write_gauge_rollups(run.table("snapshots"), run.output, run.given.days)


@command()
def summarise_durations(run: Run) -> None:
    """Write a sketch of task durations per host and day."""
    sketches.write_duration_summaries(run.table("event_lines"), run.output)


@command()
def train_task_models(run: Run) -> None:
    """Train the failure and duration models on all tasks, and save both to a new directory."""
    lines = run.table("event_lines")
    configs = run.table("app_configs")
    tasks.train_failure_model(
        tasks.build_failure_examples(lines, configs), f"{run.output}/failures"
    )
    tasks.train_duration_model(
        tasks.build_duration_examples(lines, configs), f"{run.output}/durations"
    )


@command("models")
def score_tasks(run: Run) -> None:
    """Predict each task's failure probability and duration with saved models, and write them to a new directory."""
    lines = run.table("event_lines")
    configs = run.table("app_configs")
    failures = tasks.score_failures(
        tasks.build_failure_examples(lines, configs), f"{run.given.models}/failures"
    )
    durations = tasks.score_durations(
        tasks.build_duration_examples(lines, configs), f"{run.given.models}/durations"
    )
    failures.write.parquet(f"{run.output}/failures")
    durations.write.parquet(f"{run.output}/durations")


@command()
def unpack_requests(run: Run) -> None:
    """Write recorded bulk request bodies as one row per document."""
    requests.write_unpacked_requests(run.table("bulk_requests"), run.output)


@command("prepared", "sender", "format")
def post_requests(run: Run) -> None:
    """Send recorded or prepared bulk request bodies to their URLs."""
    results = requests.post_bulk_requests(
        run.bodies(), run.output, run.sender, run.form
    )
    _require_empty(
        results.filter("outstanding > 0 OR http_status != 200"),
        "bulk requests were not fully delivered",
    )


@command("sender", "format")
def replay_failed(run: Run) -> None:
    """Resend recorded documents with retryable failures, and dead-letter the other failures."""
    requests.replay_failed_documents(
        run.table("bulk_requests"), run.output, run.sender, run.form
    )


@command("default target")
def migrate(run: Run) -> None:
    """Prepare bulk request bodies that reindex stored documents in the current format."""
    documents.migrate_stored_documents(
        run.table("stored_documents"), run.output, run.target.host, run.target.port
    )


@command("default target", "sender")
def reindex(run: Run) -> None:
    """Repair and deduplicate stored documents, and reindex them on a current-version server."""
    stored = run.table("stored_documents")
    results = reindexing.reindex_archive(
        stored, run.output, run.sender, run.target.host, run.target.port
    )
    _require_empty(
        results.filter("outcome = 'withheld'"), "documents are withheld for a later run"
    )


@command()
def restore_logs(run: Run) -> None:
    """Rebuild each application's event log from its stored documents."""
    restoring.restore_event_logs(run.table("stored_documents"), run.output)


@command()
def remove_resent(run: Run) -> None:
    """Write a deduplicated copy of the stored documents."""
    documents.remove_resent_documents(run.table("stored_documents"), run.output)


@command()
def repair_timestamps(run: Run) -> None:
    """Maintain a copy of the stored documents with their week-based years corrected."""
    timestamps.repair_week_year_timestamps(run.table("stored_documents"), run.output)


@command("query")
def query(run: Run) -> None:
    """Write the result of a built-in query as Parquet to a new directory."""
    run.query(run.spark, run.given.input).write.parquet(run.output)


@command("default target", "sender", "format", "pace")
def stream_events(run: Run) -> None:
    """Send scheduler events as they arrive."""
    shipping_streams.ship_events_stream(
        run.stream("event_lines"),
        run.table("app_configs"),
        run.output,
        run.sender,
        run.target,
        run.form,
        run.pace,
    ).awaitTermination()


@command("settings", "default target", "sender", "format", "watching")
def stream_log_folder(run: Run) -> None:
    """Watch a Spark event log directory, and send the scheduler events from each completed file."""
    shipping_streams.ship_log_folder_stream(
        run.given.input,
        run.recorded_configs(),
        run.output,
        run.sender,
        run.target,
        run.form,
        run.pace,
    ).awaitTermination()


@command("period", "required target", "sender", "format", "pace")
def stream_and_send_reports(run: Run) -> None:
    """Send periodic reports from a stream of metric updates, and resend reports changed by late data."""
    period = (run.given.period, run.given.unit)
    metric_streams.ship_periodic_reports_stream(
        run.stream("observations"),
        run.output,
        run.sender,
        run.target,
        *period,
        run.form,
        run.pace,
    ).awaitTermination()


@command("required target", "sender", "format", "selection", "pace")
def stream_metrics(run: Run) -> None:
    """Send metric snapshots as they arrive."""
    shipping_streams.ship_metrics_stream(
        run.stream("snapshots"),
        run.output,
        run.sender,
        run.target,
        run.selection,
        run.form,
        run.pace,
    ).awaitTermination()


@command("batches", "pace")
def stream_batches(run: Run) -> None:
    """Record each bulk batch of events as it is flushed."""
    lines = run.stream("event_lines")
    shipping_streams.event_bulk_batches_stream(
        lines, run.output, run.rule, run.pace
    ).awaitTermination()


@command("period", "pace")
def stream_reports(run: Run) -> None:
    """Maintain periodic reports from a stream of metric updates."""
    metric_streams.periodic_metric_reports_stream(
        run.stream("observations"),
        run.output,
        run.given.period,
        run.given.unit,
        run.pace,
    ).awaitTermination()


@command("pace")
def stream_latest_metrics(run: Run) -> None:
    """Maintain the latest snapshot of each metric."""
    metric_streams.latest_metrics_stream(
        run.stream("snapshots"), run.output, run.pace
    ).awaitTermination()


@command("watching")
def stream_event_logs(run: Run) -> None:
    """Load each completed event log file under a root directory once."""
    event_streams.event_log_folder_stream(
        run.spark, run.given.input, run.output, run.pace
    ).awaitTermination()


@command("pace")
def stream_status(run: Run) -> None:
    """Maintain one status row per application."""
    event_streams.application_status_stream(
        run.stream("event_lines"), run.output, run.pace
    ).awaitTermination()


@command("pace")
def stream_task_pairs(run: Run) -> None:
    """Match task start events to task end events."""
    event_streams.task_pairing_stream(
        run.stream("event_lines"), run.output, pace=run.pace
    ).awaitTermination()


@command("pace")
def stream_host_alerts(run: Run) -> None:
    """Maintain alerts for hosts with frequent task failures."""
    event_streams.host_failure_alerts_stream(
        run.stream("event_lines"), run.output, pace=run.pace
    ).awaitTermination()


@command("pace")
def stream_sessions(run: Run) -> None:
    """Sessionize each application's task activity."""
    event_streams.activity_sessions_stream(
        run.stream("event_lines"), run.output, pace=run.pace
    ).awaitTermination()


def _require_empty(df: DataFrame, message: str) -> None:
    if count := df.count():
        raise DeliveryError(f"{count} {message}")
