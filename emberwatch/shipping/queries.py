"""The shipping jobs on a folder of tables. Bodies go to a new folder below ``spark.checkpoint.dir``.

Where a query returns documents, they are read back from the delivered bodies.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from emberwatch.functions.times import format_timestamps
from emberwatch.operators.documents import DocumentFormat
from emberwatch.operators.event_documents import DOCUMENT_COLUMNS
from emberwatch.operators.metric_documents import REPORT_KEY, MetricFilter
from emberwatch.operators.queries import REPORT_INSTANT
from emberwatch.plans.grouping import aggregate
from emberwatch.session import new_scratch_path
from emberwatch.shipping import combined, routing
from emberwatch.sinks.index import DEFAULT_TARGET
from emberwatch.sinks.senders import FolderSender
from emberwatch.sources.tables import read_table, read_tables


def index_setup_and_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count delivered and withheld events per configured index, simulating responses from ``index_targets``."""
    lines, configs, responses = read_tables(
        spark, data_dir, "event_lines", "app_configs", "index_targets"
    )
    output_dir = new_scratch_path(spark, "routing")
    return routing.route_events(
        lines, configs, output_dir, FolderSender(spark, output_dir, responses)
    )


def metric_sink_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count delivered and withheld readings per configured sink, simulating responses from ``index_targets``."""
    readings, configs, responses = read_tables(
        spark, data_dir, "snapshots", "app_configs", "index_targets"
    )
    output_dir = new_scratch_path(spark, "routing")
    return routing.route_metrics(
        readings, configs, output_dir, FolderSender(spark, output_dir, responses)
    )


def ship_current_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every event and reading as delivered to a current-format index, with its document and request ids."""
    sender = FolderSender(spark, new_scratch_path(spark, "current"))
    combined.ship_current_format(
        *read_tables(spark, data_dir, "event_lines", "app_configs", "snapshots"), sender
    )
    return sender.documents().selectExpr(
        "origin",
        "payload_key",
        f"{format_timestamps('ts')} AS timestamp_text",
        "application_id",
        "payload_max",
        "doc_id",
        "request_id",
    )
