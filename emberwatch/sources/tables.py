"""Schemas and readers for the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

# Metric kinds, in the order they appear in a report.
METRIC_KINDS = ("gauge", "counter", "histogram", "meter", "timer")

QUANTILES = {
    "p50": 0.5,
    "p75": 0.75,
    "p95": 0.95,
    "p98": 0.98,
    "p99": 0.99,
    "p999": 0.999,
}
STATISTICS = ("min_value", "max_value", "mean_value", "stddev_value", *QUANTILES)
RATES = ("mean_rate", "m1_rate", "m5_rate", "m15_rate")

# Predicates for the metric kinds that have statistics or rates, and the key columns of a series.
HAS_STATISTICS = "kind IN ('histogram', 'timer')"
HAS_RATES = "kind IN ('meter', 'timer')"
SERIES_KEY = ("metric_name", "kind")

# A row's source file path. Spark reports it as a URL in which "+" is literal, so escape it before decoding.
SOURCE_FILE = "url_decode(replace(_metadata.file_path, '+', '%2B'))"

_LINE_SCHEMA = (
    "log_id STRING, seq BIGINT, file_no INT, ingest_ts TIMESTAMP, line_text STRING"
)

SCHEMAS = {
    # One line of an application's event log. Rows with the same log_id and seq are duplicates.
    "event_lines": _LINE_SCHEMA,
    # Event log lines from applications with no recorded configuration.
    "imported_lines": _LINE_SCHEMA,
    # One log's application identity and the event and metric targets configured at startup.
    "app_configs": (
        "log_id STRING, app_id STRING, app_name STRING, driver_host STRING, "
        "event_host STRING, event_port STRING, event_index STRING, "
        "sink_host STRING, sink_port STRING, sink_index STRING, sink_period STRING, sink_unit STRING"
    ),
    # One reading per metric per report. Timers are in nanoseconds and rates are per second.
    "snapshots": (
        "reading_id BIGINT, metric_name STRING, kind STRING, ts TIMESTAMP, host_name STRING, "
        "application_name STRING, value_json STRING, total BIGINT, "
        + ", ".join(f"{column} DOUBLE" for column in (*STATISTICS, *RATES))
    ),
    # One metric update.
    "observations": (
        "update_id BIGINT, metric_name STRING, kind STRING, ts TIMESTAMP, amount BIGINT, "
        "value_json STRING, host_name STRING, application_name STRING"
    ),
    # One file written by Spark's CSV metrics sink, at <host>/<metric name>.csv.
    "metric_files": "file_path STRING, file_text STRING",
    # One document exported from a search index.
    "stored_documents": "doc_id BIGINT, index_name STRING, doc_type STRING, stored_ts TIMESTAMP, doc_json STRING",
    # One recorded bulk request and its response.
    "bulk_requests": (
        "request_id BIGINT, sent_ts TIMESTAMP, url STRING, request_body STRING, http_status INT, response_json STRING"
    ),
    # Response statuses for an index's existence check (HEAD) and creation request (PUT).
    "index_targets": "index_url STRING, head_status INT, put_status INT",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or folder ``<data_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named tables from ``data_dir``, in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def create_stream_reader(
    spark: SparkSession, max_files: int | None = None
) -> DataStreamReader:
    """Create a stream reader that picks up every new file, at most ``max_files`` per micro-batch."""
    # By default, Spark ignores files more than a week older than the newest file.
    reader = spark.readStream.option("maxFileAge", "36500d")
    return reader.option("maxFilesPerTrigger", max_files) if max_files else reader


def stream_table(
    spark: SparkSession, folder: str, name: str, max_files: int | None = None
) -> DataFrame:
    """Stream the Parquet files of table ``name`` as they arrive in ``folder`` or its subfolders."""
    return (
        create_stream_reader(spark, max_files)
        .schema(SCHEMAS[name])
        .parquet(folder, recursiveFileLookup=True)
    )
