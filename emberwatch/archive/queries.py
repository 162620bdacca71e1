"""The archive jobs on a folder of tables. What they store goes below ``spark.checkpoint.dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emberwatch.archive import (
    documents,
    fields,
    reindexing,
    requests,
    restoring,
    timestamps,
)
from emberwatch.session import new_scratch_path
from emberwatch.sinks.senders import FolderSender
from emberwatch.sources.tables import read_table, read_tables


def unpack_bulk_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpack recorded bulk request bodies into one row per document."""
    return requests.write_unpacked_requests(
        read_table(spark, data_dir, "bulk_requests"),
        new_scratch_path(spark, "unpacked"),
    )


def replay_failed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retry or dead-letter documents that were never confirmed as stored, and return them."""
    output = new_scratch_path(spark, "replay")
    return requests.replay_failed_documents(
        read_table(spark, data_dir, "bulk_requests"),
        output,
        FolderSender(spark, output),
    )


def migrate_stored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate stored documents to the corrected format."""
    stored_docs = read_table(spark, data_dir, "stored_documents")
    return documents.migrate_stored_documents(
        stored_docs, new_scratch_path(spark, "migration")
    )


def reindex_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reindex the archive with server responses simulated from ``index_targets``, and return each document's outcome."""
    stored_docs, responses = read_tables(
        spark, data_dir, "stored_documents", "index_targets"
    )
    output = new_scratch_path(spark, "reindexed")
    return reindexing.reindex_archive(
        stored_docs, output, FolderSender(spark, output, responses)
    )


def restore_event_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild each application's event log from its stored documents."""
    stored_docs = read_table(spark, data_dir, "stored_documents")
    return restoring.restore_event_logs(
        stored_docs, new_scratch_path(spark, "restored")
    )


def remove_resent_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate stored documents and return one row per group of identical documents."""
    stored_docs = read_table(spark, data_dir, "stored_documents")
    return documents.remove_resent_documents(
        stored_docs, new_scratch_path(spark, "deduplicated")
    )


def repair_week_year_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct timestamps around New Year that are a year off because of week-based year formatting."""
    stored_docs = read_table(spark, data_dir, "stored_documents")
    return timestamps.repair_week_year_timestamps(
        stored_docs, new_scratch_path(spark, "repaired")
    )


def parse_document_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each document's timestamp using the same rules as the index."""
    return timestamps.parse_document_timestamps(
        read_table(spark, data_dir, "stored_documents")
    )


def restore_metric_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse stored metric documents into a typed table of readings."""
    return documents.restore_metric_readings(
        read_table(spark, data_dir, "stored_documents")
    )


def infer_field_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the field types of each document type from the mapping rules."""
    return fields.infer_field_types(read_table(spark, data_dir, "stored_documents"))


def field_type_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fields whose type conflicts with the mapping set by an earlier document."""
    return fields.field_type_conflicts(read_table(spark, data_dir, "stored_documents"))


def exact_term_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent values of every string field."""
    return fields.exact_term_facets(read_table(spark, data_dir, "stored_documents"))


def bulk_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count document delivery outcomes per index and day."""
    return requests.bulk_delivery_audit(read_table(spark, data_dir, "bulk_requests"))
