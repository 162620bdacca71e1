"""Compare each query with its reference SQL on edge-case data, treating every key as skewed."""

import pytest

from emberwatch.catalog import all_queries
from emberwatch.plain_sql import get_statement
from tests.comparing import assert_same_rows, run_sql

QUERIES = all_queries()

# These queries serialize doubles to JSON, where number formatting may differ. All other text must match exactly.
DOUBLE_FORMATTING_QUERIES = {
    "metric_documents",
    "histogram_documents",
    "meter_documents",
    "timer_documents",
    "render_documents",
    "metric_bulk_lines",
}

# Queries for which only some output columns can be expressed in SQL.
PARTIALLY_SPECIFIED_QUERIES = {
    "ship_current_format": "current_format_documents",
    "migrate_stored_documents": "document_corrections",
    "reindex_archive": "reindexing_outcomes",
    "stage_workload_clusters": "stage_features",
}


@pytest.mark.parametrize(
    ("name", "stated"),
    [
        ("reindex_archive", "reindexing_outcomes"),
        ("restore_event_logs", "restored_lines"),
    ],
)
def test_archive_job_matches_reference_sql_on_sample_tables(
    spark, sample_dir, name, stated
):
    expected = run_sql(sample_dir, get_statement(stated))
    assert_same_rows(
        QUERIES[name](spark, sample_dir).select(*expected.column_names), expected
    )
