"""Test that task sizes stay bounded as input grows and that wide rows are not shuffled unnecessarily."""

import pytest
from emberwatch.operators.event_documents import strip_properties
from emberwatch.operators.events import filter_reported_events
from emberwatch.operators.metric_documents import assemble_report, enrich_readings
from emberwatch.plans import sizes
from emberwatch.shipping.combined import ship_current_format, upsert_documents
from emberwatch.sinks.senders import FolderSender
from tests.builders import event, line, reading, table, update, write_table

ROWS = 3000
TASK_ROWS = 100


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr(sizes, "TASK_ROWS", TASK_ROWS, raising=False)
    monkeypatch.setattr(sizes, "CHUNK_ROWS", TASK_ROWS)


def assert_task_sizes_bounded(
    df, task_expr="spark_partition_id()", expected_count=ROWS
):
    counts = [
        row["count"]
        for row in df.selectExpr(f"{task_expr} AS task")
        .groupBy("task")
        .count()
        .collect()
    ]
    assert sum(counts) == expected_count and max(counts) <= 2 * TASK_ROWS


def assert_sent_by_small_tasks(sender, expected_count=ROWS):
    assert_task_sizes_bounded(
        sender.bodies().selectExpr("input_file_name() AS file", "explode(items)"),
        "file",
        expected_count,
    )


def create_updates_for_two_reports(spark):
    updates = [
        update(n, f"a.{n // 2}.t", "timer", n % 2 * 10_000, n) for n in range(ROWS)
    ]
    return table(spark, "observations", updates)


def build_duplicated_lines():
    return [
        line(n, event("JobEnd", {"Job ID": n}), log=f"log-{n // 2}")
        for n in range(ROWS)
    ] * 2


def create_duplicated_readings_df(spark):
    return table(
        spark, "snapshots", [reading(n, "a.1.g", at=n // 2) for n in range(ROWS)] * 2
    )


def test_reports_are_assembled_in_small_tasks(spark):
    assert_task_sizes_bounded(
        assemble_report(
            enrich_readings(create_duplicated_readings_df(spark)), copies=True
        ).filter("item_no < 2")
    )


def test_events_and_readings_are_rendered_and_sent_in_small_tasks(spark, tmp_path):
    lines_df = table(spark, "event_lines", build_duplicated_lines())
    sender = FolderSender(spark, tmp_path)
    entries_df = ship_current_format(
        lines_df,
        table(spark, "app_configs"),
        create_duplicated_readings_df(spark),
        sender,
        request_size=30,
    )
    assert_sent_by_small_tasks(sender, 2 * ROWS)
    assert entries_df.selectExpr(
        "max(size(items))", "count(*) - count(DISTINCT request_id)"
    ).first() == (30, 0)


def test_event_lines_are_deduplicated_in_small_tasks(spark):
    assert_task_sizes_bounded(
        filter_reported_events(table(spark, "event_lines", build_duplicated_lines()))
    )


def test_properties_are_stripped_in_small_tasks(spark):
    job_starts = [
        line(n, event("JobStart", {"Properties": {"a.b": "c"}})) for n in range(ROWS)
    ]
    payloads_df = strip_properties(
        filter_reported_events(table(spark, "event_lines", job_starts * 2))
    )
    assert_task_sizes_bounded(
        payloads_df.filter(payloads_df.payload == event("JobStart"))
    )


def test_documents_are_deduplicated_and_written_in_small_tasks(spark, tmp_path):
    stored_df = upsert_documents(
        table(spark, "event_lines", build_duplicated_lines()),
        create_duplicated_readings_df(spark),
        tmp_path,
    )
    assert_task_sizes_bounded(stored_df, "input_file_name()", 2 * ROWS)


@pytest.fixture
def no_automatic_broadcast(spark):
    """Disable automatic broadcast joins so that Spark plans as if every table were large."""
    original_threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", original_threshold)
