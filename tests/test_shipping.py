"""Test the side effects of the shipping jobs: index setup, request bodies, rejections, failures and reruns."""

import json

import pytest

from emberwatch.plans import sizes
from emberwatch.shipping.combined import ship_current_format, upsert_documents
from emberwatch.shipping.routing import route_events
from emberwatch.sinks.index import DEFAULT_TARGET
from emberwatch.sinks.senders import FolderSender
from emberwatch.sinks.tables import Table
from tests.builders import event, line, reading, table, update
from tests.comparing import collect_sorted
from tests.fake_index import FakeIndex

DAY_MS = 86_400_000


def build_job_end_lines(*arrival_times, log="log"):
    return [
        line(seq, event("JobEnd", {"Job ID": seq}), ms, log)
        for seq, ms in enumerate(arrival_times)
    ]


def extract_job_ids(documents):
    return [json.loads(document)["jobEnd"]["Job ID"] for document in documents]


def test_withheld_events_are_retried_in_later_run_without_original_input(
    spark, tmp_path
):
    configs_df = table(
        spark,
        "app_configs",
        [{"log_id": "b", "app_id": "b", "driver_host": "edge", "event_host": "down"}],
    )
    responses_df = table(
        spark,
        "index_targets",
        [{"index_url": DEFAULT_TARGET.url, "head_status": 200, "put_status": 400}],
    )
    sender = FolderSender(spark, tmp_path, responses_df)
    summary_df = route_events(
        table(
            spark,
            "event_lines",
            build_job_end_lines(0, log="a") + build_job_end_lines(0, 1, log="b"),
        ),
        configs_df,
        tmp_path,
        sender,
    )
    assert collect_sorted(summary_df) == [
        ("http://down:9200/spark/", "failed", 1, 0, 2),
        (DEFAULT_TARGET.url, "exists", 1, 1, 0),
    ]
    assert (
        collect_sorted(sender.setups.read(), "put_body", "put_status")
        == [(None, None)] * 2
    )
    assert collect_sorted(sender.documents(), "log_id") == [("a",)]

    retry_summary_df = route_events(
        table(spark, "event_lines"), configs_df, tmp_path, FolderSender(spark, tmp_path)
    )
    assert collect_sorted(retry_summary_df) == [
        ("http://down:9200/spark/", "created", 1, 2, 0)
    ]
    assert collect_sorted(sender.documents(), "log_id", "seq") == [
        ("a", 0),
        ("b", 0),
        ("b", 1),
    ]
    assert Table(spark, tmp_path / "withheld").read().isEmpty()


def test_documents_not_accepted_by_index_count_as_withheld(spark, tmp_path):
    index = FakeIndex(tmp_path / "index")
    index.refuse('"Job ID":1')
    configs_df = table(
        spark,
        "app_configs",
        [
            {
                "log_id": "b",
                "app_id": "b",
                "driver_host": "",
                "event_host": "unreachable",
            }
        ],
    )
    lines_df = table(
        spark,
        "event_lines",
        build_job_end_lines(0, 1, 2) + build_job_end_lines(0, log="b"),
    )
    summary_df = route_events(
        lines_df, configs_df, tmp_path, index.sender(spark, tmp_path)
    )
    assert collect_sorted(summary_df, "outcome", "delivered", "withheld") == [
        ("created", 2, 1),
        ("failed", 0, 1),
    ]
    assert extract_job_ids(index.stored()) == [0, 2]


def test_current_format_sets_ids_omits_types_and_limits_request_size(
    spark, tmp_path, two_partitions
):
    lines_df = table(
        spark,
        "event_lines",
        [
            *build_job_end_lines(*range(9)),
            line(9, event("JobStart", {"Properties": {"a.b": "c"}})),
        ],
    )
    sender = FolderSender(spark, tmp_path)
    readings_df = table(spark, "snapshots", [reading(1, "a.1.g")])
    entries = ship_current_format(
        lines_df, table(spark, "app_configs"), readings_df, sender, request_size=3
    ).collect()
    assert max(len(entry["items"]) for entry in entries) == 3
    assert len({entry.request_id for entry in entries}) == len(entries)
    documents = sender.documents().collect()
    assert len({row.doc_id for row in documents}) == 11
    assert all(
        json.loads(row.action_line) == {"index": {"_id": row.doc_id}}
        for row in documents
    )
    assert not any("Properties" in row.document for row in documents)


def test_upsert_handles_overlapping_batches_without_rewriting_other_partitions(
    spark, tmp_path
):
    lines = build_job_end_lines(0, DAY_MS, DAY_MS + 1, 2 * DAY_MS)
    readings_df = table(
        spark, "snapshots", [reading(1, "a.1.g", at=DAY_MS, value_json="2.0")]
    )
    upsert_documents(table(spark, "event_lines", lines[:3]), readings_df, tmp_path)
    first_day_files = Table(spark, tmp_path).read(["doc_day=2025-03-07"]).inputFiles()
    for _ in range(2):
        stored_df = upsert_documents(
            table(spark, "event_lines", lines[2:]), readings_df, tmp_path
        )
    expected = [(f"event:log:{row['seq']}", row["line_text"]) for row in lines] + [
        ("metric:1", "2.0")
    ]
    assert collect_sorted(stored_df, "origin", "payload") == expected
    assert (
        first_day_files
        == Table(spark, tmp_path).read(["doc_day=2025-03-07"]).inputFiles()
        != []
    )
