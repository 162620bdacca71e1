"""Test the data that archive jobs write and send. Their results are compared against SQL in test_queries."""

import json
from unittest.mock import Mock

from emberwatch.archive.documents import (
    migrate_stored_documents,
    remove_resent_documents,
    restore_metric_readings,
)
from emberwatch.archive.editing import parse_json_object
from emberwatch.archive.fields import exact_term_facets, infer_field_types
from emberwatch.archive.reindexing import reindex_archive
from emberwatch.archive.requests import (
    post_bulk_requests,
    replay_failed_documents,
    write_unpacked_requests,
)
from emberwatch.archive.restoring import restore_event_logs
from emberwatch.archive.timestamps import repair_week_year_timestamps
from emberwatch.operators.metric_documents import metric_documents
from emberwatch.sinks.files import SharedFiles
from emberwatch.sinks.senders import FolderSender
from emberwatch.sinks.tables import Table
from emberwatch.sources.tables import RATES, STATISTICS, read_table
from tests.builders import compact, event, table
from tests.comparing import assert_same_rows, collect_sorted
from tests.fake_index import FakeIndex

NEW_YEAR_MS = 1_735_689_600_000


def stored(spark, *texts):
    common = {"index_name": "old", "doc_type": "m", "stored_ts": NEW_YEAR_MS}
    return table(
        spark,
        "stored_documents",
        [{"doc_id": n, "doc_json": text, **common} for n, text in enumerate(texts)],
    )


def create_bulk_requests_df(spark, body, *statuses):
    response = compact(
        {
            "items": [
                {"index": {"status": status, "error": {"type": "made_up"}}}
                for status in statuses
            ]
        }
    )
    request = {
        "request_id": 7,
        "sent_ts": 0,
        "url": "http://a:9200/spark//_bulk",
        "request_body": body,
        "http_status": 200,
    }
    return table(spark, "bulk_requests", [{**request, "response_json": response}] * 2)


def test_migration_is_idempotent_and_updates_only_event_key_and_statistics(
    spark, tmp_path
):
    # The last document is intentionally truncated.
    documents_df = stored(
        spark,
        '{"a":"stageComleted", "stageComleted" : {"stageComleted":1.50}}',
        '{"x":{"max":1},\n"m":{"count":3, "max":2e-6,"mean":"NaN","median":0.5,"other":1.0,"in":{"min":1}}}',
        '{"m":{"median":0.5,"mean rate":1.0}}',
        '{"m":{"median":',
    )
    for _ in range(2):
        migrated_df = migrate_stored_documents(
            documents_df, tmp_path, "new.example", 9201
        )
    assert collect_sorted(migrated_df, "doc_id", "document") == [
        (0, '{"a":"stageComleted", "stageCompleted" : {"stageComleted":1.50}}'),
        (
            1,
            '{"x":{"max":1},\n"m":{"count":3, "max":2.0,"mean":"NaN","median":500000.0,"other":1.0,"in":{"min":1}}}',
        ),
        (2, '{"m":{"median":0.5,"mean rate":1.0}}'),
    ]
    assert collect_sorted(
        Table(spark, tmp_path / "unreadable").read(), "doc_id", "doc_json"
    ) == [(3, '{"m":{"median":')]

    index = FakeIndex(tmp_path / "index")
    posted_dir = tmp_path / "posted"
    post_bulk_requests(
        Table(spark, tmp_path / "requests").read(),
        posted_dir,
        index.sender(spark, posted_dir),
    )
    assert [call["url"] for call in index.calls("PUT")] == [
        "http://new.example:9201/old/"
    ]
    calls = index.calls("POST")
    assert {call["url"] for call in calls} == {"http://new.example:9201/old/_bulk"}
    actions = sorted(
        action for call in calls for action in call["body"].split("\n")[:-1:2]
    )
    assert actions == [compact({"index": {"_id": str(doc_id)}}) for doc_id in range(3)]
    assert all(json.loads(document) for document in index.stored())


def test_sample_readings_round_trip_through_metric_documents(spark, sample_dir):
    readings_df = (
        read_table(spark, sample_dir, "snapshots").filter("kind = 'timer'").distinct()
    )
    documents_df = metric_documents(readings_df).selectExpr(
        "reading_id AS doc_id", "metric_key AS doc_type", "document AS doc_json"
    )
    expected_df = readings_df.selectExpr(
        "reading_id AS doc_id",
        "ts",
        "total",
        *(f"nanvl({name}, NULL) AS {name}" for name in (*RATES, *STATISTICS)),
    )
    assert_same_rows(
        restore_metric_readings(documents_df).select(*expected_df.columns), expected_df
    )


def test_timestamp_repair_changes_only_incorrect_years(spark, tmp_path):
    misdated = '{"m":{"timestamp":"2025-12-30T00:00:07.000+0100"},"timestamp":"2025-12-30T00:00:07.000+0100"}'
    texts = [misdated, '{"timestamp":"2024-12-30T00:00:07.000+0000"}', None]
    repair_week_year_timestamps(stored(spark, *texts[:2]), tmp_path)
    repair_week_year_timestamps(stored(spark, *texts), tmp_path)
    fixed = '{"m":{"timestamp":"2025-12-30T00:00:07.000+0100"},"timestamp":"2024-12-30T00:00:07.000+0100"}'
    assert collect_sorted(Table(spark, tmp_path).read(), "doc_id", "doc_json") == list(
        enumerate([fixed, *texts[1:]])
    )


def test_removed_duplicates_reference_the_retained_document(spark, tmp_path):
    remove_resent_documents(
        stored(spark, "{}", "{ }", "{}", None, None, "{}"), tmp_path
    )
    assert collect_sorted(Table(spark, tmp_path / "removed").read()) == [(2, 0), (5, 0)]
    assert collect_sorted(
        Table(spark, tmp_path / "kept").read(), "doc_id", "doc_json"
    ) == [(0, "{}"), (1, "{ }"), (3, None), (4, None)]


def test_field_extraction_handles_deep_nesting_and_json_edge_cases(spark):
    documents_df = stored(
        spark,
        '{"a":' * 200 + "[[2.0]]" + "}" * 200,
        '{"n":NaN}',
        '{"s":"\\ud800x","big":' + "9" * 40 + "}",
    )
    assert collect_sorted(
        infer_field_types(documents_df), "field_path", "field_type"
    ) == [(".".join("a" * 200), "double"), ("big", "long"), ("s", "string")]
    assert collect_sorted(exact_term_facets(documents_df), "term") == [("?x",)]


def test_unpacking_quarantines_unpaired_and_truncated_lines(spark, tmp_path):
    assert (
        write_unpacked_requests(
            create_bulk_requests_df(spark, "a\nd\nlonely\ncut"), tmp_path
        ).count()
        == 1
    )
    unpaired_df = Table(spark, tmp_path / "unpaired_lines").read()
    assert collect_sorted(
        unpaired_df, "request_id", "line_no", "reason", "line_text"
    ) == [(7, 2, "leftover", "lonely"), (7, 3, "cut_off", "cut")]


def test_replaying_failed_documents_is_idempotent(spark, tmp_path):
    requests_df = create_bulk_requests_df(
        spark,
        '{"index":{"_type":"m"}}\n{"m":1}\n' * 3 + '{"index":{}}\n{"m":2}\n',
        201,
        429,
        400,
    )
    sender = FolderSender(spark, tmp_path)
    for _ in range(2):
        replay_failed_documents(requests_df, tmp_path, sender)
    assert collect_sorted(sender.journal.read(), "url", "request_body") == [
        (
            "http://a:9200/spark//_bulk",
            '{"index":{"_type":"m","_id":"request:7:1"}}\n{"m":1}\n{"index":{"_id":"request:7:3"}}\n{"m":2}\n',
        )
    ]
    assert collect_sorted(
        Table(spark, tmp_path / "dead").read(), "item_no", "status", "error_type"
    ) == [(2, 400, "made_up")]


def test_posting_reports_every_request_and_quarantines_unpaired_lines(spark, tmp_path):
    index = FakeIndex(tmp_path / "index")
    index.refuse("busy")
    # The first two request bodies are intentionally truncated.
    valid_body = '{"index":{}}\n{}\n{"index":{}}\n{"busy":1}\n'
    rows = [
        {"request_id": n, "url": f"http://{host}:1/i//_bulk", "request_body": body}
        for n, (host, body) in enumerate(
            [
                ("a", valid_body + '{"ind'),
                ("a", "lonely\n"),
                ("unreachable", "{}\n{}\n"),
            ]
        )
    ]
    report_df = post_bulk_requests(
        table(spark, "bulk_requests", rows * 2), tmp_path, index.sender(spark, tmp_path)
    )
    assert collect_sorted(
        report_df,
        "request_id",
        "setup",
        "attempts",
        "documents",
        "stored",
        "outstanding",
    ) == [
        (0, "created", 2, 2, 1, 1),
        (1, "created", 0, 0, 0, 0),
        (2, "failed", 0, 1, 0, 1),
    ]
    unpaired_df = Table(spark, tmp_path / "unpaired_lines").read()
    assert collect_sorted(unpaired_df, "request_id", "line_text") == [
        (0, '{"ind'),
        (1, "lonely"),
    ]


def test_field_inference_has_no_depth_or_length_limit_for_valid_json(spark):
    nested = "[" * 20_000 + '{"x":[],"y":"]"}' + "]" * 20_000
    types_df = infer_field_types(
        stored(spark, f'{{"big":{"9" * 4400},"deep":{nested}}}')
    )
    assert collect_sorted(types_df, "field_path", "field_type") == [
        ("big", "long"),
        ("deep.y", "string"),
    ]
    assert [
        parse_json_object(f'{{"deep":{text}}}')
        for text in (nested[:-1], nested.replace(",", ""), nested + "]")
    ] == [None] * 3


def test_reindexing_repairs_documents_delivers_once_and_retains_undeliverable_ones(
    spark, tmp_path
):
    legacy = '{"timestamp":"2025-12-30T00:00:07.000+0100","stageComleted":1.50,"m":{"median":0.5}}'
    # The third document is intentionally truncated.
    documents_df = stored(spark, legacy, legacy, '{"m":', "{}").selectExpr(
        "doc_id",
        "IF(doc_id = 3, 'closed', index_name) AS index_name",
        "doc_type",
        "stored_ts",
        "doc_json",
    )
    responses_df = table(
        spark,
        "index_targets",
        [{"index_url": "http://new:1/old/", "head_status": 404, "put_status": 200}],
    )
    report_df = reindex_archive(
        documents_df, tmp_path, FolderSender(spark, tmp_path, responses_df), "new", 1
    )
    assert collect_sorted(report_df, "doc_id", "setup", "outcome", "document") == [
        (
            0,
            "created",
            "delivered",
            legacy.replace("2025", "2024")
            .replace("Coml", "Compl")
            .replace("0.5", "500000.0"),
        ),
        (1, "created", "double", None),
        (2, "created", "unreadable", None),
        (3, "failed", "withheld", None),
    ]
    assert collect_sorted(Table(spark, tmp_path / "unreadable").read(), "doc_id") == [
        (2,)
    ]

    sender = FolderSender(spark, tmp_path)
    reindex_archive(documents_df.filter("doc_id < 3"), tmp_path, sender, "new", 1)
    assert collect_sorted(sender.documents(), "action_line") == [
        ('{"index":{"_id":"0"}}',),
        ('{"index":{"_id":"3"}}',),
    ]
    assert Table(spark, tmp_path / "withheld").read().isEmpty()


def test_restore_moves_logs_in_spark_tasks_and_backs_up_previous_versions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        SharedFiles, "move", Mock(side_effect=AssertionError("moved one by one"))
    )
    old_event, new_event = (event("JobEnd", {"Note": note}) for note in ("old", "néw"))
    for text in (old_event, new_event):
        documents_df = stored(
            spark, *(f'{{"applicationId":"a{n}","jobEnd":{text}}}' for n in range(20))
        )
        restore_event_logs(
            documents_df.replace("m", "spark_event", "doc_type"), tmp_path
        )
    for folder, text in (("logs", new_event), ("replaced/*", old_event)):
        log_paths = tmp_path.glob(f"{folder}/eventlog_v2_a*/events_1_a*")
        assert [path.read_bytes() for path in log_paths] == [f"{text}\n".encode()] * 20
