import http.client
import io
import json
from unittest.mock import Mock

import pytest

from emberwatch.operators.documents import CURRENT, DocumentFormat
from emberwatch.sinks.http import (
    HttpTransport,
    RequestOutcome,
    RetryPolicy,
    post_body,
    post_requests,
)
from emberwatch.sinks.index import IndexTarget, build_index_mappings

BODY = "a1\nd1\na2\nd2\na3\nd3\n"
PIECES_SCHEMA = "request_id STRING, piece_no BIGINT, url STRING, request_body STRING"
THREE_ATTEMPT_POLICY = RetryPolicy(attempts=3, pause_seconds=0)


def items(*statuses):
    results = [
        {"status": status} | ({"error": {"type": "made_up"}} if status > 299 else {})
        for status in statuses
    ]
    return 200, json.dumps({"items": [{"index": result} for result in results]})


def test_only_documents_with_retryable_errors_are_resent():
    transport = Mock(side_effect=[(503, ""), items(201, 429, 400), items(201)])
    assert post_body(
        "url", [BODY + "a4\ncut"], transport, THREE_ATTEMPT_POLICY
    ) == RequestOutcome(200, 3, [201, 201, 400], [None, None, "made_up"])
    assert ["".join(call.args[2]) for call in transport.call_args_list] == [
        BODY,
        BODY,
        "a2\nd2\n",
    ]


@pytest.mark.parametrize(
    ("answer", "attempts", "status"),
    [
        ((None, "timeout"), 3, None),
        ((200, "<html>"), 3, None),
        ((200, '{"items":[5]}'), 3, None),
        ((500, ""), 3, 500),
        ((400, ""), 1, 400),
    ],
)
def test_retries_are_bounded_and_success_requires_a_bulk_response_item(
    answer, attempts, status
):
    assert post_body(
        "url", [BODY], Mock(return_value=answer), THREE_ATTEMPT_POLICY
    ) == RequestOutcome(answer[0], attempts, [status] * 3, [None] * 3)


def test_every_request_gets_its_full_retry_budget_after_an_outage(spark):
    requests_df = spark.createDataFrame(
        [(str(n), 0, "url", BODY) for n in range(100)], PIECES_SCHEMA
    )
    responses = iter([(None, "timeout")] * 7 + [items(201, 201, 201)] * 97)
    results = post_requests(
        requests_df, lambda *_: next(responses), RetryPolicy(2, 0), connections=1
    ).collect()
    assert [(row.attempts, row.http_status) for row in results] == [(2, None)] * 3 + [
        (2, 200)
    ] + [(1, 200)] * 96


def test_request_pieces_are_posted_as_one_body_and_get_their_own_item_statuses(spark):
    pieces_df = spark.createDataFrame(
        [("id", 2, "url", BODY[12:]), ("id", 0, "url", BODY[:12])], PIECES_SCHEMA
    )
    responses = {BODY: items(201, 400, 200)}
    results = post_requests(
        pieces_df, lambda method, url, parts: responses["".join(parts)]
    ).collect()
    assert [(row.piece_no, row.item_statuses) for row in results] == [
        (0, [201, 400]),
        (2, [200]),
    ]


def test_post_body_resumes_from_the_initial_response():
    transport = Mock(return_value=items(201))
    assert (
        post_body(
            "url", [BODY], transport, THREE_ATTEMPT_POLICY, items(201, 429, 201)
        ).attempts
        == 2
    )
    transport.assert_called_once_with("POST", "url", ["a2\nd2\n"])


def test_transport_sends_a_well_formed_http_request(monkeypatch):
    socket = Mock(
        makefile=lambda *_: io.BytesIO(
            b"HTTP/1.1 200 OK\r\nContent-Length: 2\r\n\r\n{}"
        )
    )
    monkeypatch.setattr(
        http.client.HTTPConnection,
        "connect",
        lambda connection: setattr(connection, "sock", socket),
    )
    assert HttpTransport()(
        "POST", "http://search.example:9200/größe//_bulk", ["ä", "\n"]
    ) == (200, "{}")
    raw_request = b"".join(
        call.args[0] for call in socket.sendall.call_args_list
    ).decode()
    assert raw_request.startswith(
        "POST /gr%C3%B6%C3%9Fe/_bulk HTTP/1.1\r\nHost: search.example:9200\r\n"
    )
    assert raw_request.endswith(
        "Content-Length: 3\r\nContent-Type: application/x-ndjson\r\n\r\nä\n"
    )


def test_transport_returns_no_status_for_unreachable_or_malformed_urls(monkeypatch):
    monkeypatch.setattr(
        http.client.HTTPConnection, "connect", Mock(side_effect=TimeoutError)
    )
    assert HttpTransport()("HEAD", "http://search.example:9200/spark/", [])[0] is None
    assert HttpTransport()("HEAD", "http://search.example:port/spark/", [])[0] is None


def test_mappings_index_timestamp_as_date_and_other_strings_as_keywords():
    legacy = json.loads(
        build_index_mappings(DocumentFormat(timestamp_field="@timestamp"))
    )["mappings"]["_default_"]
    current = json.loads(build_index_mappings(CURRENT))["mappings"]
    for mappings, field, keyword_setting in (
        (legacy, "@timestamp", "not_analyzed"),
        (current, "timestamp", "keyword"),
    ):
        date_rule, string_rule = (
            next(iter(template.values())) for template in mappings["dynamic_templates"]
        )
        assert (
            mappings["date_detection"],
            date_rule["match"],
            date_rule["mapping"]["type"],
        ) == (False, field, "date")
        assert keyword_setting in string_rule["mapping"].values()


@pytest.mark.parametrize(("host", "port"), [(None, 9200), ("a", None), ("", 9200)])
def test_index_target_requires_host_and_port(host, port):
    with pytest.raises(ValueError):
        IndexTarget(host, port)
