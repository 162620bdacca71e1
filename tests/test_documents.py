"""Test document generation and batching against hand-computed results."""

import json
from random import Random

import pytest

from emberwatch.operators.batching import (
    FlushPolicy,
    assign_bulk_batches,
    summarise_batches,
)
from emberwatch.operators.documents import CURRENT, DocumentFormat
from emberwatch.operators.event_documents import event_documents
from emberwatch.operators.events import SCHEDULER_CLASSES, classify_lines, parse_events
from emberwatch.operators.metric_documents import (
    MetricFilter,
    metric_bulk_lines,
    metric_documents,
)
from emberwatch.operators.settings import configs_from_logs
from emberwatch.plans.chunks import NO_CHUNKING, chunk_by
from tests.builders import START_MS, event, line, reading, ms_since_start, table
from tests.comparing import collect_sorted

CONFIGS = [
    {"log_id": "log", "app_id": "app-1", "app_name": "job-1", "driver_host": "edge"}
]


def build_event_documents(spark, lines, **options):
    return event_documents(
        table(spark, "event_lines", lines),
        table(spark, "app_configs", CONFIGS),
        **options,
    )


def build_bulk_batches(spark, lines, chunks, flush_policy):
    events_df = parse_events(
        table(spark, "event_lines", lines), SCHEDULER_CLASSES, "ingest_ts"
    )
    return assign_bulk_batches(events_df, chunks, flush_policy)


def test_executor_removed_document_has_empty_host_name(spark):
    removal = event(
        "ExecutorRemoved",
        {"Timestamp": 1704067207000, "Executor ID": "2", "Removed Reason": "lost"},
    )
    assert collect_sorted(
        build_event_documents(spark, [line(0, removal)] * 2), "document"
    ) == [
        (
            '{"timestamp":"2024-01-01T00:00:07.000+0000","applicationName":"job-1","applicationId":"app-1",'
            f'"hostName":"","executorId":"2","executorRemoved":{removal}}}',
        )
    ]


def test_app_id_and_name_are_forward_filled_independently_from_start_events(spark):
    texts = [
        event("JobEnd"),
        event("ApplicationStart", {"App ID": "new"}),
        event("ApplicationStart", {"App Name": "b"}),
        event("JobEnd"),
    ]
    lines = [
        *(line(seq, text) for seq, text in enumerate(texts)),
        line(9, event("JobEnd"), log="unlisted"),
    ]
    assert collect_sorted(
        build_event_documents(spark, lines),
        "seq",
        "application_id",
        "application_name",
        "host_name",
    ) == [
        (0, "app-1", "job-1", "edge"),
        (1, "new", "job-1", "edge"),
        (2, "new", "b", "edge"),
        (3, "new", "b", "edge"),
        (9, "", "", ""),
    ]


def test_stage_timestamp_falls_back_to_ingest_time_and_event_key_depends_on_format(
    spark,
):
    lines = [
        line(
            0,
            event("StageCompleted", {"Stage Info": {"Submission Time": START_MS}}),
            at=77,
        )
    ]
    assert collect_sorted(
        build_event_documents(spark, lines), "event_key", ms_since_start("event_ts")
    ) == [("stageComleted", 77)]
    assert collect_sorted(
        build_event_documents(spark, lines, form=CURRENT), "event_key"
    ) == [("stageCompleted",)]


def test_event_parsing_tolerates_escaped_class_names_and_type_mismatches(spark):
    lines_df = table(
        spark,
        "event_lines",
        [
            line(
                0,
                '{"Job ID":"x","Event":"SparkListenerJob\\u0045nd","Completion Time":5}',
            )
        ],
    )
    assert collect_sorted(parse_events(lines_df, ["JobEnd"], "job_id", "own_ms")) == [
        ("log", 0, "JobEnd", None, 5)
    ]
    with pytest.raises(ValueError, match="no_such_field"):
        classify_lines(lines_df, ["no_such_field"])


def test_configs_are_read_from_logged_properties(spark):
    properties = {
        "Spark Properties": {
            "spark.search.host": "a",
            "spark.sink.period": "5",
            "spark.searchXindex": "no",
        }
    }
    lines_df = table(
        spark, "event_lines", [line(0, event("EnvironmentUpdate", properties))]
    )
    configs_df = configs_from_logs(lines_df, "spark.search", "spark.sink")
    assert configs_df.dtypes == table(spark, "app_configs").dtypes
    assert collect_sorted(
        configs_df, "app_id", "event_host", "event_index", "sink_period"
    ) == [("log", "a", None, "5")]


def test_configs_cover_every_log_and_use_the_first_elasticsearch_sink(spark):
    sinks = {
        "*.sink.charts.class": "made.up.ChartSink",
        "*.sink.charts.host": "charts",
        "*.sink.search.class": "made.up.ElasticsearchSink",
        "*.sink.search.host": "shared",
        "*.sink.search.port": "9201",
        "driver.sink.search.host": "own",
        "executor.sink.a.class": "made.up.ElasticsearchSink",
    }
    properties = {
        "spark.app.id": "set",
        "spark.elasticsearch.host": "events",
        "spark.driver.host": None,
    }
    properties |= {f"spark.metrics.conf.{name}": value for name, value in sinks.items()}
    environment = {
        "Spark Properties": properties,
        "System Properties": {"spark.app.name": "no"},
    }
    lines = [
        line(0, event("EnvironmentUpdate", environment)),
        line(1, event("ApplicationStart", {"App ID": "given", "App Name": "named"})),
        line(0, event("JobEnd"), log="jobs only"),
        line(0, None, log="no event"),
    ]
    configs_df = configs_from_logs(table(spark, "event_lines", lines))
    assert collect_sorted(
        configs_df,
        "app_id",
        "app_name",
        "driver_host",
        "event_host",
        "sink_host",
        "sink_port",
    ) == [
        ("jobs only", None, "", None, None, None),
        ("no event", None, "", None, None, None),
        ("set", "named", "", "events", "own", "9201"),
    ]


def test_gauge_uses_metric_key_as_document_type_and_field_name(spark):
    gauge = reading(
        1,
        "app-1.2.jvm.heap.used",
        at=10_000,
        host_name="host-2",
        application_name="job-1",
        value_json="1024",
    )
    bulk_lines_df = metric_bulk_lines(
        metric_documents(table(spark, "snapshots", [gauge]))
    )
    assert collect_sorted(bulk_lines_df, "action_line", "document") == [
        (
            '{"index":{"_type":"jvm_heap_used"}}',
            '{"timestamp":"2025-03-07T00:00:10.000+0000","hostName":"host-2","applicationName":"job-1",'
            '"applicationId":"app-1","executorId":"2","jvm_heap_used":1024}',
        )
    ]


@pytest.mark.parametrize(
    ("form", "histogram_max", "timer_max", "rate"),
    [
        (DocumentFormat(), 2.0, 2.0, 0.5),
        (CURRENT, 2e6, 2.0, 0.5),
        (DocumentFormat(False, "when", "Seconds", "minutes"), 2e6, 0.002, 30.0),
    ],
)
def test_document_format_determines_units_and_timestamp_field(
    spark, form, histogram_max, timer_max, rate
):
    stats = {"total": 3, "max_value": 2e6, "m1_rate": 0.5, "p50": float("nan")}
    readings_df = table(
        spark,
        "snapshots",
        [
            reading(1, "a.1.h", "histogram", **stats),
            reading(2, "when", "timer", **stats),
        ],
    )
    histogram, timer = (
        json.loads(text)
        for _, text in collect_sorted(
            metric_documents(readings_df, form=form), "reading_id", "document"
        )
    )
    payload = timer["metric_when" if form.timestamp_field == "when" else "when"]
    assert next(iter(timer)) == form.timestamp_field
    assert (histogram["h"]["max"], payload["max"], payload["1-minute rate"]) == (
        histogram_max,
        timer_max,
        rate,
    )
    assert (len(histogram["h"]), len(payload), payload["median"], payload["min"]) == (
        11,
        15,
        "NaN",
        None,
    )


def test_invalid_settings_raise_value_error():
    for factory in (
        lambda: DocumentFormat(rate_unit="weeks"),
        lambda: DocumentFormat(timestamp_field="hostName"),
        lambda: MetricFilter(kinds=["summary"]),
        lambda: FlushPolicy(max_events=0),
    ):
        with pytest.raises(ValueError):
            factory()


@pytest.mark.parametrize(
    "chunks", [chunk_by("seq div 300"), chunk_by("seq div 1002"), NO_CHUNKING]
)
def test_batches_flush_on_event_count_deadline_or_application_end(spark, chunks):
    job_end = event("JobEnd")
    lines = [line(seq, job_end, log="burst") for seq in range(2005)]
    lines += [
        line(seq, job_end, ms, "slow")
        for seq, ms in enumerate((0, 10_000, 30_000, 30_001, 30_002, 70_000, 70_001))
    ]
    lines += [
        line(0, job_end, 9, "short"),
        line(1, event("ApplicationEnd"), 4, "short"),
    ]
    batches_df = summarise_batches(
        build_bulk_batches(spark, lines, chunks, FlushPolicy())
    )
    assert collect_sorted(
        batches_df, "log_id", "batch_no", "events", "closed_by", "wait_ms"
    ) == [
        ("burst", 0, 1002, "count", 0),
        ("burst", 1, 1002, "count", 0),
        ("burst", 2, 1, "open", None),
        ("short", 0, 2, "end", -5),
        ("slow", 0, 4, "deadline", 30_001),
        ("slow", 1, 2, "deadline", 39_998),
        ("slow", 2, 1, "open", None),
    ]


@pytest.mark.parametrize(
    "rule",
    [FlushPolicy(1, 0), FlushPolicy(4, 50), FlushPolicy(7, 25), FlushPolicy(20, 200)],
)
def test_chunked_batching_matches_single_pass_reference(spark, rule):
    rng = Random(rule.max_events)
    lines, expected = [], []
    for log_id in "abcdefgh":
        ingest_ms, batch_no, batch_times = 0, 0, []
        for seq in sorted(rng.sample(range(-20, 150), rng.choice((3, 60, 170)))):
            ingest_ms += rng.choice((0, 5, 25, 25, -40))
            is_app_end = rng.random() < 0.03
            lines.append(
                line(
                    seq,
                    event("ApplicationEnd" if is_app_end else "JobEnd"),
                    ingest_ms,
                    log_id,
                )
            )
            expected.append((log_id, seq, batch_no))
            batch_times.append(ingest_ms)
            if (
                is_app_end
                or len(batch_times) == rule.max_events
                or ingest_ms - batch_times[0] > rule.deadline_ms
            ):
                batch_no, batch_times = batch_no + 1, []
    batched_df = build_bulk_batches(
        spark, lines + lines[::3], chunk_by("seq div 7"), rule
    )
    assert collect_sorted(batched_df, "log_id", "seq", "batch_no") == expected
