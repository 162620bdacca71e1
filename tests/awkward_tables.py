"""Small input tables that cover the edge cases allowed in the input data.

All data is synthetic, including the malformed text. Values are drawn from small sets so that ties,
duplicate IDs and boundary values are common, and any optional field may be missing or null.
"""

from __future__ import annotations

import json
from pathlib import Path
from random import Random

from emberwatch.operators.events import SCHEDULER_CLASSES
from emberwatch.sources.tables import RATES, STATISTICS
from tests.builders import START_MS, compact, line, reading, update, write_table

_STEPS_MS = (
    0,
    0,
    0,
    1,
    999,
    1_000,
    5_000,
    5_000,
    10_000,
    30_000,
    30_001,
    60_000,
    -10_000,
    -45_000,
)
_HOSTS = ("h1", "h2", "h3", 'hö"st', "")
_EXECUTORS = ("1", "2", "10", "driver")
_NON_EVENT_LINES = (
    None,
    "",
    "[]",
    "null",
    "writer fell behind",
    '{"Note":"rolled"}',
    '{"Event":7}',
    '{"Event":null}',
    '{"Event":{"Event":"SparkListenerJobEnd"}}',
    '[{"Event":"SparkListenerJobEnd"}]',
    '{"Event":"SparkListenerJobEnd","Job ID":1',
    '{"Event":"SparkListenerJobEnd"} and more',
    '{"Event":"SparkListenerJobEnd"}{"Event":"SparkListenerJobEnd"}',
)


def _with_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 5) + [rows[3]] * 30
    rng.shuffle(rows)
    return rows


def _with_missing_values(rng: Random, value: object) -> object:
    if isinstance(value, dict):
        sampled_fields = {
            name: field for name, field in value.items() if rng.random() > 0.04
        }
        return {
            name: None if rng.random() < 0.04 else _with_missing_values(rng, field)
            for name, field in sampled_fields.items()
        }
    if isinstance(value, list):
        return [
            None if rng.random() < 0.04 else _with_missing_values(rng, element)
            for element in value
        ]
    return value


def _make_event_fields(rng: Random, event_class: str, now_ms: int) -> dict:
    def random_timestamp() -> int:
        return 0 if rng.random() < 0.04 else now_ms - rng.choice(_STEPS_MS)

    def random_metric_value() -> int:
        return rng.choice((0, 0, 2, 3, 1_000, 1_500, 10**10))

    def make_stage_info() -> dict:
        stage_id = rng.randrange(20)
        return {
            "Stage ID": stage_id,
            "Stage Attempt ID": rng.choice((0, 0, 0, 1)),
            "Stage Name": rng.choice(("map", "sört")),
            "Parent IDs": rng.choices(
                range(stage_id - 5, stage_id + 2), k=rng.randrange(4)
            ),
            "Submission Time": random_timestamp(),
            "Completion Time": rng.choice((now_ms, now_ms + 200_000)),
            "Failure Reason": rng.choice((None, None, "lost", "")),
        }

    location = {"Executor ID": rng.choice(_EXECUTORS), "Host": rng.choice(_HOSTS)}
    if event_class.startswith("Application"):
        app_fields = {
            "App ID": rng.choice(("a1", "a\\2")),
            "App Name": rng.choice(("nightly", "nightly", "🌊")),
        }
        return {"Timestamp": now_ms, **app_fields, "User": rng.choice(("u1", "u2"))}
    if event_class.startswith("Job"):
        stages = [make_stage_info() for _ in range(rng.randrange(4))]
        start_fields = {
            "Submission Time": random_timestamp(),
            "Stage Infos": stages,
            "Stage IDs": rng.choices(range(8), k=3),
        }
        end_fields = {
            "Completion Time": random_timestamp(),
            "Job Result": {"Result": rng.choice(("JobSucceeded", "JobFailed"))},
        }
        return {
            "Job ID": rng.randrange(8),
            **(start_fields if event_class == "JobStart" else end_fields),
        }
    if event_class.startswith("Stage"):
        return {"Stage Info": make_stage_info()}
    if event_class.startswith("Executor"):
        info = {"Host": location["Host"], "Total Cores": rng.choice((0, 2, 8))}
        return {
            "Timestamp": now_ms,
            "Executor ID": location["Executor ID"],
            "Executor Info": info,
            "Removed Reason": "idle",
        }
    if event_class.startswith("Block"):
        return {
            "Timestamp": random_timestamp(),
            "Block Manager ID": location,
            "Maximum Memory": random_metric_value(),
        }
    info = {
        "Task ID": rng.randrange(60),
        "Attempt": rng.randrange(2),
        "Launch Time": random_timestamp(),
        "Getting Result Time": rng.choice((0, random_timestamp())),
        "Finish Time": (
            rng.choice((now_ms, now_ms, now_ms, random_timestamp()))
            if event_class == "TaskEnd"
            else 0
        ),
        "Locality": rng.choice(("ANY", "NODE_LOCAL")),
        **{flag: rng.random() < 0.3 for flag in ("Speculative", "Failed", "Killed")},
        **location,
    }
    fields = {
        "Stage ID": rng.randrange(5),
        "Stage Attempt ID": rng.choice((0, 0, 0, 1)),
        "Task Info": info,
    }
    if event_class == "TaskEnd":
        fields["Task End Reason"] = {
            "Reason": rng.choice(
                ("Success", "Success", "Success", "ExceptionFailure", "Resubmitted")
            ),
            "Class Name": "made.up.Fault",
            "Description": rng.choice(
                ("disk 12 is full", "disk 7 is full\nat 3", "٣ Disk  5", "")
            ),
        }
        time_metrics = (
            "Executor Deserialize Time",
            "Executor Run Time",
            "Result Serialization Time",
            "JVM GC Time",
        )
        fields["Task Metrics"] = {
            **{
                name: random_metric_value()
                for name in (*time_metrics, "Disk Bytes Spilled")
            },
            "Shuffle Read Metrics": {
                name: random_metric_value()
                for name in ("Fetch Wait Time", "Remote Bytes Read", "Local Bytes Read")
            },
            "Shuffle Write Metrics": {"Shuffle Bytes Written": random_metric_value()},
            "Input Metrics": {"Bytes Read": random_metric_value()},
            "Output Metrics": {"Bytes Written": random_metric_value()},
        }
    return fields


def _make_event_text(rng: Random, event_class: str, now_ms: int) -> str:
    fields = _with_missing_values(rng, _make_event_fields(rng, event_class, now_ms))
    properties = rng.choice(
        (
            {},
            {"Properties": None},
            {"Properties": {"a.b": 'x"},"Properties":{} \\', "c": "é"}},
        )
    )
    fields = (
        {**fields, **properties} if rng.random() < 0.5 else {**properties, **fields}
    )
    fields = {
        "Event": ("" if rng.random() < 0.02 else "SparkListener") + event_class,
        **fields,
    }
    return f" {json.dumps(fields)} " if rng.random() < 0.1 else compact(fields)


def _make_event_lines(rng: Random) -> list[dict]:
    event_classes = [
        *SCHEDULER_CLASSES,
        *["TaskEnd"] * 12,
        *["TaskStart"] * 5,
        "JobStart",
        "StageCompleted",
        "BlockUpdated",
    ]
    rows = [
        line(0, "not an event", log="junk"),
        line(5, '{"Event":"other.Kind"}', log="other"),
    ]
    for log_id, num_lines in (
        ("a1", 500),
        ("a1_2", 80),
        ("a2", 120),
        ("a3", 60),
        ("unlisted", 60),
    ):
        offset_ms, seq = -120_000, -3
        for _ in range(num_lines):
            offset_ms += rng.choice(_STEPS_MS) + (
                3_600_000 if rng.random() < 0.004 else 0
            )
            seq += rng.choice((1, 1, 1, 2, 10**11))
            is_non_event = rng.random() < 0.06
            text = (
                rng.choice(_NON_EVENT_LINES)
                if is_non_event
                else _make_event_text(
                    rng, rng.choice(event_classes), START_MS + offset_ms
                )
            )
            rows.append(line(seq, text, offset_ms + rng.choice((0, 0, 1)), log_id))
    for run in range(40):
        start_offset_ms = rng.randrange(6) * 60_000
        end_offset_ms = start_offset_ms + rng.choice((-1, 0, 100, 100, 150, 151, 400))
        rows.append(
            line(
                0,
                _make_event_text(rng, "ApplicationStart", START_MS + start_offset_ms),
                start_offset_ms,
                f"run{run}",
            )
        )
        rows.append(
            line(
                1,
                _make_event_text(rng, "ApplicationEnd", START_MS + end_offset_ms),
                end_offset_ms,
                f"run{run}",
            )
        )
    return rows


def _make_configs() -> list[dict]:
    settings = [
        ("a1", "a1", "a", "ten", None),
        ("a1_2", "a1", "a", "7000", "MilliSeconds"),
        ("a2", "a2", "b", None, "minutes"),
        ("a3", "a3", "c", "+5", None),
        ("run0", "a4", None, "999", "milliseconds"),
        ("run1", "a5", "", "25", "hours"),
        *(
            (f"c{n}", f"c{n}", "a", period, None)
            for n, period in enumerate(
                ("0", "5\n", " 5", "", "٣", "9" * 30, "2147483648")
            )
        ),
        *(
            (f"u{n}", f"u{n}", "a", "002147483647", unit)
            for n, unit in enumerate(("DAYS", "nanoseconds", "secs", " days", ""))
        ),
    ]
    return [
        {
            "log_id": log_id,
            "app_id": app_id,
            "app_name": None if log_id == "a2" else f"configured {log_id}",
            "driver_host": "edge",
            "event_host": host,
            "sink_host": host,
            "sink_port": None if log_id == "a3" else "9200",
            "sink_period": period,
            "sink_unit": unit,
        }
        for log_id, app_id, host, period, unit in settings
    ]


def _make_readings(rng: Random) -> list[dict]:
    metrics = [
        (
            "jvm.heap.used",
            "gauge",
            ("100", "899", "900", "950", "9.75E2", "900", '"NaN"'),
        ),
        ("jvm.heap.max", "gauge", ("1000", "1000", "1000", "1000", "-1")),
        ("executor.threadpool.completeTasks", "gauge", ("3", "4", "null")),
        ("executor.steady", "gauge", ("5",) * 12 + ("6",) * 12 + ("500",)),
        ("executor.fixed", "gauge", ("0.1",)),
        ("a.b", "gauge", ("true", "[1,2.0]", '{"k":"ü"}', '"7"', None, "-0.5", "12")),
        ("a_b", "counter", ()),
        ("a.b", "meter", ()),
        ("timestamp", "histogram", ()),
        ('jvm.lätency "x"', "timer", ()),
    ]
    rows = []
    for prefix, num_reports in (
        ("a1.1.", 70),
        ("a1.2.", 30),
        ("a1.10.", 20),
        ("a1.driver.", 20),
        ("a2.1.", 20),
        ("..", 3),
        ("", 5),
    ):
        offset_ms = -120_000
        for _ in range(num_reports):
            offset_ms += rng.choice(
                (0, 1, 10_000, 10_000, 10_000, 10_000, 15_000, 25_000, 60_000, 700_000)
            )
            for metric, kind, values in metrics:
                stats = {
                    name: rng.choice((None, float("nan"), 0.0, *[2e6, 1234.5] * 4))
                    for name in (*STATISTICS, *RATES)
                }
                labels = {
                    "host_name": rng.choice(("h1", "h1", None)),
                    "application_name": rng.choice(("näme", None)),
                }
                value_fields = (
                    {"value_json": rng.choice(values)}
                    if values
                    else {"total": rng.choice((None, 0, 5, 9)), **stats}
                )
                rows.append(
                    reading(
                        0, prefix + metric, kind, offset_ms, **labels, **value_fields
                    )
                )
    ids = rng.sample(range(-50, 10**6), len(rows))
    return [
        {**row, "reading_id": reading_id}
        for row, reading_id in zip(rows, ids, strict=True)
        if rng.random() < 0.95
    ]


def _make_updates(rng: Random) -> list[dict]:
    series = [
        ("g", "gauge"),
        ("c", "counter"),
        ("c", "meter"),
        ("h.size", "histogram"),
        ("t", "timer"),
        ("t", "timer"),
    ]
    rows = []
    for prefix, num_updates in (
        ("a1.1.", 260),
        ("a1.driver.", 30),
        ("a2.1.", 40),
        ("a3.1.", 9),
        ("a4.1.", 9),
        ("none.1.", 20),
        ("", 9),
    ):
        offset_ms = -300_000
        for index in range(num_updates):
            offset_ms += rng.choice((0, 0, 1, 999, 4_000, 5_000, 10_000)) + {
                120: 400_000,
                200: 7_500_000,
            }.get(index, 0)
            metric, kind = rng.choice(series)
            amount = rng.choice(
                (
                    None,
                    -3 if kind != "meter" else 3,
                    0,
                    1,
                    7,
                    7,
                    300,
                    rng.randrange(10**9),
                )
            )
            rows.append(
                update(
                    0,
                    prefix + metric,
                    kind,
                    offset_ms,
                    amount,
                    value_json=rng.choice((None, "1", '"up"', "null")),
                )
            )
    ids = rng.sample(range(10**6), len(rows))
    return [
        {**row, "update_id": update_id}
        for row, update_id in zip(rows, ids, strict=True)
    ]


def _make_stored_documents(rng: Random) -> list[dict]:
    timestamps = (
        *(
            "2024",
            "2024-02",
            "2024-02-29",
            "2023-02-29",
            "0000-01-01",
            "2024-13-01",
            "2024-1-1",
            "2024-03-05Z",
            "",
        ),
        *(
            "2024-03-05T10",
            "2024-03-05T10-05",
            "2024-03-05T10:11Z",
            "2024-03-05T24:00",
            "2024-03-05T10:11:60",
        ),
        *(
            "2024-03-05T10:11:12.9+0530",
            "2024-03-05T10:11:12.123456789-05:30",
            "2024-03-05T10:11:12.1234567890",
        ),
        *(
            "2024-03-05T10+18:00",
            "2024-03-05T10+18:01",
            "2024-03-05T10+0560",
            "2024-03-05t10",
            "2024-03-05 10:11",
        ),
        *(
            "2024\n",
            " 2024",
            "T10:11:12",
            "2024-03-05T10:11.5",
            "1500-06-01T00:00:00.999-00",
            20240305,
            None,
            ["2024"],
        ),
        *(
            "2025-12-30T00:00:07.000+0000",
            "2025-12-25T00:00:07.000+0000",
            "2025-12-31T23:59:59.999-0500",
        ),
        *(
            "2024-01-02T00:00:07.000+0100",
            "2024-01-04T00:00:07.000+0100",
            "2024-12-30T00:00:07.000+0000",
        ),
        {"inner": "2025-12-30T00:00:07.000+0000"},
    )
    payloads = (
        *(
            1,
            2.0,
            1e-7,
            "2024-03-05",
            "",
            "Up ",
            True,
            None,
            [],
            {},
            [[1, "x"], {"deep": [{"timestamp": 5}]}, 2.5, "x"],
        ),
        {
            "count": 3,
            "min": 1e-6,
            "max": 2,
            "mean": "NaN",
            "median": 0.5,
            "999th percentile": -1.5,
            "extra": 4,
        },
        {"median": None, "count": "3"},
        {"count": 3, "mean rate": 1.5, "max": 0.25},
        {"count": 3, "mean rate": 1.5, "median": 0.25, "mean": 1},
    )
    texts = [
        None,
        None,
        "",
        "[1]",
        '{"timestamp":"2024"',
        '{"m":1} x',
        '{"m.deep":1,"no":"time"}',
    ]
    for timestamp in timestamps:
        for payload in rng.sample(payloads, 3):
            envelope = {
                "timestamp": timestamp,
                "applicationId": rng.choice(("a1", 5)),
                "executorId": f"e{rng.randrange(14)}",
            }
            texts.append(rng.choice((compact, json.dumps))({**envelope, "m": payload}))
    texts += [
        compact({"note": "stageComleted", "stageComleted": {"stageComleted": 1}}),
        *rng.choices(texts, k=20),
    ]
    year_start_ms = 1_735_689_600_000
    return [
        {
            "doc_id": doc_id,
            "index_name": rng.choice(("spark", "spark", "other")),
            "doc_type": rng.choice(("m", "m", "m", "spark_event", "absent")),
            "stored_ts": year_start_ms + rng.randrange(-2, 2) * 86_400_000,
            "doc_json": text,
        }
        for doc_id, text in zip(rng.sample(range(1000), len(texts)), texts, strict=True)
    ]


def _make_requests() -> list[dict]:
    bulk_item = '{"index":{}}\n{"applicationId":"a1"}\n'
    bodies = (
        "",
        "cut",
        '{"index":{}}\n',
        bulk_item * 3,
        bulk_item + '{"index":{"_type":"ä"}}\n{"applicationId":5}\n\n\n'
        '{"index":{"_type":3}}\n{"applicationId":"a\n{"index":{}}\n{"ap',
    )
    items = [
        {"index": {"status": status, "error": {"type": "made_up"}}}
        for status in (429, 201, 400, None, 503)
    ]
    responses = (
        (200, compact({"items": items})),
        (200, compact({"items": items[1:2]})),
        (200, compact({"items": [None, {}, *items[::-1]]})),
        (200, compact({"items": items})[:-1]),
        (200, None),
        (200, "<html>"),
        (None, compact({"items": items})),
        *((status, compact({"items": items})) for status in (201, 400, 429, 503)),
    )
    return [
        {
            "request_id": 100 * body_index + response_index,
            "sent_ts": START_MS - response_index % 2,
            "url": (
                "http://a:9200/spark/spark_event/_bulk",
                "http://b:9200/other//_bulk",
            )[response_index % 3 == 0],
            "request_body": body,
            "http_status": status,
            "response_json": response,
        }
        for body_index, body in enumerate(bodies)
        for response_index, (status, response) in enumerate(responses)
    ]
