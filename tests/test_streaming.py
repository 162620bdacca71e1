"""Test each streaming query over several micro-batches, restarting it between batches."""

import json
from random import Random

import pytest
from pyspark.errors import StreamingQueryException
from emberwatch.operators.event_documents import event_documents
from emberwatch.operators.reports import periodic_snapshots
from emberwatch.sinks.tables import UpsertTable, Table
from emberwatch.sources.tables import stream_table
from emberwatch.streaming import events
from tests.builders import (
    event,
    line,
    ms_since_start,
    table,
    task_event,
    update,
    write_table,
)
from tests.comparing import collect_sorted

HOUR_MS = 3_600_000

pytestmark = pytest.mark.usefixtures("two_partitions")


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def feed(spark, tmp_path, output):
    """Return a helper that appends one input batch and runs the job until all available data is processed."""

    def run(job, table_name, rows):
        input_dir = tmp_path / "inbox"
        if rows is not None:
            write_table(
                input_dir / f"{len(list(input_dir.glob('*')))}.parquet",
                table_name,
                rows,
            )
        job(
            stream_table(spark, str(input_dir), table_name), output=output
        ).awaitTermination()

    return run


@pytest.fixture
def feed_with_crash(feed, monkeypatch):
    """Like ``feed``, but crash the job just before it upserts into ``failing_table``, then restart it."""

    def run(job, table_name, rows, failing_table):
        original_upsert = UpsertTable.upsert

        def failing_upsert(self, *args):
            assert not self.path.endswith(failing_table), "crash"
            return original_upsert(self, *args)

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="crash"
        ):
            patch.setattr(UpsertTable, "upsert", failing_upsert)
            feed(job, table_name, rows)
        feed(job, table_name, None)

    return run


def test_application_status_handles_out_of_order_events(
    spark, feed, feed_with_crash, output
):
    texts = [
        event("ApplicationStart", {"App Name": "old"}),
        *(event("JobStart", {"Job ID": job_id}) for job_id in (1, 2, 2, None)),
        event("ExecutorRemoved", {"Executor ID": "1"}),
        task_event("TaskEnd", {}),
        event("JobEnd", {"Job ID": 1}),
        *(event("ExecutorAdded", {"Executor ID": executor}) for executor in "12"),
        event("ApplicationStart", {"App Name": "new"}),
        event("ApplicationEnd"),
    ]
    lines = [line(seq, text, seq) for seq, text in enumerate(texts)]
    feed(events.application_status_stream, "event_lines", lines[6:])
    feed_with_crash(
        events.application_status_stream, "event_lines", lines[:7], "members"
    )
    status_df = events.application_status(spark, output)
    assert collect_sorted(
        status_df, "* EXCEPT (last_seen_ts)", ms_since_start("last_seen_ts")
    ) == [("log", "finished", "new", 1, 1, 1, 0, 11)]


def test_late_event_merges_two_sessions(spark, feed, output):
    def collect_sessions():
        return collect_sorted(
            events.activity_sessions(spark, output),
            ms_since_start("start_ts"),
            ms_since_start("end_ts"),
            "task_starts",
        )

    task_starts = [
        line(seq, task_event("TaskStart", {}), ms)
        for seq, ms in enumerate((0, 120_000, 180_001, 60_000))
    ]
    feed(events.activity_sessions_stream, "event_lines", task_starts[:3])
    assert len(collect_sessions()) == 3
    feed(events.activity_sessions_stream, "event_lines", task_starts)
    assert collect_sessions() == [(0, 120_000, 3), (180_001, 180_001, 1)]
