"""Test the skew-handling utilities against brute-force implementations."""

import math
from collections import Counter
from random import Random

import pytest

from emberwatch.plans import scans, sizes
from emberwatch.plans.chunks import NO_CHUNKING, chunk_by, sample_chunks, chunk_by_hour
from emberwatch.plans.components import connected_components
from emberwatch.plans.grouping import aggregate, deduplicate_rows
from emberwatch.plans.intervals import (
    explode_intervals_to_cells,
    explode_points_to_cells,
)
from emberwatch.plans.joins import lookup_join
from tests.comparing import collect_sorted


def get_final_plan(df, capsys):
    df.collect()
    df.explain()
    return capsys.readouterr().out.split("== Initial Plan ==")[0]


def create_session(spark, settings):
    session = spark.newSession()
    for name, value in settings.items():
        session.conf.set(name, value)
    return session


@pytest.mark.parametrize(
    "chunks", [chunk_by("n div 7"), NO_CHUNKING], ids=["chunked", "whole"]
)
def test_running_aggregates_match_window_functions(spark, chunks):
    rng = Random(1)
    data = [
        (rng.choice("aab"), n, rng.choice((None, None, -2, 5, 9)))
        for n in rng.sample(range(-60, 300), 150)
    ]
    df = spark.createDataFrame(data, "k STRING, n BIGINT, v BIGINT")
    running_df = scans.with_running_aggregates(
        df,
        ["k"],
        chunks,
        ["n"],
        total=scans.running_sum("v"),
        top=scans.max_before("v"),
        previous=scans.last_non_null("v", before=True),
        whole=scans.sum_over_key("v"),
        lowest=scans.min_over_key("n"),
    )
    preceding_window = "OVER (PARTITION BY k ORDER BY n ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    assert collect_sorted(running_df) == collect_sorted(
        df,
        "*",
        "coalesce(sum(v) OVER (PARTITION BY k ORDER BY n), 0)",
        f"max(v) {preceding_window}",
        f"last(v, true) {preceding_window}",
        "sum(v) OVER (PARTITION BY k)",
        "min(n) OVER (PARTITION BY k)",
    )
    trailing_df = scans.with_trailing_aggregates(
        df, ["k"], chunks, ["n"], 5, earlier="collect_list(n)"
    )
    assert collect_sorted(trailing_df) == collect_sorted(
        df,
        "*",
        "collect_list(n) OVER (PARTITION BY k ORDER BY n ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)",
    )


def test_decayed_sum_stays_accurate_over_weeks(spark):
    times = sorted(
        {
            0,
            3_599_999,
            3_600_000,
            3_700_000,
            *Random(2).sample(range(20 * 86_400_000), 300),
        }
    )
    df = spark.createDataFrame([("k", ms) for ms in times], "k STRING, ms BIGINT")
    running_df = scans.with_running_aggregates(
        df,
        ["k"],
        chunk_by_hour("ms"),
        ["ms"],
        faded=scans.decayed_sum("1e15", "ms", 900_000),
    )
    for current_ms, decayed_sum in collect_sorted(running_df, "ms", "faded"):
        assert decayed_sum == pytest.approx(
            sum(
                1e15 * math.exp((ms - current_ms) / 900_000)
                for ms in times
                if ms <= current_ms
            ),
            rel=1e-12,
        )


@pytest.mark.parametrize(
    ("spread", "broadcast_borders"), [("id", 1000), ("id * id * id * 1000", 0)]
)
def test_sampled_chunks_have_bounded_count_and_size_despite_gaps(
    spark, monkeypatch, capsys, spread, broadcast_borders
):
    monkeypatch.setattr(sizes, "CHUNK_ROWS", 100)
    monkeypatch.setattr(sizes, "BROADCAST_ENTRIES", broadcast_borders)
    session = create_session(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"})
    df = session.range(10_000).selectExpr(
        "IF(id < 0, id, NULL) AS k", "0 AS ms", f"{spread} AS n"
    )
    chunked_df = sample_chunks(df.union(df), ["k"], ["ms", "n"])(df)
    chunk_ids = [chunk_id for _, chunk_id in collect_sorted(chunked_df, "n", "_chunk")]
    assert chunk_ids == sorted(chunk_ids)
    assert max(Counter(chunk_ids).values()) < 300 and len(set(chunk_ids)) < 150
    plan = get_final_plan(chunked_df, capsys)
    assert ("BroadcastHashJoin" in plan) == (broadcast_borders > 0)
    assert "- Project" not in plan, "the search left the generated code"


def test_keys_with_few_rows_are_not_chunked(spark):
    assert (
        sample_chunks(
            spark.range(100_000).selectExpr("id div 100 AS k", "id"), ["k"], ["id"]
        )
        is NO_CHUNKING
    )


def test_cell_join_matches_each_point_in_interval_exactly_once(spark):
    rng = Random(4)
    times = [
        rng.choice((1, -1)) * 4096 * 32 ** rng.randrange(5) * rng.randrange(40)
        + rng.randrange(-1, 2)
        for _ in range(300)
    ]
    intervals = [
        (interval_id, *sorted(rng.choices(times, k=2))) for interval_id in range(80)
    ]
    point_cells_df = explode_points_to_cells(
        spark.createDataFrame([(ms,) for ms in times], "ms BIGINT"), "ms"
    )
    interval_cells_df = explode_intervals_to_cells(
        spark.createDataFrame(
            [*intervals, (99, 5, 4)], "n INT, low BIGINT, high BIGINT"
        ),
        "low",
        "high",
    )
    matched_df = interval_cells_df.join(point_cells_df, ["level", "cell"]).filter(
        "coalesce(exact_ms BETWEEN low AND high, true)"
    )
    assert collect_sorted(matched_df.groupBy("n").count()) == [
        (n, sum(low <= ms <= high for ms in times)) for n, low, high in intervals
    ]


def test_connected_components_resolve_long_chains_across_batches(spark):
    session = create_session(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "16"}
    )
    edges = (
        [(f"chain{n}", f"chain{n + 1}") for n in range(200)]
        + [("star", f"star{n}") for n in range(50)]
        + [("lone", "lone")]
    )
    Random(5).shuffle(edges)
    labels = collect_sorted(
        connected_components(session.createDataFrame(edges, "a STRING, b STRING"))
    )
    assert sorted(Counter(component for _, component in labels).values()) == [
        1,
        51,
        201,
    ]
    assert all(node[:4] == component[:4] for node, component in labels)


def test_lookup_join_handles_skew_between_aggregations_on_join_key(spark, capsys):
    session = create_session(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        },
    )
    df = session.range(0, 50_000, 1, 8).selectExpr(
        "IF(id < 1000, id, 0) AS k", "xxhash64(id) AS v"
    )
    joined_df = lookup_join(df, aggregate(df, ["k"], "max(v) AS top"), ["k"])
    assert "skew=true" in get_final_plan(
        aggregate(joined_df, ["k"], "count_if(v < top) AS lower"), capsys
    )


def test_deduplication_is_computed_once_for_multiple_consumers(spark, capsys):
    df = deduplicate_rows(spark.range(1000).selectExpr("id div 2 AS n"))
    assert (
        get_final_plan(df.filter("n < 10").union(df.filter("n > 400")), capsys).count(
            "Range ("
        )
        == 1
    )
