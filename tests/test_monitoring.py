"""Compare approximate results with exact values, and verify what the monitoring jobs write."""

from bisect import bisect_left, bisect_right
from datetime import date
from random import Random

import pytest

from emberwatch.monitoring import sketches
from emberwatch.monitoring.gauges import write_gauge_rollups
from emberwatch.sinks.tables import Table
from emberwatch.sources.tables import QUANTILES
from tests.builders import START_MS, line, reading, table, task_event, update
from tests.comparing import collect_sorted

DAY_MS = 86_400_000


def assert_ranks_close(values, estimates, quantiles, relative_error):
    sorted_values = sorted(values)
    assert list(estimates) == sorted(estimates)
    for estimate, quantile in zip(estimates, quantiles, strict=True):
        min_rank = bisect_left(sorted_values, estimate) + 1
        max_rank = bisect_right(sorted_values, estimate)
        tolerance = relative_error * len(sorted_values) + 1
        assert min_rank <= max_rank
        assert (
            min_rank - tolerance
            <= quantile * len(sorted_values)
            <= max_rank + tolerance
        )


def test_fleet_quantiles_stay_within_rank_error(spark):
    rng = Random(1)
    groups = {
        "many": [int(rng.lognormvariate(15, 2)) for _ in range(150_000)],
        "huge": [2**62 + 1, 2**62 + 3],
        "one": [-4],
    }
    samples = [
        (metric, amount) for metric, amounts in groups.items() for amount in amounts
    ]
    updates = [
        update(n, f"a.{n % 9}.{metric}", "timer", n, amount)
        for n, (metric, amount) in enumerate(samples)
    ]
    ignored = [
        update(-1, "short", "timer", 0, 1),
        update(-2, "a.1.one", "timer", 0),
        update(-3, "a.1.one", "meter", 0, 1),
    ]
    actual = sketches.approx_fleet_quantiles(
        table(spark, "observations", updates + updates[-9:] + ignored)
    ).collect()
    assert {row.metric: row.samples for row in actual} == {
        metric: len(amounts) for metric, amounts in groups.items()
    }
    for row in actual:
        assert_ranks_close(groups[row.metric], row[4:], QUANTILES.values(), 0.001)


def test_weekly_task_quantiles_use_bounded_daily_sketches(spark, tmp_path):
    rng = Random(2)
    durations_by_day = {
        day: [rng.randrange(1000 * (day + 1)) for _ in range(size)]
        for day, size in ((0, 20_000), (3, 5), (6, 900), (7, 40))
    }
    for batch_days in ((0, 3), (3, 6, 7)):
        task_timings = [
            (START_MS + day * DAY_MS, ms)
            for day in batch_days
            for ms in durations_by_day[day]
        ]
        task_ends = [
            task_event(
                "TaskEnd",
                {
                    "Host": "h",
                    "Launch Time": finish_ms - duration_ms,
                    "Finish Time": finish_ms,
                },
            )
            for finish_ms, duration_ms in task_timings
        ]
        sketches.write_duration_summaries(
            table(
                spark,
                "event_lines",
                [line(*pair) for pair in enumerate([*task_ends, None])],
            ),
            tmp_path,
        )
    summaries_df = Table(spark, tmp_path).read()
    assert max(collect_sorted(summaries_df, "length(sketch)")) < (32_000,)
    actual = collect_sorted(sketches.trailing_duration_quantiles(summaries_df))
    for day, (_, _, task_count, *estimates) in zip(
        durations_by_day, actual, strict=True
    ):
        weekly_durations = [
            ms
            for d in durations_by_day
            if day - 6 <= d <= day
            for ms in durations_by_day[d]
        ]
        assert task_count == len(weekly_durations)
        assert_ranks_close(weekly_durations, estimates, (0.5, 0.75, 0.95), 0.02)


def test_cardinality_estimates_are_accurate_and_deduplicated_across_days(spark):
    first_day = [reading(n, f"a{n % 50}.{n % 1000}.m{n}") for n in range(30_000)]
    second_day = [
        reading(-n, f"a{n % 50}.{n % 1000}.m{n}", at=DAY_MS)
        for n in range(20_000, 40_000)
    ]
    actual = collect_sorted(
        sketches.approx_series_cardinality(
            table(
                spark,
                "snapshots",
                [*first_day, *second_day, reading(-1, "short", at=2 * DAY_MS)],
            )
        )
    )
    expected = [(30_000, 1000, 50, 30_000), (20_000, 1000, 50, 40_000)]
    assert [row[1:] for row in actual] == [
        pytest.approx(counts, rel=0.03) for counts in expected
    ]


def test_reservoir_sample_is_bounded_recent_and_order_independent(spark):
    updates = [
        update(n, "a.1.busy", "timer", 0 if n < 500 else 1_800_001, -n)
        for n in range(1600)
    ]
    updates += [
        update(2000 + n, "a.1.quiet", "histogram", n * DAY_MS, n or None)
        for n in range(4)
    ]
    sample = collect_sorted(
        sketches.decaying_reservoir_sample(table(spark, "observations", updates))
    )
    assert sample == collect_sorted(
        sketches.decaying_reservoir_sample(
            table(spark, "observations", updates[::-1] * 2)
        )
    )
    (*_, count, size, ids, amounts), quiet_row = sample
    assert (count, size, ids, amounts) == (
        1600,
        1028,
        sorted(set(ids)),
        [-n for n in ids],
    )
    assert min(ids) >= 500
    assert quiet_row[2:] == (3, 3, [2001, 2002, 2003], [1, 2, 3])


def test_reservoir_sampling_is_proportional_to_weights(spark):
    # An update that is 73.24 seconds newer has three times the sampling weight.
    updates = [
        update(2 * n + newer, f"a.1.s{n}", "timer", 73_240 * newer, newer)
        for n in range(4000)
        for newer in (0, 1)
    ]
    sample_df = sketches.decaying_reservoir_sample(
        table(spark, "observations", updates), size=1
    )
    assert collect_sorted(sample_df, "avg(amounts[0])") == [
        (pytest.approx(0.75, abs=0.025),)
    ]


def test_rollup_rerun_overwrites_only_requested_days(spark, tmp_path):
    def create_readings_df(value, days):
        return table(
            spark,
            "snapshots",
            [reading(day, "a.1.g", at=day * DAY_MS, value_json=value) for day in days],
        )

    write_gauge_rollups(create_readings_df("1", (0, 1, 2)), tmp_path)
    rollups_df = write_gauge_rollups(
        create_readings_df("2", (0, 1)), tmp_path, [date(2025, 3, 8), date(2025, 3, 9)]
    )
    assert collect_sorted(rollups_df, "grain", "latest_value") == [
        ("hour", 1),
        ("hour", 2),
        ("minute", 1),
        ("minute", 2),
    ]
