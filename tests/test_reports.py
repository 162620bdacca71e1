"""Compare reports built from metric updates with known values and a simulated metrics registry."""

import math
import statistics
from datetime import UTC, datetime
from random import Random

import pytest

from emberwatch.operators.reports import (
    decayed_distributions,
    periodic_snapshots,
    snapshot_at,
)
from emberwatch.plans import sizes
from tests.builders import START_MS, ms_since_start, table, update
from tests.comparing import assert_same_rows, collect_sorted


def compute_expected_timer_report(updates, report_ms):
    """Compute a timer's count, statistics and rates at ``report_ms`` by simulating each tick."""
    prior_updates = [(ms, amount) for ms, amount in updates if ms < report_ms]
    first_ms = min(prior_updates)[0]
    recent = sorted(
        amount for ms, amount in prior_updates if ms >= report_ms - 300_000
    ) or [0]
    quantiles = [
        recent[len(recent) * permille // 1000]
        for permille in (500, 750, 950, 980, 990, 999)
    ]
    rates = []
    for window in (60, 300, 900):
        rate = 0
        for tick in range((report_ms - first_ms) // 5000):
            instant_rate = (
                sum((ms - first_ms) // 5000 == tick for ms, _ in prior_updates) / 5
            )
            rate = (
                rate + (1 - math.exp(-5 / window)) * (instant_rate - rate)
                if tick
                else instant_rate
            )
        rates.append(rate if rate >= 1e-9 else 0)
    summary_stats = (
        recent[0],
        recent[-1],
        statistics.mean(recent),
        statistics.pstdev(recent),
        *quantiles,
    )
    return (
        report_ms,
        len(prior_updates),
        *summary_stats,
        len(prior_updates) * 1000 / (report_ms - first_ms),
        *rates,
    )


def test_snapshot_matches_known_statistics_and_rates(spark):
    updates = [update(n, "a.1.h", "histogram", n, n) for n in (1, 2, 3, 4)]
    updates += [
        update(5, "a.1.m", "meter", 0, 10),
        update(6, "a.1.m", "meter", 10_000, 5),
        update(7, "a.1.m", "meter", 15_000, 9),
    ]
    histogram, meter = (
        snapshot_at(
            table(spark, "observations", updates * 2),
            datetime(2025, 3, 7, 0, 0, 15, tzinfo=UTC),
        )
        .sort("kind")
        .collect()
    )
    assert histogram[4:12] == pytest.approx((4, 1, 4, 2.5, 1.118034, 3, 4, 4))
    assert (meter.total, *meter[-4:]) == pytest.approx(
        (15, 1, 1.772919, 1.950961, 1.983441)
    )
    assert (histogram.m1_rate, meter.p50) == (None, None)


@pytest.mark.parametrize(
    ("period_ms", "array_values"), [(7_000, 10**6), (3_000, 15), (420_000, 15)]
)
def test_periodic_snapshots_match_simulated_registry(
    spark, monkeypatch, period_ms, array_values
):
    monkeypatch.setattr(sizes, "ARRAY_VALUES", array_values)
    rng = Random(period_ms)
    times = [
        rng.randrange(-200, 200) * 1000 + rng.choice((0, 137)) for _ in range(50)
    ] + [650_000]
    updates = [
        (ms, rng.choice((5, 10**9 + rng.randrange(50), rng.randrange(10**7))))
        for ms in times
    ]
    observations_df = table(
        spark,
        "observations",
        [update(n, "a.1.t", "timer", *pair) for n, pair in enumerate(updates)],
    )
    actual = collect_sorted(
        periodic_snapshots(observations_df, period_ms),
        ms_since_start("report_ts"),
        "* EXCEPT (metric_name, kind, report_ts, value_json)",
    )
    first_period, last_period = (
        (START_MS + ms) // period_ms + 1 for ms in (min(times), max(times))
    )
    assert actual == [
        pytest.approx(
            compute_expected_timer_report(updates, n * period_ms - START_MS), rel=1e-8
        )
        for n in range(first_period, last_period + 1)
    ]


def test_gauge_is_forward_filled_while_process_is_active_and_accepts_null(spark):
    updates = [
        update(1, "a.1.g", "gauge", 0, value_json="1"),
        update(2, "a.1.g", "gauge", 0, value_json="2"),
        update(3, "a.1.g", "gauge", 20_000),
        update(4, "a.1.c", "counter", 30_000, 1),
        update(5, "a.1.c", "counter", 90_000),
    ]
    reports_df = periodic_snapshots(
        table(spark, "observations", updates), series="kind = 'gauge'"
    )
    assert collect_sorted(reports_df, ms_since_start("report_ts"), "value_json") == [
        (10_000, "2"),
        (20_000, "2"),
        (30_000, None),
        (40_000, None),
    ]


def test_reports_latest_gauge_value_per_period_regardless_of_partitioning(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    # The last two updates share a period, but their ticks end in different periods.
    changes = list(enumerate((2_500, 16_900, 17_900)))
    updates = [
        update(3 * n + i, f"a.1.g{n}", "gauge", ms, value_json=str(i))
        for n in range(40)
        for i, ms in changes
    ]
    reports_df = periodic_snapshots(table(session, "observations", updates))
    assert set(
        collect_sorted(reports_df, ms_since_start("report_ts"), "value_json")
    ) == {(10_000, "0"), (20_000, "2")}


def test_array_and_binned_distributions_match_and_constant_series_has_zero_stddev(
    spark, monkeypatch
):
    rng = Random(1)
    updates = [
        update(
            n,
            "a.1.varied",
            "timer",
            rng.randrange(400_000),
            int(rng.lognormvariate(12, 2)),
        )
        for n in range(400)
    ]
    updates += [
        update(1000 + n, "a.1.equal", "histogram", 777 * n, 123_456_789)
        for n in range(40)
    ]
    observations_df = table(spark, "observations", updates)
    array_result_df = decayed_distributions(observations_df)
    monkeypatch.setattr(sizes, "ARRAY_VALUES", 0)
    binned_result_df = decayed_distributions(observations_df)
    assert_same_rows(binned_result_df, array_result_df)
    assert set(
        collect_sorted(
            array_result_df.filter("metric_name = 'a.1.equal'"),
            "mean_value",
            "stddev_value",
        )
    ) == {(123_456_789, 0)}
