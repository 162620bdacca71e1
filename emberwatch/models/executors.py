"""Executor anomaly detection from task events and heap metrics.

The baseline is the mean and covariance of the features, fitted in two passes. The second pass
excludes the outliers found by the first, so that faulty executors do not inflate the covariance.
An executor's anomaly score is its Mahalanobis distance from the baseline.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from emberwatch.monitoring.gauges import PROCESS_KEYS, extract_numeric_gauges
from emberwatch.monitoring.heap import HEAP_MAX, HEAP_USED
from emberwatch.operators.events import STAGE_ATTEMPT_KEY, SUCCEEDED, get_finished_tasks
from emberwatch.plans.grouping import aggregate
from emberwatch.plans.joins import lookup_join, merge_join
from emberwatch.plans.scans import with_row_number
from emberwatch.session import truncate_lineage
from emberwatch.sinks.tables import Table

FEATURES = (
    "failure_rate",
    "slowdown",
    "gc_share",
    "fetch_wait_share",
    "mean_heap_fill",
    "peak_heap_fill",
)

# Squared distances that 2.5 % and 0.1 % of normal executors exceed (chi-squared with six degrees of freedom).
_EXTREME_THRESHOLD = 14.45
_ANOMALY_THRESHOLD = 22.46

# Smoothing pseudo-count of normal tasks added to each executor, to limit the effect of a single bad task.
_PRIOR_TASKS = 5

# Fraction of each feature's overall variance added to the baseline, in case it is constant across inliers.
_VARIANCE_FLOOR = 0.2


@dataclass(frozen=True)
class ExecutorBaseline:
    """The mean vector and covariance matrix of ``FEATURES``."""

    mean: np.ndarray
    covariance: np.ndarray

    def offsets(self) -> list[str]:
        """Return SQL expressions for each feature's deviation from its mean, or 0 if the feature is null."""
        return [
            f"coalesce({name} - ({mean}D), 0)"
            for name, mean in zip(FEATURES, self.mean, strict=True)
        ]

    def squared_distance(self) -> str:
        """Return a SQL expression for the squared Mahalanobis distance."""
        eigenvalues, eigenvectors = np.linalg.eigh(self.covariance)
        terms = ["0D"]
        for variance, eigenvector in zip(eigenvalues, eigenvectors.T, strict=True):
            if variance > 1e-12:
                projection = " + ".join(
                    f"({weight}D) * {offset}"
                    for weight, offset in zip(eigenvector, self.offsets(), strict=True)
                )
                terms.append(f"pow({projection}, 2) / {variance}D")
        return " + ".join(terms)

    def save(self, spark: SparkSession, path: str) -> None:
        """Overwrite the table at ``path`` with one row per feature."""
        rows = ", ".join(
            f"('{name}', {mean}D, array({', '.join(f'{value}D' for value in row)}))"
            for name, mean, row in zip(
                FEATURES, self.mean, self.covariance, strict=True
            )
        )
        Table(spark, path).replace(
            spark.sql(f"VALUES {rows} AS t (feature, mean, covariances)").coalesce(1)
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ExecutorBaseline:
        """Load the baseline saved at ``path``."""
        rows = sorted(
            Table(spark, path).read().collect(),
            key=lambda row: FEATURES.index(row.feature),
        )
        return cls(
            np.array([row.mean for row in rows]),
            np.array([row.covariances for row in rows]),
        )


def executor_features(
    event_lines: DataFrame, configs: DataFrame, readings: DataFrame
) -> DataFrame:
    """Compute ``FEATURES`` for each executor with tasks or heap readings; features without data are null.

    ``slowdown`` is the smoothed mean log ratio of task duration to the stage attempt's typical duration.
    """
    fields = (
        *STAGE_ATTEMPT_KEY,
        "executor_id",
        "host_name",
        "failed",
        "gc_ms",
        "fetch_wait_ms",
    )
    tasks = get_finished_tasks(
        event_lines, *fields, where="executor_id IS NOT NULL"
    ).selectExpr("*", f"IF({SUCCEEDED}, ln(1 + duration_ms), NULL) AS log_ms")
    enriched = lookup_join(
        tasks,
        aggregate(tasks, STAGE_ATTEMPT_KEY, "avg(log_ms) AS typical"),
        STAGE_ATTEMPT_KEY,
    )
    task_features = aggregate(
        lookup_join(
            enriched, configs.selectExpr("log_id", "app_id"), ["log_id"], "left"
        ),
        ["coalesce(app_id, log_id) AS application_id", "executor_id"],
        "min(host_name) AS host_name",
        "count(*) AS tasks",
        f"count_if(failed) / (count(*) + {_PRIOR_TASKS}) AS failure_rate",
        f"sum(log_ms - typical) / (count(log_ms) + {_PRIOR_TASKS}) AS slowdown",
        "try_divide(sum(gc_ms), sum(duration_ms)) AS gc_share",
        "try_divide(sum(fetch_wait_ms), sum(duration_ms)) AS fetch_wait_share",
    )
    limit_expr = f"max(value) FILTER (WHERE metric = '{HEAP_MAX}' AND value > 0)"
    heap_features = aggregate(
        extract_numeric_gauges(readings, HEAP_USED, HEAP_MAX).filter(
            "executor_id != 'driver'"
        ),
        PROCESS_KEYS,
        f"avg(value) FILTER (WHERE metric = '{HEAP_USED}') / {limit_expr} AS mean_heap_fill",
        f"max(value) FILTER (WHERE metric = '{HEAP_USED}') / {limit_expr} AS peak_heap_fill",
    )
    return merge_join(task_features, heap_features, PROCESS_KEYS, "full").fillna(
        {"tasks": 0}
    )


def fit_baseline(features: DataFrame) -> ExecutorBaseline:
    """Fit an outlier-trimmed baseline to the output of ``executor_features``."""
    overall = _estimate_moments(features)
    trimmed = _estimate_moments(
        features.filter(f"{overall.squared_distance()} <= {_EXTREME_THRESHOLD}")
    )
    return ExecutorBaseline(
        trimmed.mean,
        trimmed.covariance + _VARIANCE_FLOOR * np.diag(np.diag(overall.covariance)),
    )


def rank_executors(features: DataFrame, baseline: ExecutorBaseline) -> DataFrame:
    """Add ``anomaly_score``, an anomaly flag, the most deviating feature and a 1-based ``anomaly_rank``."""
    z_scores = ", ".join(
        f"struct(try_divide(abs({offset}), {stddev}D) AS size, '{name}' AS feature)"
        for name, offset, stddev in zip(
            FEATURES,
            baseline.offsets(),
            np.sqrt(np.diag(baseline.covariance)),
            strict=True,
        )
    )
    scored = features.selectExpr(
        "*",
        f"round(sqrt({baseline.squared_distance()}), 6) AS anomaly_score",
        f"anomaly_score > sqrt({_ANOMALY_THRESHOLD}) AS anomalous",
        f"IF(anomaly_score > 0, array_max(array({z_scores})).feature, NULL) AS main_feature",
    )
    fleet = truncate_lineage(
        scored.selectExpr("*", "'all' AS fleet", "-anomaly_score AS calmness")
    )
    ranked = with_row_number(fleet, ["fleet"], ["calmness", *PROCESS_KEYS], "place")
    return ranked.selectExpr(*scored.columns, "place + 1 AS anomaly_rank")


def _estimate_moments(features: DataFrame) -> ExecutorBaseline:
    """Estimate means and variances from non-null values, and correlations using mean imputation."""
    stats = features.selectExpr(
        f"array({', '.join(f'coalesce(avg({name}), 0)' for name in FEATURES)}) AS means",
        f"array({', '.join(f'coalesce(stddev_pop({name}), 0)' for name in FEATURES)}) AS spreads",
    ).first()
    mean = np.array(stats.means)
    stddev = np.array(stats.spreads)
    offsets = ExecutorBaseline(mean, np.diag(stddev**2)).offsets()
    products = ", ".join(
        f"coalesce(avg({a} * {b}), 0)" for a in offsets for b in offsets
    )
    imputed_cov = np.reshape(
        features.selectExpr(f"array({products})").first()[0], (len(FEATURES), -1)
    )
    scale = np.divide(
        stddev,
        np.sqrt(np.diag(imputed_cov)),
        out=np.zeros_like(stddev),
        where=np.diag(imputed_cov) > 0,
    )
    return ExecutorBaseline(mean, imputed_cov * np.outer(scale, scale))
