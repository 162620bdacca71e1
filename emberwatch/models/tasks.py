"""Models that predict task failure probability and task duration.

Both are linear models over hashed features, so their size does not grow with the number of
hosts and applications, and null or unseen values do not contribute to a prediction.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame

from emberwatch.functions.times import DAY_MS
from emberwatch.operators.events import (
    NOT_RESUBMITTED,
    BYTES_READ_FIELDS,
    SUCCEEDED,
    TASK_BYTES,
    parse_distinct_events,
    get_finished_tasks,
)
from emberwatch.plans.grouping import aggregate
from emberwatch.plans.joins import lookup_join
from emberwatch.session import truncate_lineage

_NUM_FEATURES = 2**16
_MAX_ITERATIONS = 40

# Features available at task launch.
_LAUNCH_FEATURES = ["host_name", "locality", "attempt", "speculative", "app_name"]
_WORK_FEATURES = [
    "host_name",
    "locality",
    "task_type",
    "app_name",
    "size_class",
    "size",
]

# Task size is log2-scaled relative to 1 MiB and rounded to the nearest 0.25.
_REFERENCE_BYTES = 2**20
_MAX_TASK_DURATION_MS = 365 * DAY_MS


def build_failure_examples(event_lines: DataFrame, configs: DataFrame) -> DataFrame:
    """Return ended tasks with ``launch_ms``, launch-time features and the ``failed`` label."""
    fields = (
        "end_reason",
        "launch_ms",
        "failed",
        "host_name",
        "locality",
        "attempt_no",
        "speculative",
    )
    task_ends = parse_distinct_events(
        event_lines,
        ["TaskEnd"],
        *fields,
        where=f"{NOT_RESUBMITTED} AND launch_ms > 0 AND failed IS NOT NULL",
    )
    examples = _with_application_name(task_ends, configs).selectExpr(
        "*", "string(attempt_no) AS attempt"
    )
    return examples.selectExpr(
        "log_id", "seq", "launch_ms", "failed", *_LAUNCH_FEATURES
    )


def train_failure_model(examples: DataFrame, path: str) -> None:
    """Fit a logistic regression and save it to a new ``path``. It predicts a constant if either class is missing."""
    counts = truncate_lineage(
        aggregate(
            examples,
            [*_LAUNCH_FEATURES, "double(failed) AS label"],
            "count(*) AS weight",
        )
    )
    totals = counts.selectExpr(
        "coalesce(sum(weight), 0) AS tasks",
        "coalesce(sum(weight * label), 0) AS failures",
    ).first()
    if totals.failures in (0, totals.tasks):
        # Laplace smoothing: add one example of each class and fit only the intercept.
        smoothed = f"VALUES (1D, {totals.failures + 1}D), (0D, {totals.tasks - totals.failures + 1}D) AS t (label, weight)"
        counts = counts.filter("false").unionByName(
            examples.sparkSession.sql(smoothed), allowMissingColumns=True
        )
    regression = LogisticRegression(
        weightCol="weight",
        regParam=2 / (totals.tasks + 1),
        standardization=False,
        maxIter=_MAX_ITERATIONS,
        tol=1e-4,
    )
    Pipeline(stages=[_build_feature_hasher(_LAUNCH_FEATURES), regression]).fit(
        counts
    ).save(path)


def score_failures(examples: DataFrame, path: str) -> DataFrame:
    """Predict each task's ``failure_probability`` using the model saved at ``path``."""
    scored = PipelineModel.load(path).transform(examples)
    return scored.select(
        "log_id",
        "seq",
        "failed",
        vector_to_array("probability")[1].alias("failure_probability"),
    )


def build_duration_examples(event_lines: DataFrame, configs: DataFrame) -> DataFrame:
    """Return successful tasks with ``launch_ms``, size and placement features, and the ``duration_ms`` label."""
    fields = ("host_name", "locality", "task_type", *BYTES_READ_FIELDS)
    tasks = get_finished_tasks(
        event_lines, *fields, where=f"{SUCCEEDED} AND launch_ms < finish_ms"
    )
    examples = _with_application_name(tasks, configs).selectExpr(
        "*",
        f"{TASK_BYTES} AS task_bytes",
        f"round(4 * log2(1 + greatest(task_bytes, 0) / {_REFERENCE_BYTES})) / 4 AS size",
        "string(round(size)) AS size_class",
    )
    return examples.selectExpr(
        "log_id", "seq", "launch_ms", "task_bytes", "duration_ms", *_WORK_FEATURES
    )


def train_duration_model(examples: DataFrame, path: str) -> bool:
    """Fit a ridge regression on log duration and save it to a new ``path``. Return False if the input is empty.

    Tasks with identical features are pre-aggregated into weighted means, which preserves the least-squares fit.
    """
    means = truncate_lineage(
        aggregate(
            examples,
            _WORK_FEATURES,
            "avg(ln(duration_ms)) AS label",
            "count(*) AS weight",
        )
    )
    num_tasks = means.selectExpr("sum(weight)").first()[0]
    if not num_tasks:
        return False
    regression = LinearRegression(
        weightCol="weight",
        regParam=2 / num_tasks,
        standardization=False,
        solver="l-bfgs",
        maxIter=_MAX_ITERATIONS,
        tol=1e-4,
    )
    Pipeline(stages=[_build_feature_hasher(_WORK_FEATURES), regression]).fit(
        means
    ).save(path)
    return True


def score_durations(examples: DataFrame, path: str | None) -> DataFrame:
    """Predict each task's ``expected_ms`` using the model saved at ``path``, or null if ``path`` is None."""
    columns = ("log_id", "seq", "task_bytes", "duration_ms")
    if path is None:
        return examples.selectExpr(*columns, "double(NULL) AS expected_ms")
    expected_expr = (
        f"exp(greatest(0, least(prediction, {math.log(_MAX_TASK_DURATION_MS)}D)))"
    )
    return (
        PipelineModel.load(path)
        .transform(examples)
        .selectExpr(*columns, f"{expected_expr} AS expected_ms")
    )


def _build_feature_hasher(feature_cols: list[str]) -> FeatureHasher:
    return FeatureHasher(
        inputCols=feature_cols, outputCol="features", numFeatures=_NUM_FEATURES
    )


def _with_application_name(tasks: DataFrame, configs: DataFrame) -> DataFrame:
    return lookup_join(
        tasks, configs.selectExpr("log_id", "app_name"), ["log_id"], "left"
    )
