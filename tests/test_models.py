"""Test the models on held-out data and injected faults. All messages and stack traces are synthetic."""

import math
from random import Random

import numpy as np
import pytest

from emberwatch.models import executors, queries, tasks
from emberwatch.models.messages import failure_message_templates
from emberwatch.models.stages import stage_workload_clusters
from emberwatch.sinks.tables import Table
from tests.builders import START_MS, line, reading, table, task_event
from tests.comparing import collect_sorted


def create_event_lines_df(spark, texts):
    rows = [line(seq, text) for seq, text in enumerate([*texts, None, "{"])]
    return table(spark, "event_lines", rows + rows[:5])


def ended(duration=100, reason=None, stage=0, metrics=None, **task_info):
    return task_event(
        "TaskEnd",
        {"Launch Time": START_MS, "Finish Time": START_MS + duration, **task_info},
        reason,
        stage,
        metrics,
    )


def test_failure_model_predicts_held_out_failures(spark, tmp_path):
    rng = Random(1)
    model_path = str(tmp_path / "model")
    hosts = [f"h{rng.randrange(10)}" for _ in range(2000)] + ["unseen", None]
    task_ends = [
        ended(Host=host, Failed=rng.random() < (0.6 if host in ("h0", "h1") else 0.03))
        for host in hosts
    ]
    examples_df = tasks.build_failure_examples(
        create_event_lines_df(spark, task_ends), table(spark, "app_configs")
    )
    tasks.train_failure_model(examples_df.where("seq < 1200"), model_path)
    scored = tasks.score_failures(
        examples_df.where("seq >= 1200"), model_path
    ).toPandas()
    positive_scores, negative_scores = (
        scored.failure_probability[scored.failed == label].to_numpy()
        for label in (True, False)
    )
    assert len(scored) == 802 and scored.failure_probability.between(0, 1).all()
    assert (1 + np.sign(positive_scores[:, None] - negative_scores).mean()) / 2 > 0.8


@pytest.mark.parametrize("training", ["seq < 0", "seq < 3"])
def test_failure_model_is_constant_without_both_classes(spark, tmp_path, training):
    task_ends = [ended(Host=f"h{n}", Failed=n > 3) for n in range(6)]
    examples_df = tasks.build_failure_examples(
        create_event_lines_df(spark, task_ends), table(spark, "app_configs")
    )
    tasks.train_failure_model(examples_df.where(training), str(tmp_path / "model"))
    ((probability,),) = set(
        collect_sorted(
            tasks.score_failures(examples_df, str(tmp_path / "model")),
            "failure_probability",
        )
    )
    assert 0 < probability <= 0.5


def test_duration_model_outperforms_median_baseline(spark, tmp_path):
    rng = Random(2)
    model_path = str(tmp_path / "model")
    task_ends = []
    for _ in range(1500):
        bytes_read = int(2 ** rng.uniform(18, 31))
        host = rng.choice(("fast", "slow"))
        duration = (
            (50 + bytes_read / 1e5)
            * (3 if host == "slow" else 1)
            * rng.lognormvariate(0, 0.1)
        )
        task_ends.append(
            ended(
                int(duration),
                metrics={"Input Metrics": {"Bytes Read": bytes_read}},
                Host=host,
            )
        )
    task_ends += [
        ended(),
        ended(metrics={"Input Metrics": {"Bytes Read": -5}}),
        ended(metrics={"Input Metrics": {"Bytes Read": 2**62}}),
    ]
    examples_df = tasks.build_duration_examples(
        create_event_lines_df(spark, task_ends), table(spark, "app_configs")
    )
    assert tasks.train_duration_model(examples_df.where("seq < 1000"), model_path)
    scored = tasks.score_durations(
        examples_df.where("seq >= 1000"), model_path
    ).toPandas()
    assert len(scored) == 503 and scored.expected_ms.between(1, 1e11).all()
    model_error, baseline_error = (
        np.abs(np.log(pred / scored.duration_ms)).mean()
        for pred in (scored.expected_ms, scored.duration_ms.median())
    )
    assert model_error < 0.2 * baseline_error

    assert not tasks.train_duration_model(examples_df.limit(0), str(tmp_path / "none"))
    assert set(
        collect_sorted(tasks.score_durations(examples_df, None), "expected_ms")
    ) == {(None,)}


def test_clustering_recovers_synthetic_workload_types(spark, tmp_path):
    rng = Random(3)
    workload_types = [(10, 0), (10, 10**9), (10**5, 10**4)]
    stage_metrics = [
        {
            "Executor Run Time": int(run_time_ms * rng.uniform(1, 1.3)),
            "Input Metrics": {"Bytes Read": bytes_read},
        }
        for run_time_ms, bytes_read in workload_types * 30
    ]
    lines_df = create_event_lines_df(
        spark,
        [
            ended(stage=stage, metrics=metrics)
            for stage, metrics in enumerate(stage_metrics)
        ],
    )
    assert (
        len(
            set(
                collect_sorted(
                    stage_workload_clusters(lines_df, tmp_path, clusters=3),
                    "cluster_no",
                    "input_feature",
                )
            )
        )
        == 3
    )
    centroids = collect_sorted(
        Table(spark, tmp_path).read(), "input_feature", "stage_attempts"
    )
    assert centroids == [
        (pytest.approx(math.log1p(bytes_read)), 30) for bytes_read in (0, 10**4, 10**9)
    ]


@pytest.mark.parametrize(
    ("run_times", "clusters"), [((), 0), ((5, 5), 1), ((-5, 9), 2)]
)
def test_cluster_count_is_reduced_with_too_few_stages(
    spark, tmp_path, run_times, clusters
):
    lines_df = create_event_lines_df(
        spark,
        [
            ended(stage=stage, metrics={"Executor Run Time": ms})
            for stage, ms in enumerate(run_times)
        ],
    )
    assert (
        len(
            set(
                collect_sorted(
                    stage_workload_clusters(lines_df, tmp_path), "cluster_no"
                )
            )
        )
        == clusters
    )


def test_failure_messages_differing_only_in_values_share_template(spark):
    def build_failure_event(description, trace=None):
        reason = {
            "Reason": "ExceptionFailure",
            "Class Name": "x.Fault",
            "Description": description,
            "Full Stack Trace": trace,
        }
        return ended(reason=reason, Failed=True)

    task_ends = [
        ended(),
        ended(reason={}, Failed=True),
        build_failure_event("Disk is full"),
        build_failure_event("Disk is gone"),
    ]
    for number, word in enumerate(("ferry", "kiln", "loom")):
        task_ends.append(
            build_failure_event(
                f"No answer from {word}-{number}.grid.example:80{number} for /data/{word}/part-{number}"
            )
        )
        task_ends.append(
            build_failure_event(
                f'Lease 0x{number}f of {word} ran out\n\tafter {number}.5 s in "{word} {number}"'
            )
        )
        trace = f"x.Fault: row {number}\n\tat a.Top.run(T.scala:1)\n"
        trace += f"Caused by: y.Root: z\n\tat {word}.Deep.read(D.scala:{number})"
        task_ends.append(build_failure_event(None, trace))
    templates_df = failure_message_templates(create_event_lines_df(spark, task_ends))
    assert collect_sorted(
        templates_df, "template", "root_class", "origin", "failures"
    ) == [
        ("", "", "", 1),
        ("Disk is full", "x.Fault", "", 1),
        ("Disk is gone", "x.Fault", "", 1),
        ("Lease <id> of <*> ran out after <n> s in <text>", "x.Fault", "", 3),
        ("No answer from <host> for <path>", "x.Fault", "", 3),
        ("row <n>", "y.Root", "Deep.read", 3),
    ]


def test_executors_with_injected_faults_rank_most_anomalous(
    spark, tmp_path, tiny_chunks
):
    rng, task_ends, readings = Random(4), [], []
    for executor in ["slow", "failing", "bloated", "silent", *map(str, range(80))]:
        for task_index in range(12):
            duration = int(
                rng.lognormvariate(7, 0.2) * (4 if executor == "slow" else 1)
            )
            task_ends.append(
                ended(
                    duration,
                    Failed=executor == "failing" and task_index < 6,
                    **{"Executor ID": executor},
                )
            )
        heap_used = 990 if executor == "bloated" else rng.randrange(300, 500)
        if executor != "silent":
            for metric, value in (("used", heap_used), ("max", 1000)):
                readings.append(
                    reading(
                        len(readings),
                        f"log.{executor}.jvm.heap.{metric}",
                        value_json=str(value),
                    )
                )
    features_df = executors.executor_features(
        create_event_lines_df(spark, task_ends),
        table(spark, "app_configs"),
        table(spark, "snapshots", readings),
    )
    features_df = Table(spark, tmp_path / "features").replace(features_df)
    executors.fit_baseline(features_df).save(spark, tmp_path / "model")
    ranked = (
        executors.rank_executors(
            features_df, executors.ExecutorBaseline.load(spark, tmp_path / "model")
        )
        .sort("anomaly_rank")
        .collect()
    )
    assert [row.anomaly_rank for row in ranked] == list(range(1, 85))
    assert [row.anomalous for row in ranked] == [True] * 3 + [False] * 81
    causes = {row.executor_id: row.main_feature for row in ranked[:3]}
    assert (causes["slow"], causes["failing"], causes["bloated"][-9:]) == (
        "slowdown",
        "failure_rate",
        "heap_fill",
    )
