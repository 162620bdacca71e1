"""Workload clustering of stages by run time, GC time, input bytes and shuffle write bytes."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame

from emberwatch.operators.events import (
    HAS_STAGE_ATTEMPT,
    STAGE_ATTEMPT_KEY,
    SUCCEEDED,
    parse_distinct_events,
)
from emberwatch.plans.grouping import aggregate
from emberwatch.session import truncate_lineage
from emberwatch.sinks.tables import Table

_FEATURES = {
    "run_feature": "run_ms",
    "gc_feature": "gc_ms",
    "input_feature": "input_bytes",
    "shuffle_feature": "shuffle_write_bytes",
}


def stage_features(event_lines: DataFrame) -> DataFrame:
    """Compute ``ln(1 + mean)`` of four task metrics over each stage attempt's successful tasks."""
    fields = (*STAGE_ATTEMPT_KEY, "end_reason", *_FEATURES.values())
    return aggregate(
        parse_distinct_events(
            event_lines,
            ["TaskEnd"],
            *fields,
            where=f"{SUCCEEDED} AND {HAS_STAGE_ATTEMPT}",
        ),
        STAGE_ATTEMPT_KEY,
        *(
            f"ln(1 + greatest(avg(coalesce({field}, 0)), 0)) AS {name}"
            for name, field in _FEATURES.items()
        ),
    )


def stage_workload_clusters(
    event_lines: DataFrame, centroids_path: str, clusters: int = 6, seed: int = 0
) -> DataFrame:
    """Cluster stage attempts with k-means on standardised features, adding ``cluster_no``.

    Overwrites the table at ``centroids_path`` with each cluster's centroid and size.
    """
    stages = truncate_lineage(stage_features(event_lines))
    stddevs = stages.selectExpr(
        *(
            f"IF(min({name}) < max({name}), stddev_pop({name}), NULL) AS {name}"
            for name in _FEATURES
        )
    )
    scaled_exprs = [
        f"coalesce({name} / {stddev}D, 0)"
        for name, stddev in stddevs.first().asDict().items()
        if stddev
    ]
    if scaled_exprs:
        points = stages.selectExpr("*", f"array({', '.join(scaled_exprs)}) AS features")
        # The block solver fails when there are fewer distinct points than clusters.
        kmeans = KMeans(
            k=clusters,
            seed=seed,
            maxIter=50,
            tol=5e-3,
            solver="row",
            predictionCol="cluster_no",
        )
        clustered = kmeans.fit(points).transform(points).drop("features")
    else:
        clustered = stages.selectExpr("*", "0 AS cluster_no")
    centroids = aggregate(
        clustered,
        ["cluster_no"],
        "count(*) AS stage_attempts",
        *(f"avg({name}) AS {name}" for name in _FEATURES),
    )
    Table(event_lines.sparkSession, centroids_path).replace(centroids)
    return clustered
