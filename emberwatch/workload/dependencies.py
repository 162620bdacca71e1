"""Stage DAG analyses: critical paths and downstream impact of failures.

A parent always has a lower id than its child, so sorting a log's stages by id gives a topological order.
The ids are split into chunks, and each chunk is traversed once, in the *wave* (iteration) after the last
chunk it depends on. Cross-chunk data is staged in a table partitioned by the wave that consumes it. The
longest chain of dependent chunks determines the number of waves, and each wave reads only its own partition.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import groupby

from pyspark.sql import DataFrame

from emberwatch.operators.events import parse_distinct_events
from emberwatch.plans import sizes
from emberwatch.plans.chunks import NO_CHUNKING, sample_chunks
from emberwatch.plans.grouping import aggregate
from emberwatch.plans.joins import lookup_join, merge_join
from emberwatch.plans.walks import walk_groups
from emberwatch.session import truncate_lineage, new_scratch_path
from emberwatch.sinks.tables import Table

_STAGE_KEY = ("log_id", "stage_id")
_PARENT_KEY = ("log_id", "parent_id")
_CHUNK_KEY = ("log_id", "_chunk")


def stage_critical_paths(lines: DataFrame) -> DataFrame:
    """Return each stage's critical path duration, its parent on that path, and its depth in the DAG."""
    graph, num_waves = _with_waves(truncate_lineage(_build_stage_graph(lines)))
    edge_cols = (*_CHUNK_KEY, "stage_id", "stage_ms", "parent_id")
    intra_chunk_edges = graph.filter("parent_chunk = _chunk")
    input_table = _partition_by_wave(
        intra_chunk_edges.selectExpr(
            *edge_cols, "bigint(NULL) AS path_ms", "int(NULL) AS depth", "wave"
        )
    )
    cross_chunk_edges = _partition_by_wave(
        graph.filter("parent_chunk != _chunk").selectExpr(
            *edge_cols, "wave AS due", "parent_wave AS wave"
        )
    )
    paths_table = Table(
        lines.sparkSession, new_scratch_path(lines.sparkSession, "paths")
    )
    result_schema = "stage_id BIGINT, stage_ms BIGINT, path_ms BIGINT, critical_parent BIGINT, depth INT"
    for wave_partition in ([f"wave={wave}"] for wave in range(num_waves)):
        edges = input_table.read(wave_partition).drop("wave")
        wave_paths = paths_table.append(
            walk_groups(
                edges,
                _CHUNK_KEY,
                ["stage_id", "parent_id"],
                _compute_longest_paths,
                result_schema,
            )
        )
        if cross_chunk_edges.partitions().keys() & wave_partition:
            parent_paths = wave_paths.selectExpr(
                "log_id", "stage_id AS parent_id", "path_ms", "depth"
            )
            propagated_paths = lookup_join(
                cross_chunk_edges.read(wave_partition), parent_paths, _PARENT_KEY
            )
            input_table.append(
                propagated_paths.selectExpr(
                    *edge_cols, "path_ms", "depth", "due AS wave"
                )
            )
    return paths_table.read().drop("_chunk")


def stage_failure_reach(lines: DataFrame) -> DataFrame:
    """Return the stages reachable from each failed stage, with their minimum hop count and completion status."""
    graph, num_waves = _with_waves(truncate_lineage(_build_stage_graph(lines)))
    stages = truncate_lineage(
        graph.select(
            *_CHUNK_KEY, "stage_id", "wave", "has_failed", "completed"
        ).distinct()
    )
    # Each edge is traversed in its parent's chunk.
    child_edges = graph.filter("parent_id IS NOT NULL").selectExpr(
        "log_id",
        "parent_chunk AS _chunk",
        "parent_id AS stage_id",
        "stage_id AS child_id",
        "parent_chunk != _chunk AS leaves",
        "parent_wave AS wave",
    )
    edges_table = _partition_by_wave(child_edges)
    frontier_cols = (*_CHUNK_KEY, "stage_id", "failed_stage_id", "hops", "wave")
    failures = stages.filter("has_failed").selectExpr(
        "*", "stage_id AS failed_stage_id", "0 AS hops"
    )
    frontier_table = _partition_by_wave(failures.select(*frontier_cols))
    reachable_table = Table(
        lines.sparkSession, new_scratch_path(lines.sparkSession, "reach")
    )
    # Split the failed stages that reach a chunk into batches (``lane``) to limit how many each task tracks.
    batch_expr = f"dense_rank() OVER (PARTITION BY log_id, _chunk ORDER BY failed_stage_id) div {sizes.SEARCH_SOURCES}"
    group_key = [*_CHUNK_KEY, "lane"]
    result_schema = "failed_stage_id BIGINT, stage_id BIGINT, hops INT, leaves BOOLEAN"
    for wave_partition in ([f"wave={wave}"] for wave in range(num_waves)):
        frontier = frontier_table.read(wave_partition).selectExpr(
            *_CHUNK_KEY, f"{batch_expr} AS lane", "stage_id", "failed_stage_id", "hops"
        )
        active_edges = lookup_join(
            edges_table.read(wave_partition).drop("wave"),
            frontier.select(*group_key).distinct(),
            _CHUNK_KEY,
        )
        wave_input = frontier.unionByName(active_edges, allowMissingColumns=True)
        wave_results = reachable_table.append(
            walk_groups(
                wave_input,
                group_key,
                ["stage_id", "child_id"],
                _propagate_failures,
                result_schema,
            )
        )
        if reachable_table.version() < num_waves:
            outgoing = aggregate(
                wave_results.filter("leaves"),
                [*_STAGE_KEY, "failed_stage_id"],
                "min(hops) AS hops",
            )
            frontier_table.append(
                lookup_join(outgoing, stages, _STAGE_KEY).select(*frontier_cols)
            )
    reachable = (
        reachable_table.read()
        .filter("NOT leaves")
        .select("log_id", "failed_stage_id", "stage_id", "hops")
    )
    return lookup_join(reachable, stages.select(*_STAGE_KEY, "completed"), _STAGE_KEY)


def _with_waves(graph: DataFrame) -> tuple[DataFrame, int]:
    """Add ``_chunk``, ``wave``, ``parent_chunk`` and ``parent_wave``, and return the graph and the wave count."""
    assign_chunks = sample_chunks(graph, ["log_id"], ["stage_id"])
    if assign_chunks is NO_CHUNKING:
        return (
            graph.selectExpr(
                "*",
                "0L AS _chunk",
                "0L AS parent_chunk",
                "0 AS wave",
                "0 AS parent_wave",
            ),
            1,
        )
    keyed_by_parent = graph.selectExpr(
        "* EXCEPT (stage_id)",
        "stage_id AS child_id",
        "nvl(parent_id, stage_id) AS stage_id",
    )
    column_renames = {"child_id": "stage_id", "_chunk": "parent_chunk"}
    chunked_graph = assign_chunks(
        assign_chunks(keyed_by_parent)
        .drop("stage_id")
        .withColumnsRenamed(column_renames)
    )
    chunk_edges = chunked_graph.select(*_CHUNK_KEY, "parent_chunk").distinct()
    waves = truncate_lineage(
        walk_groups(
            chunk_edges,
            ["log_id"],
            ["_chunk"],
            _assign_waves,
            "_chunk BIGINT, wave INT",
        )
    )
    parent_waves = waves.toDF("log_id", "parent_chunk", "parent_wave")
    graph_with_waves = lookup_join(
        lookup_join(chunked_graph, waves, _CHUNK_KEY),
        parent_waves,
        ["log_id", "parent_chunk"],
    )
    return (
        truncate_lineage(graph_with_waves),
        waves.selectExpr("max(wave) + 1").first()[0],
    )


def _partition_by_wave(rows: DataFrame) -> Table:
    table = Table(
        rows.sparkSession, new_scratch_path(rows.sparkSession, "waves"), ["wave"]
    )
    table.append(rows)
    return table


def _assign_waves(borders: Iterator[tuple]) -> Iterator[tuple]:
    """Yield the wave of each chunk in a log, given its ``(chunk, parent_chunk)`` pairs sorted by chunk."""
    waves: dict[int, int] = {}
    for chunk, edges in groupby(borders, lambda edge: edge[0]):
        waves[chunk] = max(
            (
                waves[parent_chunk] + 1
                for _, parent_chunk in edges
                if parent_chunk != chunk
            ),
            default=0,
        )
        yield chunk, waves[chunk]


def _build_stage_graph(lines: DataFrame) -> DataFrame:
    """Return one row per (stage, parent) edge among the stages that jobs list, with the stage's attempt outcomes.

    A stage without parents has one row with a null ``parent_id``.
    """
    fields = (
        "stage_infos",
        "stage_id",
        "submitted_ms",
        "completed_ms",
        "failure_reason",
    )
    events = parse_distinct_events(lines, ("JobStart", "StageCompleted"), *fields)
    stage_infos = events.selectExpr(
        "log_id", "inline(stage_infos) AS (stage_id, parent_ids)"
    ).filter("stage_id IS NOT NULL")
    stages = stage_infos.selectExpr(*_STAGE_KEY).distinct()
    candidate_edges = (
        stage_infos.selectExpr(*_STAGE_KEY, "explode(parent_ids) AS parent_id")
        .filter("parent_id < stage_id")
        .distinct()
    )
    edges = lookup_join(
        candidate_edges,
        stages.selectExpr("log_id", "stage_id AS parent_id"),
        _PARENT_KEY,
        "left_semi",
    )
    outcomes = aggregate(
        events.filter("stage_id IS NOT NULL"),
        _STAGE_KEY,
        "sum(greatest(completed_ms - submitted_ms, 0)) AS ran_ms",
        "bool_or(failure_reason IS NOT NULL) AS failed",
        "bool_or(failure_reason IS NULL) AS succeeded",
    )
    return merge_join(
        merge_join(stages, outcomes, _STAGE_KEY, "left"), edges, _STAGE_KEY, "left"
    ).selectExpr(
        *_STAGE_KEY,
        "parent_id",
        "coalesce(ran_ms, 0) AS stage_ms",
        "failed IS TRUE AS has_failed",
        "succeeded IS TRUE AS completed",
    )


def _compute_longest_paths(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Yield the longest path to each stage in a chunk. Cross-chunk edges supply the parent's path duration and depth."""
    paths_by_stage: dict[int | None, tuple[int, int]] = {None: (0, -1)}
    for (stage, stage_ms), edges in groupby(rows, lambda row: row[:2]):
        parents = [
            (parent, *paths_by_stage.get(parent, (path_ms, depth)))
            for _, _, parent, path_ms, depth in edges
        ]
        critical_parent, longest_ms, _ = max(parents, key=lambda parent: parent[1])
        paths_by_stage[stage] = path_ms, depth = stage_ms + longest_ms, 1 + max(
            depth for _, _, depth in parents
        )
        yield stage, stage_ms, path_ms, critical_parent, depth


def _propagate_failures(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Propagate incoming failures along a chunk's edges, flagging those that cross into another chunk."""
    hops_by_stage: dict[int, dict[int, int]] = defaultdict(dict)
    for stage, stage_rows in groupby(rows, lambda row: row[0]):
        min_hops = hops_by_stage.pop(stage, {})
        for _, incoming_id, incoming_hops, child, is_cross_chunk in stage_rows:
            if child is None:
                min_hops[incoming_id] = min(
                    incoming_hops, min_hops.get(incoming_id, incoming_hops)
                )
            elif is_cross_chunk:
                yield from (
                    (failed_id, child, hops + 1, True)
                    for failed_id, hops in min_hops.items()
                )
            else:
                for failed_id, hops in min_hops.items():
                    hops_by_stage[child][failed_id] = min(
                        hops + 1, hops_by_stage[child].get(failed_id, hops + 1)
                    )
        yield from (
            (failed_id, stage, hops, False) for failed_id, hops in min_hops.items()
        )
    for stage, min_hops in hops_by_stage.items():
        yield from (
            (failed_id, stage, hops, False) for failed_id, hops in min_hops.items()
        )
