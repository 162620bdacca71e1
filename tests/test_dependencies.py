"""Compare stage DAG queries with a single-pass Python reference on a deep chain with skip edges and sparse IDs."""

from random import Random
from unittest.mock import Mock

import pytest

from emberwatch.plans import sizes
from emberwatch.workload import dependencies
from emberwatch.workload.dependencies import stage_critical_paths, stage_failure_reach
from tests.builders import event, line, table
from tests.comparing import collect_sorted

STAGES = [i * 10**9 for i in range(1500)]


@pytest.mark.parametrize("chunk_rows", [2_500, sizes.CHUNK_ROWS])
def test_critical_paths_and_failure_reach_handle_long_dependency_chains(
    spark, monkeypatch, chunk_rows
):
    monkeypatch.setattr(sizes, "CHUNK_ROWS", chunk_rows)
    rng, failed_ids = Random(1), set(STAGES[::400])
    texts, paths, hops, edge_count = [], {}, {}, 0
    for depth, stage in enumerate(STAGES):
        parents = (
            sorted({STAGES[depth - 1], STAGES[max(0, depth - rng.randrange(1, 9))]})
            if depth
            else []
        )
        edge_count += len(parents)
        duration = rng.choice((0, 0, 5))
        info = {
            "Stage ID": stage,
            "Parent IDs": [*parents, stage, -1],
            "Submission Time": 0,
            "Completion Time": duration,
        }
        texts.append(event("JobStart", {"Stage Infos": [info]}))
        texts.append(
            event(
                "StageCompleted",
                {
                    "Stage Info": {
                        **info,
                        "Failure Reason": "lost" if stage in failed_ids else None,
                    }
                },
            )
        )

        critical_parent = max(
            parents, key=lambda parent: paths[parent][0], default=None
        )
        paths[stage] = (
            duration + (paths[critical_parent][0] if parents else 0),
            critical_parent,
            depth,
        )
        for failed_id in failed_ids:
            if failed_id <= stage:
                hops[failed_id, stage] = min(
                    (
                        hops[failed_id, parent] + 1
                        for parent in parents
                        if parent >= failed_id
                    ),
                    default=0,
                )

    lines_df = table(
        spark, "event_lines", [line(seq, text) for seq, text in enumerate(texts)]
    )
    walk_groups_spy = Mock(wraps=dependencies.walk_groups)
    monkeypatch.setattr(dependencies, "walk_groups", walk_groups_spy)
    actual = collect_sorted(
        stage_critical_paths(lines_df),
        "stage_id",
        "path_ms",
        "critical_parent",
        "depth",
    )
    assert actual == [(stage, *path) for stage, path in paths.items()]
    actual = collect_sorted(
        stage_failure_reach(lines_df), "failed_stage_id", "stage_id", "hops"
    )
    assert actual == sorted((*pair, hop_count) for pair, hop_count in hops.items())

    # Each query traverses every edge once, regardless of how many chunks the chain spans.
    for endpoint_col in ("parent_id", "child_id"):
        traversed_dfs = [
            call.args[0]
            for call in walk_groups_spy.call_args_list
            if endpoint_col in call.args[0].columns
        ]
        assert (
            sum(
                df.filter(f"{endpoint_col} IS NOT NULL").count() for df in traversed_dfs
            )
            == edge_count
        )
