"""Connected components of graphs with integer node IDs.

A large graph is contracted iteratively until it fits in one task. Each iteration merges every node into
the reachable node with the lowest random rank, which shrinks even long chains by a constant fraction. See
Bögeholz, Brand and Todor, "In-database connected component analysis", ICDE 2020.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from emberwatch.llm import limits
from emberwatch.llm.frames import stored
from emberwatch.llm.words import splitmix64
from emberwatch.plans.grouping import aggregate
from emberwatch.plans.joins import lookup_join


def connected_components(edges: DataFrame) -> DataFrame:
    """Compute the connected components of the undirected edges ``(a, b)``.

    Returns a materialized table of each ``node`` and its ``component``, labelled by its minimum node ID.
    """
    leader_mappings = []
    edges = stored(edges.select("a", "b").hint("rebalance"), "edges")
    while edges.count() > limits.TASK_EDGES:
        candidates = edges.mapInArrow(
            partial(_propose_leaders, len(leader_mappings)),
            "node BIGINT, leader BIGINT, rank BIGINT",
        )
        leaders = stored(
            aggregate(candidates, ["node"], "min_by(leader, rank) AS component"),
            "leaders",
        )
        edges = stored(
            _replace_with_leaders(
                _replace_with_leaders(edges, "a", leaders), "b", leaders
            )
            .filter("a != b")
            .distinct(),
            "edges",
        )
        leader_mappings.append(leaders)
    labels = stored(
        edges.coalesce(1).mapInArrow(
            _label_components, "node BIGINT, component BIGINT"
        ),
        "components",
    )
    if not leader_mappings:
        return labels
    for leaders in reversed(leader_mappings):
        labels = stored(
            _replace_with_leaders(leaders, "component", labels), "components"
        )
    min_nodes = aggregate(labels, ["component"], "min(node) AS least").toDF(
        "node", "component"
    )
    return stored(_replace_with_leaders(labels, "component", min_nodes), "components")


def find_roots(num_nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the minimum node reachable over the edges ``(a, b)`` for each node in ``range(num_nodes)``."""
    roots = np.arange(num_nodes)
    while (unmerged := roots[a] != roots[b]).any():
        a, b = roots[a[unmerged]], roots[b[unmerged]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (roots != (grandparents := roots[roots])).any():
            roots = grandparents
    return roots


def _replace_with_leaders(
    df: DataFrame, node_col: str, leaders: DataFrame
) -> DataFrame:
    """Replace each node in ``node_col`` with its leader, if it has one."""
    joined = lookup_join(df, leaders.toDF(node_col, "_leader"), [node_col], "left")
    return joined.selectExpr(
        *(
            f"coalesce(_leader, {column}) AS {column}" if column == node_col else column
            for column in df.columns
        )
    )


def _edge_endpoints(edges: pa.RecordBatch | pa.Table) -> np.ndarray:
    return np.concatenate([edges["a"].to_numpy(), edges["b"].to_numpy()])


def _propose_leaders(
    seed: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each node's candidate leader: the lowest-ranked node reachable within a batch of edges."""
    for edges in batches:
        endpoints = _edge_endpoints(edges)
        ranks = splitmix64(splitmix64(endpoints.view(np.uint64)) + seed).view(np.int64)
        ranks, first_indices, inverse = np.unique(
            ranks, return_index=True, return_inverse=True
        )
        roots = find_roots(len(ranks), *inverse.reshape(2, -1))
        yield pa.record_batch(
            {
                "node": endpoints[first_indices],
                "leader": endpoints[first_indices[roots]],
                "rank": ranks[roots],
            }
        )


def _label_components(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if edge_batches := list(batches):
        nodes, inverse = np.unique(
            _edge_endpoints(pa.Table.from_batches(edge_batches)), return_inverse=True
        )
        yield pa.record_batch(
            {
                "node": nodes,
                "component": nodes[find_roots(len(nodes), *inverse.reshape(2, -1))],
            }
        )
