"""Connected components by randomised contraction.

See Bögeholz, Brand and Todor, "In-database connected component analysis", ICDE 2020. Each iteration
merges every node into a representative and shrinks the graph by a constant factor in expectation, so the
number of iterations is logarithmic even for long chains.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from emberwatch.plans.grouping import aggregate
from emberwatch.plans.joins import lookup_join
from emberwatch.session import truncate_lineage


def connected_components(edges: DataFrame) -> DataFrame:
    """Return one ``(node, component)`` row per node, given undirected edges ``(a, b)`` with string node ids.

    Each component is identified by one of its nodes.
    """
    contractions = []
    for seed in count():
        ranked = edges.selectExpr(
            "a", "b", f"xxhash64({seed}, a) AS a_rank", f"xxhash64({seed}, b) AS b_rank"
        )
        candidates = ranked.mapInPandas(
            _propose_representatives, "node STRING, leader STRING, rank BIGINT"
        )
        representatives = truncate_lineage(
            aggregate(candidates, ["node"], "min_by(leader, rank) AS component")
        )
        contractions.append(representatives)
        edges = truncate_lineage(
            _replace_with_representative(
                _replace_with_representative(edges, "a", representatives),
                "b",
                representatives,
            )
            .where("a != b")
            .distinct()
        )
        if edges.isEmpty():
            break
    labels = contractions.pop()
    while contractions:
        labels = _replace_with_representative(contractions.pop(), "component", labels)
    return labels


def _replace_with_representative(
    df: DataFrame, column: str, representatives: DataFrame
) -> DataFrame:
    """Replace each node in ``column`` with its representative, if it has one."""
    joined = lookup_join(
        df,
        representatives.selectExpr(f"node AS {column}", "component AS _leader"),
        [column],
        "left",
    )
    return joined.selectExpr(
        *(
            f"coalesce(_leader, {name}) AS {name}" if name == column else name
            for name in df.columns
        )
    )


def _propose_representatives(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Yield each node's candidate representative: the lowest-ranked node reachable within a batch of edges."""
    for edges in batches:
        endpoints = pd.DataFrame(
            {"node": [*edges.a, *edges.b], "rank": [*edges.a_rank, *edges.b_rank]}
        )
        nodes = endpoints.drop_duplicates("node").sort_values("rank", ignore_index=True)
        a, b = pd.Index(nodes.node).get_indexer(endpoints.node).reshape(2, -1)
        root = np.arange(len(nodes))
        while (root[a] != root[b]).any():
            np.minimum.at(
                root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
            )
            while (root != root[root]).any():
                root = root[root]
        yield nodes.assign(
            leader=nodes.node.to_numpy()[root], rank=nodes["rank"].to_numpy()[root]
        )
