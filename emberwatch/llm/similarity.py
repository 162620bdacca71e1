"""Clustering of similar texts by shared blocking keys, without materialising the pairs in a bucket.

Identical shingle sets are deduplicated into one node. Nodes that share a key, directly or transitively,
form a *neighbourhood*, and are only compared within it. Most neighbourhoods fit in one tile. Oversized
ones are processed in three steps, with no loss of recall:

1. Split the neighbourhood by each text's rarest shingles, separating texts that only share boilerplate.
2. Partition any that are still oversized into blocks, and compare each block with the next and with
   the most representative text. This connects a large group of near-duplicates in linear time.
3. Compare texts outside the largest cluster found so far with all others, one pair of blocks at a
   time. This is the only quadratic step, and it is distributed evenly across tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from emberwatch.llm import limits
from emberwatch.llm.components import connected_components
from emberwatch.llm.frames import with_join_hint, stored
from emberwatch.llm.minhash import SimilarityConfig
from emberwatch.llm.prefixes import select_rarest_shingles
from emberwatch.llm.tiles import link_tiles
from emberwatch.llm.words import splitmix64, run_bounds
from emberwatch.plans.grouping import aggregate
from emberwatch.plans.joins import lookup_join

_KEY_DEDUP_BATCH_SIZE = 2500


def cluster_by_similarity(
    sketches: DataFrame,
    keys: str,
    fetch_texts: Callable[[DataFrame], DataFrame],
    similarity: SimilarityConfig,
    radius: int | None = None,
) -> DataFrame:
    """Return the ``digest`` and ``component`` (smallest reachable node) of each distinct non-empty shingle set.

    ``sketches`` is a materialised table with a unique ``node`` and the sketch columns. ``keys`` is a SQL
    expression deriving an array of blocking keys from ``signature``. ``fetch_texts`` returns ``node`` and
    ``text`` for a subset of ``sketches`` and is only called on candidates. See ``link_tiles`` for ``radius``.
    """
    non_empty = sketches.filter("n_shingles > 0")
    distinct_sets = aggregate(
        non_empty, ["digest"], "min(node) AS node", "any_value(signature) AS signature"
    )
    node_keys = distinct_sets.sortWithinPartitions("digest").selectExpr(
        "node", f"{keys} AS keys"
    )
    candidates = sketches.join(with_join_hint(find_neighbourhoods(node_keys)), "node")
    assignments = candidates.select("node", "neighbourhood", "signature").hint(
        "shuffle_hash"
    )
    members = stored(fetch_texts(candidates).join(assignments, "node"), "candidates")
    components = connected_components(
        reduce(DataFrame.union, _generate_edges(members, similarity, radius))
    )
    return distinct_sets.join(components, "node", "left").selectExpr(
        "digest", "coalesce(component, node) AS component"
    )


def find_neighbourhoods(node_keys: DataFrame) -> DataFrame:
    """Return ``node`` and ``neighbourhood`` for every node that shares one of its ``keys`` with another node.

    Row order must be deterministic so that a retried task deduplicates the same groups of rows.
    """
    entries = node_keys.select("node", "keys").mapInArrow(
        _deduplicate_keys, "key BIGINT, node BIGINT"
    )
    star_edges = entries.selectExpr(
        "node AS a", "min(node) OVER (PARTITION BY key) AS b"
    ).filter("a != b")
    return connected_components(star_edges.distinct()).toDF("node", "neighbourhood")


def _deduplicate_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Emit each key once per chunk of a few thousand nodes, to avoid hot keys in the shuffle.

    Other nodes with the same key stay connected to the first through a synthetic key derived from its ID.
    """
    for chunk in (
        batch.slice(offset, _KEY_DEDUP_BATCH_SIZE)
        for batch in batches
        for offset in range(0, len(batch), _KEY_DEDUP_BATCH_SIZE)
    ):
        keys = chunk["keys"].flatten().to_numpy()
        rows = np.repeat(
            np.arange(len(chunk)), chunk["keys"].value_lengths().to_numpy()
        )
        order = np.argsort(keys)
        keys, rows = keys[order], rows[order]
        bounds = run_bounds(keys)
        first_rows = np.minimum.reduceat(rows, bounds[:-1])
        key_counts = np.diff(bounds)
        encoded_pairs = (np.repeat(first_rows, key_counts) * len(chunk) + rows)[
            np.repeat(key_counts > 1, key_counts)
        ]
        root_rows, member_rows = np.divmod(np.unique(encoded_pairs), len(chunk))
        nodes = chunk["node"].to_numpy()
        yield pa.record_batch({"key": keys[bounds[:-1]], "node": nodes[first_rows]})
        yield pa.record_batch(
            {
                "key": splitmix64(~nodes[root_rows].view(np.uint64)).view(np.int64),
                "node": nodes[member_rows],
            }
        )


def _generate_edges(
    members: DataFrame, similarity: SimilarityConfig, radius: int | None
) -> Iterator[DataFrame]:
    """Yield edge DataFrames whose union has the same connected components as the members' similarity graph."""
    find_edges = partial(link_tiles, similarity=similarity, radius=radius)
    single_block, oversized = _split_by_neighbourhood_size(members)
    yield find_edges(single_block)
    if oversized is None:
        return

    rarest_shingles = stored(select_rarest_shingles(oversized, similarity), "rarest")
    regrouped = members.drop("neighbourhood").join(
        with_join_hint(find_neighbourhoods(rarest_shingles)), "node"
    )
    scored = regrouped.join(with_join_hint(rarest_shingles.drop("keys")), "node")
    single_block, oversized = _split_by_neighbourhood_size(
        scored, "max_by(node, typical) AS hub"
    )
    yield find_edges(single_block)
    if oversized is None:
        return

    adjacent_blocks_sql = (
        "array(pmod(hash(node), blocks), pmod(hash(node) + 1L, blocks))"
    )
    low_block_sql = f"explode(IF(node = hub, sequence(0, blocks - 1), {adjacent_blocks_sql})) AS low_block"
    initial_components = connected_components(
        find_edges(oversized.selectExpr("*", low_block_sql, "0 AS high_block"))
    )
    yield initial_components.toDF("a", "b")
    yield find_edges(_remaining_tiles(oversized, initial_components))


def _block_count_sql(condition: str = "true") -> str:
    """Return SQL for the number of blocks needed to hold the rows matching ``condition``."""
    block_fraction = (
        f"greatest(octet_length(text) / {limits.BLOCK_BYTES}, 1 / {limits.BLOCK_TEXTS})"
    )
    return f"ceil(sum(IF({condition}, {block_fraction}, 0)))"


def _split_by_neighbourhood_size(
    members: DataFrame, *agg_exprs: str
) -> tuple[DataFrame, DataFrame | None]:
    """Return single-block neighbourhoods as tiles, and oversized ones (or None) with ``blocks`` and ``agg_exprs``."""
    oversized = aggregate(
        members, ["neighbourhood"], f"{_block_count_sql()} AS blocks", *agg_exprs
    ).filter("blocks > 1")
    oversized = stored(oversized, "crowds")
    tiles = members.selectExpr("*", "0 AS low_block", "0 AS high_block")
    if oversized.isEmpty():
        return tiles, None
    oversized = with_join_hint(oversized)
    return lookup_join(tiles, oversized, ["neighbourhood"], "anti"), lookup_join(
        members, oversized, ["neighbourhood"]
    )


def _remaining_tiles(members: DataFrame, classes: DataFrame) -> DataFrame:
    """Build tiles covering every pair in a neighbourhood, except pairs within its largest cluster."""
    key = ["neighbourhood"]
    labelled = members.join(with_join_hint(classes), "node", "left").selectExpr(
        "*", "coalesce(component, node) AS class"
    )
    cluster_sizes = aggregate(labelled, [*key, "class"], "count(*) AS members")
    largest_clusters = aggregate(
        cluster_sizes, key, "max(struct(members, class)).class AS core"
    )
    block_counts = aggregate(
        lookup_join(labelled, largest_clusters, key),
        [*key, "core"],
        f"{_block_count_sql('class != core')} AS outer_blocks",
        f"{_block_count_sql('class = core')} AS core_blocks",
    )
    block_counts = with_join_hint(
        stored(block_counts.filter("outer_blocks > 0"), "crowds")
    )
    block_pairs = lookup_join(labelled, block_counts, key).selectExpr(
        "*",
        "IF(class = core, outer_blocks + pmod(xxhash64(node), core_blocks), pmod(xxhash64(node), outer_blocks)) AS own",
        "explode(sequence(0, outer_blocks + IF(class = core, 0, core_blocks) - 1)) AS other",
    )
    return block_pairs.filter("own != other").selectExpr(
        "*", "least(own, other) AS low_block", "greatest(own, other) AS high_block"
    )
