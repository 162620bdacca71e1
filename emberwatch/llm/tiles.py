"""Exact pairwise comparison of the texts in a *tile*: a bounded set of candidates processed by one task."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from emberwatch.llm.components import find_roots
from emberwatch.llm.minhash import ShingleSets, SimilarityConfig
from emberwatch.llm.words import slice_batches

TILE_KEYS = ("neighbourhood", "low_block", "high_block")

_MATRIX_CELLS = 4_000_000
_EDGES_PER_BATCH = 10_000


def link_tiles(
    members: DataFrame, similarity: SimilarityConfig, radius: int | None
) -> DataFrame:
    """Return edges ``(a, b)`` with the same connected components as each tile's similarity graph.

    ``members`` has the ``TILE_KEYS`` columns, ``node``, ``text`` and ``signature``. Pairs whose signatures
    differ in more than ``radius`` symbols are pruned. The rest are verified on their full shingle
    sets. Each tile emits a spanning forest, so there are fewer edges than members.
    """

    def iter_members(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for chunk in slice_batches(batches):
            shingle_sets = ShingleSets.of_texts(chunk["text"], similarity.shingle_words)
            tile_keys = zip(
                *(chunk[name].to_pylist() for name in TILE_KEYS), strict=True
            )
            shingles = np.split(shingle_sets.values, shingle_sets.bounds[1:-1])
            yield from zip(
                tile_keys,
                chunk["node"].to_pylist(),
                chunk["signature"].to_pylist(),
                shingles,
                strict=True,
            )

    def iter_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, int]]:
        for _, tile in groupby(iter_members(batches), itemgetter(0)):
            _, nodes, signatures, shingle_sets = zip(*tile, strict=True)
            within_radius = (
                np.ones((len(nodes),) * 2, bool)
                if radius is None
                else _hamming_distances(signatures) <= radius
            )
            candidates = np.flatnonzero(within_radius.sum(axis=0) > 1)
            if len(candidates):
                adjacency = within_radius[
                    np.ix_(candidates, candidates)
                ] & _similarity_mask(
                    [shingle_sets[i] for i in candidates], similarity.percent
                )
                roots = candidates[
                    find_roots(len(candidates), *np.nonzero(np.triu(adjacency, 1)))
                ]
                yield from (
                    (nodes[i], nodes[j])
                    for i, j in zip(candidates, roots, strict=True)
                    if i != j
                )

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for edges in batched(iter_edges(batches), _EDGES_PER_BATCH):
            yield pa.record_batch(list(np.array(edges, np.int64).T), names=["a", "b"])

    # Sort so that a retried task emits the same forest, since output from different attempts may be mixed.
    sorted_members = (
        members.select(*TILE_KEYS, "node", "signature", "text")
        .repartition(*TILE_KEYS)
        .sortWithinPartitions(*TILE_KEYS, "node")
    )
    return sorted_members.mapInArrow(verify_candidates, "a BIGINT, b BIGINT")


def _hamming_distances(signatures: tuple[bytes, ...]) -> np.ndarray:
    """Compute pairwise Hamming distances between signatures, in 16-bit symbols."""
    symbols = np.frombuffer(b"".join(signatures), np.uint16).reshape(
        len(signatures), -1
    )
    step = max(1, _MATRIX_CELLS // symbols.size)
    mismatch_chunks = (
        symbols[start : start + step, None] != symbols
        for start in range(0, len(symbols), step)
    )
    return np.concatenate(
        [chunk.sum(axis=2, dtype=np.uint16) for chunk in mismatch_chunks]
    )


def _similarity_mask(shingle_sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Return a mask of the pairs whose Jaccard similarity is at least ``percent``.

    Intersection sizes come from incidence matrix products. Only off-diagonal entries are meaningful.
    """
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    _, shingle_ids, shingle_counts = np.unique(
        np.concatenate(shingle_sets), return_inverse=True, return_counts=True
    )
    is_shared = shingle_counts > 1
    row = np.repeat(np.arange(len(shingle_sets)), sizes)[is_shared[shingle_ids]]
    column = (np.cumsum(is_shared) - 1)[shingle_ids[is_shared[shingle_ids]]]
    intersections = np.zeros((len(shingle_sets), len(shingle_sets)), np.int64)
    n_columns = is_shared.sum()
    step = max(1, _MATRIX_CELLS // len(shingle_sets))
    for start in range(0, n_columns, step):
        in_chunk = (column >= start) & (column < start + step)
        incidence = np.zeros(
            (len(shingle_sets), min(step, n_columns - start)), np.float32
        )
        incidence[row[in_chunk], column[in_chunk] - start] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    return 100 * intersections >= percent * (sizes[:, None] + sizes - intersections)
