"""Prefix filtering: lossless blocking of a large candidate group by each text's rarest shingles.

Under a global shingle ordering, two matching sets share a shingle in their prefixes. The position of the
first shared shingle also bounds their overlap, and hence the size of any set that either can match. See
Xiao, Wang, Lin and Yu, "Efficient similarity joins for near duplicate detection", WWW 2008.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from emberwatch.llm import limits
from emberwatch.llm.counting import (
    PARTIAL_COUNTS_SCHEMA,
    partition_counts,
    concat_totals,
    shard_bits,
    aggregate_counts,
)
from emberwatch.llm.frames import stored
from emberwatch.llm.minhash import ShingleSets, SimilarityConfig
from emberwatch.llm.words import slice_batches, spread
from emberwatch.plans.grouping import aggregate
from emberwatch.plans.joins import lookup_join

# `size` is the set's size. `reach` is the largest set size it can match if this is the first shared shingle.
_PREFIX_SCHEMA = (
    "node BIGINT, typical DOUBLE, shingle BIGINT, size BIGINT, reach BIGINT"
)


def select_rarest_shingles(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the blocking ``keys`` of each ``node`` and a score for how ``typical`` its ``text`` is of the group.

    Matching nodes always share a key. Shingles are ordered by exact document frequency, so a text with
    enough unique shingles has no keys and is omitted. The smaller of two matching sets is an *anchor* of
    their first shared shingle: from that position, it could still match a set of its own size. A shingle
    is a key only for sets within the size bounds of its anchors, which separates texts that fall just
    below the similarity threshold.
    """
    total_bytes = texts.selectExpr("sum(octet_length(text))").first()[0]
    num_blocks = max(
        total_bytes // limits.COUNTING_BYTES + 1,
        texts.sparkSession.sparkContext.defaultParallelism,
    )
    blocks = texts.selectExpr(
        "node", "text", f"pmod(xxhash64(node), {num_blocks}) AS block"
    ).groupBy("block")
    bits = shard_bits(num_blocks)

    def count_shingles(block: pa.Table) -> pa.Table:
        _, shingles, doc_freqs = _shingle_block(block, similarity)
        return partition_counts(
            block["block"][0].as_py(),
            similarity.shingle_words,
            shingles,
            doc_freqs[None],
            bits,
        )

    def select_prefixes(block: pa.Table, block_totals: pa.Table) -> pa.Table:
        (slices, shingles, _), (doc_freqs,) = _shingle_block(
            block, similarity
        ), concat_totals(block_totals)
        return pa.concat_tables(
            _shared_prefixes(
                nodes,
                sets,
                doc_freqs[np.searchsorted(shingles, sets.values)],
                similarity.percent,
            )
            for nodes, sets in slices
        )

    totals = stored(
        aggregate_counts(
            blocks.applyInArrow(count_shingles, PARTIAL_COUNTS_SCHEMA), num_blocks, bits
        ),
        "counts",
    )
    prefixes = stored(
        blocks.cogroup(totals.groupBy("owner")).applyInArrow(
            select_prefixes, _PREFIX_SCHEMA
        ),
        "prefixes",
    )
    anchors = aggregate(
        prefixes.filter("size <= reach"),
        ["shingle"],
        "min(size) AS least",
        "max(reach) AS most",
    )
    compatible = lookup_join(prefixes, anchors, ["shingle"]).filter(
        "least <= reach AND size <= most"
    )
    return aggregate(compatible, ["node", "typical"], "collect_list(shingle) AS keys")


def _shingle_block(
    block: pa.Table, similarity: SimilarityConfig
) -> tuple[list[tuple], np.ndarray, np.ndarray]:
    """Return each slice's nodes and shingle sets, and the block's distinct shingles and document frequencies."""
    width = similarity.shingle_words
    slices = [
        (batch["node"], ShingleSets.of_texts(batch["text"], width))
        for batch in slice_batches(block.to_batches())
    ]
    return slices, *np.unique(
        np.concatenate([sets.values for _, sets in slices]), return_counts=True
    )


def _shared_prefixes(
    nodes: pa.Array, sets: ShingleSets, doc_freqs: np.ndarray, percent: int
) -> pa.Table:
    """Return the shingles in each set's rarest-first prefix that also occur in another set.

    ``typical`` is proportional to the cosine similarity between the set and the group's document frequencies.
    """
    set_ids, positions = spread(sets.sizes)
    order = np.lexsort((doc_freqs, set_ids))
    typicality = np.bincount(set_ids, doc_freqs, len(nodes)) / np.sqrt(
        np.maximum(sets.sizes, 1)
    )
    is_shared_prefix = (positions <= (sets.sizes * (100 - percent) // 100)[set_ids]) & (
        doc_freqs[order] > 1
    )
    set_ids, sizes = set_ids[is_shared_prefix], sets.sizes[set_ids[is_shared_prefix]]
    return pa.table(
        {
            "node": nodes.take(set_ids),
            "typical": typicality[set_ids],
            "shingle": sets.values[order[is_shared_prefix]].view(np.int64),
            "size": sizes,
            "reach": (100 + percent) * (sizes - positions[is_shared_prefix]) // percent
            - sizes,
        }
    )
