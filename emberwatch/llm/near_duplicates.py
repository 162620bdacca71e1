"""Near-duplicate document detection using a multi-index Hamming join on b-bit MinHash signatures.

See Norouzi, Punjani and Fleet, "Fast search in Hamming space with multi-index hashing", CVPR 2012.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations
from math import comb

import pyarrow as pa
from pyspark.sql import DataFrame

from emberwatch.llm.frames import deduplicate_by_doc_id, with_join_hint, stored
from emberwatch.llm.minhash import (
    SKETCH_SCHEMA,
    SYMBOL_BYTES,
    ShingleSets,
    SimilarityConfig,
)
from emberwatch.llm.similarity import cluster_by_similarity
from emberwatch.llm.words import slice_batches
from emberwatch.plans.joins import lookup_join


@dataclass(frozen=True)
class MultiIndex:
    """An index over ``chunks`` signature chunks of ``chunk_symbols`` symbols, allowing ``errors`` mismatches each.

    By the pigeonhole principle, two signatures within ``radius`` have a chunk with at most ``errors``
    mismatches. Every combination of mismatch positions gets a join key, so such signatures always share one.
    """

    chunks: int
    chunk_symbols: int
    errors: int = 1

    @classmethod
    def tuned(
        cls,
        similarity: SimilarityConfig,
        max_miss_rate: float = 1e-6,
        max_symbols: int = 256,
    ) -> MultiIndex:
        """Return the index with the most selective keys whose ``miss_chance`` is at most ``max_miss_rate``."""
        for chunk_symbols in range(12, 1, -1):
            for chunks in range(1, max_symbols // chunk_symbols + 1):
                if (index := cls(chunks, chunk_symbols)).miss_chance(
                    similarity
                ) <= max_miss_rate:
                    return index
        raise ValueError(
            f"{max_symbols} symbols are too few for a similarity of {similarity.percent} %"
        )

    @property
    def symbols(self) -> int:
        """The signature length in symbols."""
        return self.chunks * self.chunk_symbols

    @property
    def radius(self) -> int:
        """The maximum Hamming distance at which every pair is guaranteed to be found."""
        return self.chunks * (self.errors + 1) - 1

    def miss_chance(self, similarity: SimilarityConfig) -> float:
        """Return the probability that two texts at the similarity threshold have signatures beyond the radius."""
        p_match = similarity.percent / 100
        length = self.symbols
        missed_distances = range(self.radius + 1, length + 1)
        return sum(
            comb(length, k) * (1 - p_match) ** k * p_match ** (length - k)
            for k in missed_distances
        )

    def keys(self) -> str:
        """Build SQL for the join keys of ``signature``: one per chunk and combination of masked positions."""
        width = self.chunk_symbols * SYMBOL_BYTES
        variants = []
        for variant_id, positions in enumerate(
            combinations(range(self.chunk_symbols), self.errors)
        ):
            masked = f"substring(signature, chunk * {width} + 1, {width})"
            for position in positions:
                masked = f"overlay({masked}, X'{'00' * SYMBOL_BYTES}', {position * SYMBOL_BYTES + 1})"
            variants.append(f"xxhash64(chunk, {variant_id}, {masked})")
        return f"flatten(transform(sequence(0, {self.chunks - 1}), chunk -> array({', '.join(variants)})))"


def cluster_near_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    index: MultiIndex | None = None,
) -> DataFrame:
    """Cluster near-duplicate documents (``doc_id``, ``text``) into connected components.

    Returns one row per document: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``. All pairs
    within the radius of ``index`` are candidates, and each match is verified on the full shingle sets.
    ``component_id`` is the lowest id in the document's component, and only that document is marked
    ``kept``. The default index has a false negative rate of one in a million at the similarity
    threshold, and far lower above it.

    A null or blank text has no shingles and forms a singleton cluster. Long texts are not truncated.
    Rows with a null ``doc_id`` are dropped, and duplicate ids keep the greatest text. Empty input
    returns no rows.
    """
    index = index or MultiIndex.tuned(similarity)
    texts = deduplicate_by_doc_id(
        documents.selectExpr("bigint(doc_id) AS doc_id", "text")
    ).toDF("node", "text")

    def compute_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            sets = ShingleSets.of_texts(batch["text"], similarity.shingle_words)
            yield pa.record_batch(
                {"node": batch["node"], **sets.sketches(index.symbols)}
            )

    def fetch_texts(candidates: DataFrame) -> DataFrame:
        return texts.join(with_join_hint(candidates.select("node")), "node", "semi")

    sketches = stored(
        texts.mapInArrow(compute_sketches, f"node BIGINT, {SKETCH_SCHEMA}"), "sketches"
    )
    clusters = cluster_by_similarity(
        sketches, index.keys(), fetch_texts, similarity, index.radius
    )
    return lookup_join(sketches, clusters, ["digest"], "left").selectExpr(
        "node AS doc_id",
        "n_shingles",
        "coalesce(component, node) AS component_id",
        "doc_id = component_id AS kept",
    )
