"""Cross-document passage deduplication using MinHash LSH banding of paragraphs.

Paragraphs that collide in a band are verified by exact Jaccard similarity and clustered into connected
components. This misses passages pasted into the middle of a paragraph or across several, so texts are
also fingerprinted by *excerpts*: fixed-length word spans selected by winnowing, whose positions depend
only on the surrounding words. Identical excerpts also form a cluster.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberwatch.llm.frames import (
    deduplicate_by_doc_id,
    merge_spans,
    with_join_hint,
    stored,
)
from emberwatch.llm.limits import COUNTING_BYTES
from emberwatch.llm.minhash import (
    SKETCH_SCHEMA,
    SYMBOL_BYTES,
    ShingleSets,
    SimilarityConfig,
)
from emberwatch.llm.similarity import cluster_by_similarity
from emberwatch.llm.spans import replace_spans
from emberwatch.llm.words import (
    TokenizedTexts,
    hash_ngrams,
    splitmix64,
    run_bounds,
    slice_batches,
    split_words,
    winnow,
)
from emberwatch.plans.grouping import aggregate
from emberwatch.plans.joins import lookup_join

_SPAN_SCHEMA = "doc_id BIGINT, start INT, end INT"


@dataclass(frozen=True)
class LshBanding:
    """An LSH scheme of ``bands`` bands with ``rows`` symbols each. Signatures sharing a band are candidates."""

    bands: int
    rows: int

    @classmethod
    def tuned(
        cls, similarity: SimilarityConfig, recall: float = 0.999, max_symbols: int = 96
    ) -> LshBanding:
        """Return the banding with the fewest false positives that achieves ``recall``."""
        for rows in range(8, 0, -1):
            for bands in range(1, max_symbols // rows + 1):
                if (banding := cls(bands, rows)).recall(similarity) >= recall:
                    return banding
        raise ValueError(
            f"{max_symbols} symbols are too few for a similarity of {similarity.percent} %"
        )

    def recall(self, similarity: SimilarityConfig) -> float:
        """Return the probability that two paragraphs at the similarity threshold collide in at least one band."""
        return 1 - (1 - (similarity.percent / 100) ** self.rows) ** self.bands

    def keys(self) -> str:
        """Build SQL for one join key per band of ``signature``."""
        width = self.rows * SYMBOL_BYTES
        band = f"substring(signature, band * {width} + 1, {width})"
        return (
            f"transform(sequence(0, {self.bands - 1}), band -> xxhash64(band, {band}))"
        )


def remove_repeated_passages(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    min_words: int = 40,
    certain_words: int = 50,
    banding: LshBanding | None = None,
) -> DataFrame:
    """Deduplicate passages across documents (``doc_id``, ``text``).

    Returns one row per document: ``doc_id``, ``changed``, ``removed_chars``, ``spans`` and ``text``.
    ``spans`` holds the merged removed ranges as end-exclusive code point offsets into the original
    text, and ``text`` is what remains.

    Each cluster is kept in the document with the lowest id and removed from all others. A paragraph is
    a line of at least ``min_words`` words, and an excerpt has exactly that many; shorter duplicates are
    kept. A verbatim passage of ``certain_words`` words is detected at any position, and at most
    ``certain_words - min_words`` of its words remain at either end.

    Null and empty texts are returned unchanged, and long texts are not truncated. Duplicates within a
    single document are kept. Rows with a null ``doc_id`` are dropped, and duplicate ids keep the
    greatest text. Empty input returns no rows.
    """
    if not 2 <= min_words <= certain_words:
        raise ValueError("min_words must be at least 2 and at most certain_words")
    texts = deduplicate_by_doc_id(
        documents.selectExpr("bigint(doc_id) AS doc_id", "text")
    )
    paragraphs = _cluster_paragraphs(
        texts, similarity, min_words, banding or LshBanding.tuned(similarity)
    )
    duplicates = paragraphs.filter("doc_id != kept_in").select("doc_id", "start", "end")
    duplicates = duplicates.union(
        _find_repeated_excerpts(texts, min_words, certain_words)
    )
    grouped = aggregate(
        duplicates, ["doc_id"], "collect_list(struct(start, end)) AS cuts"
    )
    spans = stored(
        grouped.selectExpr("doc_id", f"{merge_spans('cuts')} AS spans"), "cuts"
    )
    annotated = texts.join(with_join_hint(spans), "doc_id", "left").withColumn(
        "spans", F.expr("coalesce(spans, array())")
    )
    return annotated.select(
        "doc_id",
        F.expr("size(spans) > 0 AS changed"),
        F.expr(
            "aggregate(spans, 0L, (total, span) -> total + span.end - span.start) AS removed_chars"
        ),
        "spans",
        replace_spans(F.col("text"), F.col("spans"), "").alias("text"),
    )


def _cluster_paragraphs(
    texts: DataFrame, similarity: SimilarityConfig, min_words: int, banding: LshBanding
) -> DataFrame:
    """Return the span of each paragraph in a multi-document cluster, with the cluster's lowest id as ``kept_in``."""

    def compute_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            words = split_words(batch["text"])
            newlines = np.flatnonzero(np.frombuffer(words.data, np.uint8) == ord("\n"))
            line_bounds = np.union1d(
                words.bounds, np.searchsorted(words.start, newlines)
            )
            is_paragraph = np.diff(line_bounds) >= min_words
            starts = line_bounds[:-1][is_paragraph]
            ends = line_bounds[1:][is_paragraph]
            sets = ShingleSets.of_stretches(
                words, starts, ends, similarity.shingle_words
            )
            yield pa.record_batch(
                _span_columns(batch, words, starts, ends)
                | sets.sketches(banding.bands * banding.rows)
            )

    def fetch_texts(candidates: DataFrame) -> DataFrame:
        candidate_spans = aggregate(
            candidates, ["doc_id"], "collect_list(struct(node, start, end)) AS places"
        )
        candidate_docs = texts.join(
            with_join_hint(stored(candidate_spans, "places")), "doc_id"
        )
        return candidate_docs.select("text", "places").mapInArrow(
            _extract_span_texts, "node BIGINT, text STRING"
        )

    sketches = texts.mapInArrow(compute_sketches, f"{_SPAN_SCHEMA}, {SKETCH_SCHEMA}")
    sketches = stored(
        sketches.withColumn("node", F.monotonically_increasing_id()), "paragraphs"
    )
    clusters = cluster_by_similarity(sketches, banding.keys(), fetch_texts, similarity)
    spans = stored(
        lookup_join(sketches, clusters, ["digest"]).select(
            "component", "doc_id", "start", "end"
        ),
        "clusters",
    )
    doc_id_ranges = aggregate(
        spans, ["component"], "min(doc_id) AS kept_in", "max(doc_id) AS last_in"
    )
    return lookup_join(spans, doc_id_ranges.filter("kept_in != last_in"), ["component"])


def _find_repeated_excerpts(
    texts: DataFrame, length: int, certain_words: int
) -> DataFrame:
    """Return the spans of excerpts that also occur in a document with a lower id."""
    schema = f"{_SPAN_SCHEMA}, head BIGINT, tail BIGINT, outranked BOOLEAN"
    excerpts = texts.mapInArrow(partial(_hash_excerpts, length, certain_words), schema)
    # Duplicates already flagged within their batch are salted by doc_id, so a common excerpt is not a hot key.
    min_doc_id = (
        "min(doc_id) OVER (PARTITION BY head, tail, IF(outranked, doc_id, NULL))"
    )
    flagged = excerpts.selectExpr(
        "doc_id", "start", "end", f"outranked OR doc_id > {min_doc_id} AS repeated"
    )
    return flagged.filter("repeated").drop("repeated")


def _hash_excerpts(
    length: int, certain_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each excerpt's span, the hashes of its two halves, and whether a lower id in its batch contains it."""
    tail_offset = length // 2
    for batch in slice_batches(batches, COUNTING_BYTES):
        excerpt_batches = []
        for sub_batch in slice_batches([batch]):
            words = split_words(sub_batch["text"])
            hashes = hash_ngrams(words.hashes, length - tail_offset)
            starts = winnow(
                words,
                splitmix64(hashes[:-tail_offset]) + hashes[tail_offset:],
                length,
                certain_words,
            )
            digests = {
                "head": hashes[starts].view(np.int64),
                "tail": hashes[starts + tail_offset].view(np.int64),
            }
            excerpt_batches.append(
                pa.record_batch(
                    _span_columns(sub_batch, words, starts, starts + length) | digests
                )
            )
        excerpts = pa.concat_batches(excerpt_batches)
        excerpts = excerpts.take(
            np.argsort(excerpts["head"].to_numpy() * 3 + excerpts["tail"].to_numpy())
        )
        bounds = run_bounds(excerpts["head"].to_numpy(), excerpts["tail"].to_numpy())
        doc_ids = excerpts["doc_id"].to_numpy()
        min_doc_ids = np.repeat(
            np.minimum.reduceat(doc_ids, bounds[:-1]), np.diff(bounds)
        )
        yield excerpts.append_column("outranked", pa.array(doc_ids > min_doc_ids))


def _span_columns(
    batch: pa.RecordBatch,
    words: TokenizedTexts,
    word_starts: np.ndarray,
    word_ends: np.ndarray,
) -> dict:
    start, end = words.spans(word_starts, word_ends)
    return {
        "doc_id": batch["doc_id"].take(words.text[word_starts]),
        "start": start,
        "end": end,
    }


def _extract_span_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        records = [
            {"node": span["node"], "text": row["text"][span["start"] : span["end"]]}
            for row in batch.to_pylist()
            for span in row["places"]
        ]
        yield pa.RecordBatch.from_pylist(records)
