"""Detect benchmark passages in training documents using winnowing.

Both datasets are fingerprinted with the minimum k-gram hash of each sliding window. Texts that share a
full window also share a fingerprint, so joining on fingerprints finds every shared span. Each match is
then expanded to its surrounding windows, which are compared by exact text to rule out hash collisions.
Each side is expanded independently, so common phrases never cause a many-to-many join of documents and items.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from emberwatch.llm.frames import (
    deduplicate_by_doc_id,
    merge_spans,
    with_join_hint,
    stored,
)
from emberwatch.llm.words import (
    ALPHANUMERIC,
    TokenizedTexts,
    hash_ngrams,
    to_list_array,
    splitmix64,
    slice_batches,
    split_words,
    spread,
    winnow,
)
from emberwatch.plans.grouping import aggregate
from emberwatch.plans.joins import lookup_join

# The fingerprint hash, its window length, the surrounding words that those windows can cover,
# and the offset of the first context word in the text.
_FINGERPRINT_SCHEMA = (
    "fingerprint BIGINT, window_words INT, context ARRAY<BINARY>, place INT"
)

# The bitmap filter allocates four 64-bit cells per benchmark fingerprint, clamped to these bounds.
_MIN_CELLS, _MAX_CELLS = 1 << 16, 1 << 22


def find_benchmark_overlaps(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    gram_words: int = 6,
) -> DataFrame:
    """Return one row per document (``doc_id``, ``text``) with its overlap with ``benchmark`` (``item_id``, ``text``).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. A window is
    ``window_words`` consecutive words of an item; a shorter item is a single window. A document word
    is a *hit* if it falls within a matching window. The output columns are ``doc_id``, ``n_words``, ``n_hit``,
    the sorted ``item_ids`` with a matching window, the merged ``spans`` of hit words (zero-based and
    end-exclusive), and ``contaminated``. ``gram_words`` affects performance but not the result.

    On both sides, null or empty text has no words, and text is never truncated. Items with a null ID
    are dropped, and items with the same ID count as one. Rows with a null ``doc_id`` are dropped, and
    duplicate IDs resolve to the maximum text. An empty benchmark produces no hits, and empty
    ``documents`` returns no rows.
    """
    if window_words < 1 or gram_words < 1:
        raise ValueError("windows and grams need a word or more")
    benchmark_fingerprints = stored(
        _benchmark_fingerprints(benchmark, window_words, gram_words), "benchmark"
    )
    texts = deduplicate_by_doc_id(
        documents.selectExpr("bigint(doc_id) AS doc_id", "text")
    )
    doc_fingerprints = stored(
        _document_fingerprints(texts, benchmark_fingerprints, gram_words),
        "fingerprints",
    )

    benchmark_keys = with_join_hint(
        stored(benchmark_fingerprints.select("fingerprint").distinct(), "benchmark")
    )
    candidates = lookup_join(
        doc_fingerprints.selectExpr("doc_id", "inline(fingerprints)"),
        benchmark_keys,
        ["fingerprint"],
        "semi",
    )
    return doc_fingerprints.join(
        _find_shared_windows(candidates, benchmark_fingerprints), "doc_id", "left"
    ).selectExpr(
        "doc_id",
        "n_words",
        "coalesce(aggregate(spans, 0L, (total, span) -> total + span.end - span.start), 0) AS n_hit",
        "coalesce(item_ids, array()) AS item_ids",
        "coalesce(spans, array()) AS spans",
        "n_hit > 0 AS contaminated",
    )


def _find_shared_windows(
    candidates: DataFrame, benchmark_fingerprints: DataFrame
) -> DataFrame:
    """Return the matching ``item_ids`` and merged ``spans`` for each document containing a benchmark window.

    Each window references its item set by a digest, ``holders``, so a long item list is joined once per
    document instead of once per window.
    """
    windows = aggregate(
        _expand_to_windows(benchmark_fingerprints),
        ["fingerprint", "passage"],
        "sort_array(collect_set(item_id)) AS item_ids",
    )
    windows = stored(
        windows.selectExpr("*", "unhex(sha2(to_json(item_ids), 224)) AS holders"),
        "windows",
    )
    item_lists = stored(windows.select("holders", "item_ids").distinct(), "items")
    matched = lookup_join(
        _expand_to_windows(candidates),
        with_join_hint(windows.drop("item_ids")),
        ["fingerprint", "passage"],
    )
    span_expr = "struct(start, start + window_words AS end)"
    matched_spans = aggregate(
        matched, ["doc_id", "holders"], f"collect_set({span_expr}) AS places"
    )
    return aggregate(
        lookup_join(matched_spans, with_join_hint(item_lists), ["holders"]),
        ["doc_id"],
        "sort_array(array_distinct(flatten(collect_list(item_ids)))) AS item_ids",
        "flatten(collect_list(places)) AS places",
    ).selectExpr("doc_id", "item_ids", f"{merge_spans('places')} AS spans")


def _expand_to_windows(fingerprints: DataFrame) -> DataFrame:
    """Explode each fingerprint into one row per surrounding window, with its ``start`` offset and ``passage`` text."""
    passage_expr = "concat_ws(' ', CAST(slice(context, start - place + 1, window_words) AS ARRAY<STRING>))"
    start_expr = (
        "explode(sequence(place, place + size(context) - window_words)) AS start"
    )
    return fingerprints.selectExpr("*", start_expr).selectExpr(
        "*", f"{passage_expr} AS passage"
    )


def _benchmark_fingerprints(
    benchmark: DataFrame, window_words: int, gram_words: int
) -> DataFrame:
    items = benchmark.select("item_id", "text").filter("item_id IS NOT NULL")

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            words = split_words(batch["text"], ALPHANUMERIC)
            window_sizes = np.minimum(np.diff(words.bounds), window_words)
            for window_size in np.unique(window_sizes[window_sizes > 0]).tolist():
                positions, hashes = _select_fingerprints(words, window_size, gram_words)
                matches_size = window_sizes[words.text[positions]] == window_size
                fingerprints = _build_fingerprint_batch(
                    words,
                    positions[matches_size],
                    hashes[matches_size],
                    window_size,
                    gram_words,
                )
                yield fingerprints.append_column(
                    "item_id",
                    batch["item_id"].take(words.text[positions[matches_size]]),
                )

    return items.mapInArrow(
        fingerprint_batches,
        f"{_FINGERPRINT_SCHEMA}, item_id {items.schema['item_id'].dataType.simpleString()}",
    )


def _document_fingerprints(
    texts: DataFrame, benchmark_fingerprints: DataFrame, gram_words: int
) -> DataFrame:
    """Return each document's ``n_words`` and the ``fingerprints`` that pass the benchmark bitmap filter."""
    num_fingerprints, window_sizes = benchmark_fingerprints.selectExpr(
        "count(*)", "collect_set(window_words)"
    ).first()
    num_cells = min(max(4 * num_fingerprints, _MIN_CELLS), _MAX_CELLS)
    cell_masks = aggregate(
        benchmark_fingerprints,
        [f"shiftrightunsigned(fingerprint, 6) % {num_cells} AS cell"],
        "bit_or(shiftleft(1L, int(fingerprint & 63))) AS bits",
    ).toArrow()
    bitmap = np.zeros(num_cells, np.int64)
    bitmap[cell_masks["cell"].to_numpy()] = cell_masks["bits"].to_numpy()
    broadcast_bitmap = texts.sparkSession.sparkContext.broadcast(bitmap.view(np.uint64))

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            words = split_words(batch["text"], ALPHANUMERIC)
            doc_index_chunks, candidate_batches = [], []
            for window_size in sorted(window_sizes) or [gram_words]:
                positions, hashes = _select_fingerprints(words, window_size, gram_words)
                in_bitmap = (
                    broadcast_bitmap.value[(hashes >> 6) % num_cells] >> (hashes & 63)
                    & 1
                    == 1
                )
                doc_index_chunks.append(words.text[positions[in_bitmap]])
                candidate_batches.append(
                    _build_fingerprint_batch(
                        words,
                        positions[in_bitmap],
                        hashes[in_bitmap],
                        window_size,
                        gram_words,
                    )
                )
            doc_indices = np.concatenate(doc_index_chunks)
            sorted_candidates = (
                pa.concat_batches(candidate_batches)
                .take(np.argsort(doc_indices, kind="stable"))
                .to_struct_array()
            )
            candidates_by_doc = to_list_array(
                sorted_candidates, np.bincount(doc_indices, minlength=len(batch))
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_words": np.diff(words.bounds),
                    "fingerprints": candidates_by_doc,
                }
            )

    return texts.mapInArrow(
        fingerprint_batches,
        f"doc_id BIGINT, n_words BIGINT, fingerprints ARRAY<STRUCT<{_FINGERPRINT_SCHEMA}>>",
    )


def _select_fingerprints(
    words: TokenizedTexts, window_size: int, gram_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start position and hash of each fingerprint for windows of ``window_size`` words."""
    ngram_length = min(gram_words, window_size)
    ngrams = hash_ngrams(words.hashes, ngram_length)
    positions = winnow(words, ngrams, ngram_length, window_size)
    return positions, splitmix64(ngrams[positions] + window_size)


def _build_fingerprint_batch(
    words: TokenizedTexts,
    positions: np.ndarray,
    hashes: np.ndarray,
    window_size: int,
    gram_words: int,
) -> pa.RecordBatch:
    text_indices = words.text[positions]
    context_starts = np.maximum(
        positions - max(window_size - gram_words, 0), words.bounds[text_indices]
    )
    context_lengths = (
        np.minimum(positions + window_size, words.bounds[text_indices + 1])
        - context_starts
    )
    context_indices, offsets = spread(context_lengths)
    return pa.record_batch(
        {
            "fingerprint": hashes.view(np.int64),
            "window_words": np.full(len(positions), window_size, np.int32),
            "context": to_list_array(
                words.spelled(context_starts[context_indices] + offsets),
                context_lengths,
            ),
            "place": (context_starts - words.bounds[text_indices]).astype(np.int32),
        }
    )
