"""Score documents by the cross-entropy difference between two n-gram models.

See Moore and Lewis, "Intelligent selection of language model training data", ACL 2010. Both models
have the same order and vocabulary, and both smooth each order towards the next lower one with a
Dirichlet prior (MacKay and Peto, 1995). Background counts are scaled to the size of the target corpus
so that smoothing has the same weight in both models.

Counts are exact and grow with the corpus, so a full model is never loaded on one machine. Documents are
encoded in *blocks*. Each block counts its n-grams locally, receives their corpus-wide totals, and scores
its documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberwatch.llm import limits
from emberwatch.llm.counting import (
    PARTIAL_COUNTS_SCHEMA,
    partition_counts,
    concat_totals,
    pack,
    shard_bits,
    aggregate_counts,
    unpack,
)
from emberwatch.llm.frames import deduplicate_by_doc_id, with_join_hint, stored
from emberwatch.llm.words import (
    NON_WHITESPACE,
    splitmix64,
    run_bounds,
    slice_batches,
    split_words,
    spread,
)

# Basic punctuation delimits tokens. Other symbols are kept because they help distinguish prose from noise.
_WORD_BYTE_MASK = bytes(
    is_word_byte and byte not in b".,;:"
    for byte, is_word_byte in enumerate(NON_WHITESPACE)
)

# Hash of the end-of-document marker, which also serves as the context for the document's first word.
_BOUNDARY_HASH = 0x9E3779B97F4A7C15

# Approximate number of tokens per scoring batch. Documents are never split across batches.
_SCORING_BATCH_TOKENS = 1 << 16

_BLOCK_SCHEMA = "doc_ids BINARY, in_target BINARY, lengths BINARY, words BINARY, tokens BINARY, size BIGINT, targeted BIGINT"
_COUNTS_SCHEMA = (
    "block BIGINT, length INT, shard BIGINT, background BINARY, target BINARY"
)
_SCORES_SCHEMA = "doc_id BIGINT, n_tokens BIGINT, target_loss DOUBLE, background_loss DOUBLE, score DOUBLE"


@dataclass(frozen=True)
class _ModelParams:
    """Hyperparameters and corpus statistics used alongside the n-gram counts for scoring."""

    order: int
    prior: float
    vocabulary: int
    background_tokens: int
    target_tokens: int


def cross_entropy_difference(
    documents: DataFrame, target: DataFrame, order: int = 2, prior: float = 200
) -> DataFrame:
    """Score each document (``doc_id``, ``text``) by its similarity to ``target`` relative to the full corpus.

    ``target`` lists the ``doc_id`` values used to train the target model; to target an external
    corpus, add it to ``documents``. The background model is trained on all documents. Text is split
    on whitespace and ``.,;:``, with A-Z lower-cased and one end marker appended. The vocabulary includes
    every token in the corpus. ``prior`` is the weight, in tokens, of the next lower order in each context.

    The output columns are ``doc_id``, ``n_tokens``, ``target_loss`` and ``background_loss`` in bits per
    token, and their difference, ``score``. Lower scores are closer to the target. Scoring is leave-one-out:
    a document's own counts are excluded from both models, so being in the target gives it no advantage.

    Null or empty text yields only the end marker, and text is never truncated. Null, duplicate and
    unmatched target IDs have no effect. With no other target documents, both models are uniform and
    the score is 0. Rows with a null ``doc_id`` are dropped, and duplicate IDs resolve to the maximum
    text. Empty input returns no rows.
    """
    if order < 1 or prior <= 0:
        raise ValueError("the order must be at least 1 and the prior positive")
    texts = deduplicate_by_doc_id(
        documents.selectExpr("bigint(doc_id) AS doc_id", "text")
    )
    target_ids = stored(
        target.selectExpr("bigint(doc_id) AS doc_id", "1L AS in_target").distinct(),
        "target",
    )
    blocks = texts.join(with_join_hint(target_ids), "doc_id", "left").mapInArrow(
        partial(_encode_blocks, limits.COUNTING_BYTES), _BLOCK_SCHEMA
    )
    blocks = stored(
        blocks.withColumn("block", F.monotonically_increasing_id()), "blocks"
    )
    num_blocks, background_tokens, target_tokens = blocks.selectExpr(
        "count(*)", "nvl(sum(size), 0)", "nvl(sum(targeted), 0)"
    ).first()

    bits = shard_bits(num_blocks)
    totals = stored(
        aggregate_counts(
            blocks.mapInArrow(
                partial(_count_ngrams, order, bits), PARTIAL_COUNTS_SCHEMA
            ),
            num_blocks,
            bits,
        ),
        "counts",
    )
    vocab_size = (
        totals.filter("length = 1").selectExpr("nvl(sum(new_grams), 0)").first()[0]
    )
    params = _ModelParams(order, prior, vocab_size, background_tokens, target_tokens)

    def score_group(block: pa.Table, block_totals: pa.Table) -> pa.Table:
        return _score_block(params, _TokenBlock(block.to_pylist()[0]), block_totals)

    return (
        blocks.groupBy("block")
        .cogroup(totals.groupBy("owner"))
        .applyInArrow(score_group, _SCORES_SCHEMA)
    )


class _TokenBlock:
    """A block of tokenized documents. ``document``, ``place``, ``previous`` and ``targeted`` are per-token arrays."""

    def __init__(self, row: dict) -> None:
        self.doc_ids, self.in_target, self.lengths = (
            unpack(row[key]) for key in ("doc_ids", "in_target", "lengths")
        )
        self.words = unpack(row["words"]).view(np.uint64)
        self.tokens = unpack(row["tokens"])
        self.document, self.place = spread(self.lengths)
        self.targeted = self.in_target[self.document] == 1
        self.previous = np.arange(len(self.tokens)) - 1
        self.previous[self.place == 0] += self.lengths

    def grams(self, order: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each n-gram length, its sorted distinct hashes, and the index of the n-gram ending at each token."""
        unique_hashes, ngram_ids = self.words, self.tokens
        yield 1, unique_hashes, ngram_ids
        for length in range(2, order + 1):
            hashes = (
                splitmix64(unique_hashes)[ngram_ids[self.previous]]
                + self.words[self.tokens]
            )
            unique_hashes, ngram_ids = np.unique(
                splitmix64(hashes), return_inverse=True
            )
            yield length, unique_hashes, ngram_ids


def _encode_blocks(
    size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in slice_batches(batches, size):
        tokenized = (
            split_words(batch["text"], _WORD_BYTE_MASK)
            for batch in slice_batches([block])
        )
        with_end_markers = [
            (
                np.insert(words.hashes, words.bounds[1:], _BOUNDARY_HASH),
                np.diff(words.bounds) + 1,
            )
            for words in tokenized
        ]
        hashes, lengths = map(np.concatenate, zip(*with_end_markers, strict=True))
        words, tokens = np.unique(hashes, return_inverse=True)
        doc_ids = block["doc_id"].to_numpy()
        in_target = block["in_target"].fill_null(0).to_numpy()
        arrays = {
            "doc_ids": doc_ids,
            "in_target": in_target,
            "lengths": lengths,
            "words": words,
            "tokens": tokens,
        }
        row = {name: pack(values) for name, values in arrays.items()}
        yield pa.RecordBatch.from_pylist(
            [row | {"size": len(tokens), "targeted": lengths @ in_target}]
        )


def _count_ngrams(
    order: int, bits: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count each block's n-grams, both in its target documents and in all of its documents."""
    for row in (
        batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(len(batch))
    ):
        block = _TokenBlock(row)
        for length, ngrams, ngram_ids in block.grams(order):
            counts = np.array(
                [
                    np.bincount(ids, minlength=len(ngrams))
                    for ids in (ngram_ids[block.targeted], ngram_ids)
                ]
            )
            yield from partition_counts(
                row["block"], length, ngrams, counts, bits
            ).to_batches()


def _score_block(
    params: _ModelParams, block: _TokenBlock, block_totals: pa.Table
) -> pa.Table:
    ngram_stats = [
        (
            ngram_ids,
            concat_totals(
                block_totals.filter(pc.equal(block_totals["length"], length))
            ),
        )
        for length, _, ngram_ids in block.grams(params.order)
    ]
    doc_offsets = np.append(0, np.cumsum(block.lengths))
    token_slices = (
        slice(*bounds)
        for bounds in pairwise(
            doc_offsets[run_bounds(doc_offsets[:-1] // _SCORING_BATCH_TOKENS)]
        )
    )
    target_loss, background_loss = (
        np.hstack(
            [
                _compute_loss_bits(params, block, ngram_stats, token_slice)
                for token_slice in token_slices
            ]
        )
        / block.lengths
    )
    columns = [
        block.doc_ids,
        block.lengths,
        target_loss,
        background_loss,
        target_loss - background_loss,
    ]
    return pa.table(
        columns, names=["doc_id", "n_tokens", "target_loss", "background_loss", "score"]
    )


def _compute_loss_bits(
    params: _ModelParams,
    block: _TokenBlock,
    ngram_stats: list[tuple[np.ndarray, np.ndarray]],
    token_slice: slice,
) -> np.ndarray:
    """Return the total target and background loss, in bits, for each document in ``token_slice``."""
    doc_indices = block.document[token_slice]
    in_target = block.targeted[token_slice]
    target_size = params.target_tokens - block.lengths[doc_indices] * in_target
    background_scale = target_size / np.maximum(
        params.background_tokens - block.lengths[doc_indices], 1
    )

    def get_leave_one_out_counts(
        ngram_ids: np.ndarray, totals: np.ndarray
    ) -> np.ndarray:
        _, inverse, in_doc_counts = np.unique(
            doc_indices << 32 | ngram_ids[token_slice],
            return_inverse=True,
            return_counts=True,
        )
        target_counts, background_counts = totals[:, ngram_ids[token_slice]]
        return np.array(
            [
                target_counts - in_doc_counts[inverse] * in_target,
                (background_counts - in_doc_counts[inverse]) * background_scale,
            ]
        )

    counts = [get_leave_one_out_counts(*stats) for stats in ngram_stats]
    probabilities = (counts[0] + 1) / (target_size + params.vocabulary)
    for min_position, (lower_order_counts, ngram_counts) in enumerate(pairwise(counts)):
        context_counts = lower_order_counts[
            :, block.previous[token_slice] - token_slice.start
        ]
        smoothed = (ngram_counts + params.prior * probabilities) / (
            context_counts + params.prior
        )
        probabilities = np.where(
            block.place[token_slice] >= min_position, smoothed, probabilities
        )
    return np.array(
        [
            np.bincount(doc_indices - doc_indices[0], -np.log2(model_probs))
            for model_probs in probabilities
        ]
    )
