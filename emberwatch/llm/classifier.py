"""A text classifier using averaged embeddings of hashed words, word bigrams and character n-grams.

See Joulin, Grave, Bojanowski and Mikolov, "Bag of tricks for efficient text classification", EACL 2017.
The model is trained on a bounded sample and then scores full documents map-side, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberwatch.llm.frames import stored
from emberwatch.llm.words import (
    hash_ngrams,
    to_list_array,
    splitmix64,
    slice_batches,
    split_words,
)
from emberwatch.plans.grouping import aggregate

_SCORING_BATCH_BYTES = 2 << 20


@dataclass(frozen=True)
class TrainingConfig:
    """Model dimensions and training hyperparameters.

    Labelled documents are sampled by ID hash until the sample reaches ``max_examples`` rows or
    ``max_bytes`` of untruncated text. These two limits bound training memory and time.
    """

    classes: int = 2
    buckets: int = 1 << 18
    dimensions: int = 8
    char_grams: tuple[int, ...] = (2, 3, 4)
    epochs: int = 6
    learning_rate: float = 0.1
    max_examples: int = 6000
    max_bytes: int = 32 << 20
    seed: int = 0


@dataclass(frozen=True)
class SubwordClassifier:
    """Classifier with one embedding per hash bucket and a softmax layer over each text's mean embedding."""

    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray
    char_grams: tuple[int, ...]

    def classify(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id`` and class probabilities (``chances``) for each row of ``documents`` (``doc_id``, ``text``).

        Predictions depend only on the text, which is never truncated. Null or blank text is scored from the
        bias alone. Null and duplicate IDs pass through, and empty input returns no rows.
        """
        texts = documents.selectExpr("bigint(doc_id) AS doc_id", "text")
        # Averaging is linear, so apply the output layer once per bucket instead of once per text.
        broadcast_logits = texts.sparkSession.sparkContext.broadcast(
            np.ascontiguousarray((self.embeddings @ self.output).T)
        )
        buckets = len(self.embeddings)
        bias = self.bias
        char_grams = self.char_grams

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in slice_batches(batches, _SCORING_BATCH_BYTES):
                features = _HashedFeatures(batch["text"], buckets, char_grams)
                probabilities = _softmax(
                    np.column_stack(
                        [features.mean(logits) for logits in broadcast_logits.value]
                    )
                    + bias
                )
                probability_lists = to_list_array(
                    probabilities.ravel(), np.full(len(batch), len(bias))
                )
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"], "chances": probability_lists}
                )

        return texts.mapInArrow(score_batches, "doc_id BIGINT, chances ARRAY<DOUBLE>")


def fit_classifier(
    documents: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> SubwordClassifier:
    """Train on ``documents`` and ``labels`` (``doc_id``, zero-based ``label``) with stochastic gradient descent.

    Null, out-of-range and unmatched labels are dropped. Duplicate IDs resolve to their maximum label and
    maximum text. Null text is treated as empty. With no training examples, all classes are equally
    likely. Training is deterministic regardless of input partitioning.
    """
    examples = _sample_training_examples(documents, labels, config)
    texts = examples["text"].combine_chunks()
    targets = examples["label"].to_numpy()
    feature_bags = [
        _HashedFeatures(texts.slice(i, 1), config.buckets, config.char_grams).bag()
        for i in range(len(texts))
    ]

    rng = np.random.default_rng(config.seed)
    embeddings = np.zeros((config.buckets, config.dimensions), np.float32)
    output_weights = rng.normal(
        0, config.dimensions**-0.5, (config.dimensions, config.classes)
    ).astype(np.float32)
    bias = np.log(np.bincount(targets, minlength=config.classes) + 1, dtype=np.float32)
    training_order = [
        example_idx
        for _ in range(config.epochs)
        for example_idx in rng.permutation(len(feature_bags))
    ]
    for step, example_idx in enumerate(training_order):
        learning_rate = config.learning_rate * (1 - step / len(training_order))
        bucket_ids, frequencies = feature_bags[example_idx]
        vectors = embeddings.take(bucket_ids, axis=0)
        hidden = frequencies @ vectors
        error = _softmax(hidden @ output_weights + bias)
        error[targets[example_idx]] -= 1
        # Averaging shrinks the embedding gradient. Rescale it so long and short texts contribute equally.
        vectors -= np.outer(
            frequencies / (frequencies @ frequencies),
            learning_rate * (output_weights @ error),
        )
        embeddings[bucket_ids] = vectors
        output_weights -= 0.1 * learning_rate * np.outer(hidden, error)
        bias -= 0.1 * learning_rate * error
    return SubwordClassifier(embeddings, output_weights, bias, config.char_grams)


def _sample_training_examples(
    documents: DataFrame, labels: DataFrame, config: TrainingConfig
) -> pa.Table:
    texts = documents.selectExpr("bigint(doc_id) AS doc_id", "text")
    valid_labels = labels.selectExpr("bigint(doc_id) AS doc_id", "int(label) AS label")
    valid_labels = valid_labels.filter(
        f"label BETWEEN 0 AND {config.classes - 1}"
    ).join(texts.select("doc_id"), "doc_id", "semi")
    sampled_labels = aggregate(
        valid_labels,
        ["doc_id"],
        "max(label) AS label",
        f"xxhash64(doc_id, {config.seed}) AS draw",
    )
    sampled_labels = sampled_labels.sort("draw", "doc_id").limit(config.max_examples)
    examples = aggregate(
        texts.join(F.broadcast(sampled_labels), "doc_id"),
        ["draw", "doc_id", "label"],
        "max(text) AS text",
    )
    examples = stored(
        examples.withColumn("bytes", F.expr("coalesce(octet_length(text), 0)")),
        "examples",
    )
    eligible = examples.filter(f"bytes <= {config.max_bytes}")
    sizes = eligible.select("draw", "bytes").toArrow().sort_by("draw")
    over_budget_hashes = sizes["draw"].to_numpy()[
        np.cumsum(sizes["bytes"].to_numpy()) > config.max_bytes
    ]
    within_budget = (
        eligible.filter(F.col("draw") < int(over_budget_hashes[0]))
        if len(over_budget_hashes)
        else eligible
    )
    return within_budget.toArrow().sort_by(
        [("draw", "ascending"), ("doc_id", "ascending")]
    )


class _HashedFeatures:
    """Hashed features for a batch of texts. Subword features are computed once per distinct word."""

    def __init__(
        self, texts: pa.Array, buckets: int, char_grams: tuple[int, ...]
    ) -> None:
        words = split_words(texts, lower=False)
        unique_hashes, self.token_word = np.unique(words.hashes, return_inverse=True)
        self.token_text = words.text
        self.texts = len(texts)

        representative_tokens = np.empty(len(unique_hashes), np.int64)
        representative_tokens[self.token_word] = np.arange(len(self.token_word))
        joined_words = b" ".join(
            [
                b"",
                *words.spelled(representative_tokens).to_numpy(zero_copy_only=False),
                b"",
            ]
        )
        code_points = np.frombuffer(
            joined_words.decode(errors="replace").encode("utf-32-le"), np.uint32
        )
        # Spaces mark word boundaries. Each character maps to the word whose n-grams can start at that position.
        word_ids = np.cumsum(code_points == ord(" ")) - 1
        char_hashes = splitmix64(code_points.astype(np.uint64))
        feature_word_ids = [np.arange(len(unique_hashes))]
        feature_hashes = [unique_hashes]
        for length in char_grams:
            ngrams = hash_ngrams(char_hashes, length)
            start_word_ids = word_ids[: len(ngrams)]
            within_word = (
                start_word_ids == word_ids[max(length - 2, 0) :][: len(ngrams)]
            ) & (start_word_ids < len(unique_hashes))
            feature_word_ids.append(start_word_ids[within_word])
            feature_hashes.append(ngrams[within_word])
        self.subword_owner = np.concatenate(feature_word_ids)
        self.subwords = _hash_to_bucket(np.concatenate(feature_hashes), buckets)

        # A bigram's hash is the difference of its word hashes, so all repeated-word bigrams share one feature.
        same_text = words.text[1:] == words.text[:-1]
        self.pair_text = words.text[1:][same_text]
        self.pairs = _hash_to_bucket(np.diff(words.hashes)[same_text], buckets)
        self.counts = self._sum(np.ones(len(self.subwords)), np.ones(len(self.pairs)))

    def mean(self, bucket_values: np.ndarray) -> np.ndarray:
        """Average ``bucket_values`` over each text's features, returning 0 for texts with no features."""
        return self._sum(
            bucket_values[self.subwords], bucket_values[self.pairs]
        ) / np.maximum(self.counts, 1)

    def bag(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct feature buckets and their relative frequencies."""
        bucket_ids, inverse = np.unique(
            np.concatenate([self.subwords, self.pairs]), return_inverse=True
        )
        counts = np.concatenate(
            [np.bincount(self.token_word)[self.subword_owner], np.ones(len(self.pairs))]
        )
        return bucket_ids.astype(np.int32), (
            np.bincount(inverse, counts) / counts.sum()
        ).astype(np.float32)

    def _sum(self, subword_values: np.ndarray, bigram_values: np.ndarray) -> np.ndarray:
        token_values = np.bincount(self.subword_owner, subword_values)[self.token_word]
        return np.bincount(self.token_text, token_values, self.texts) + np.bincount(
            self.pair_text, bigram_values, self.texts
        )


def _hash_to_bucket(hashes: np.ndarray, buckets: int) -> np.ndarray:
    return ((hashes >> 32) * buckets >> 32).view(np.int64)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
