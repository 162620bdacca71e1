"""Vectorised word splitting and hashing over UTF-8 bytes, without allocating a Python object per word."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from emberwatch.llm.limits import SLICE_BYTES

# Lookup tables marking the bytes that belong to words. Non-ASCII bytes always do.
NON_WHITESPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
ALPHANUMERIC = bytes(byte > 127 or bytes([byte]).isalnum() for byte in range(256))

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class TokenizedTexts:
    """The words of a batch of texts. ``data`` holds the texts, concatenated and padded with spaces.

    Text ``i`` starts at byte ``offsets[i]`` and contains words ``bounds[i]`` to ``bounds[i + 1]`` (exclusive).
    The other arrays have one entry per word.
    """

    data: bytes
    offsets: np.ndarray
    bounds: np.ndarray
    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hashes: np.ndarray

    def spans(
        self, start_word: np.ndarray, end_word: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert word ranges ``[start_word, end_word)`` to start and end code point offsets within their texts."""
        continuations = np.flatnonzero(np.frombuffer(self.data, np.uint8) >> 6 == 2)
        byte_offsets = (
            self.offsets[self.text[start_word]],
            self.start[start_word],
            self.end[end_word - 1],
        )
        text_start, start, end = (
            offset - np.searchsorted(continuations, offset) for offset in byte_offsets
        )
        return (start - text_start).astype(np.int32), (end - text_start).astype(
            np.int32
        )

    def spelled(self, indices: np.ndarray) -> pa.Array:
        """Return the bytes of the words at ``indices``."""
        boundaries = np.append(
            np.column_stack([self.start, self.end]), len(self.data)
        ).astype(np.int32)
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.binary(), len(boundaries) - 1, buffers).take(
            2 * indices
        )


def slice_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Slice batches into chunks with roughly ``target_bytes`` of ``text``. Rows are never split."""
    for batch in batches:
        lengths = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        for start, end in pairwise(run_bounds(np.cumsum(lengths + 1) // target_bytes)):
            yield batch.slice(start, end - start)


def concat_texts(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return ``texts`` as one space-padded buffer, with their start offsets. Nulls are treated as empty."""
    encoded = [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]
    return b" ".join([b"", *encoded, b" " * 8]), np.cumsum(
        [1, *(len(text) + 1 for text in encoded)]
    )


def split_words(
    texts: pa.Array, word_bytes: bytes = NON_WHITESPACE, lower: bool = True
) -> TokenizedTexts:
    """Split ``texts`` into maximal runs of the bytes marked in ``word_bytes``. If ``lower``, lower-case A-Z first."""
    data, offsets = concat_texts(texts)
    data = data.lower() if lower else data
    in_word = np.frombuffer(data.translate(word_bytes), bool)
    start, end = (
        (np.flatnonzero(in_word[1:] != in_word[:-1]) + 1).reshape(-1, 2).T.copy()
    )
    bounds = np.searchsorted(start, offsets)
    text_indices = np.repeat(np.arange(len(texts)), np.diff(bounds))
    return TokenizedTexts(
        data, offsets, bounds, text_indices, start, end, _hash_words(data, start, end)
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit values."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def hash_ngrams(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Compute one hash for each sliding window of ``ngram_size`` hashes."""
    return _sliding_reduce(
        hashes, ngram_size, lambda left, right: splitmix64(left) + right
    )


def winnow(
    words: TokenizedTexts, ngram_hashes: np.ndarray, ngram_size: int, window_size: int
) -> np.ndarray:
    """Return the distinct start indices of the minimum-hash n-grams in each ``window_size``-word window of a text.

    Two texts that share a window select the same n-gram from it. See Schleimer, Wilkerson and
    Aiken, "Winnowing: local algorithms for document fingerprinting", SIGMOD 2003.
    """
    sort_keys = ngram_hashes >> 32 << 32 | np.arange(len(ngram_hashes), dtype=np.uint64)
    minima = _sliding_reduce(sort_keys, window_size - ngram_size + 1, np.minimum)
    minima = minima[words.text[: len(minima)] == words.text[window_size - 1 :]]
    return (minima[run_bounds(minima)[:-1]] & 0xFFFFFFFF).astype(np.int64)


def spread(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's list index and position in that list, for flattened lists of lengths ``counts``."""
    list_indices = np.repeat(np.arange(len(counts)), counts)
    return list_indices, np.arange(len(list_indices)) - np.repeat(
        np.cumsum(counts) - counts, counts
    )


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal rows, followed by the row count."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [values[1:] != values[:-1] for values in columns]
    )
    return np.flatnonzero(is_boundary)


def to_list_array(values: pa.Array | np.ndarray, counts: np.ndarray) -> pa.ListArray:
    """Split ``values`` into lists of lengths ``counts``."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(counts)).astype(np.int32), values
    )


def _sliding_reduce(
    values: np.ndarray,
    window_size: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of ``window_size`` values by repeated doubling. Combined ranges may overlap."""
    width = 1
    while width < window_size:
        step = min(width, window_size - width)
        values = combine(values[:-step], values[step:])
        width += step
    return values


def _hash_words(data: bytes, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash every word in full, eight bytes at a time."""
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    length = end - start
    hashes = splitmix64(
        uint64_view[start] & _LOW_BYTE_MASKS[np.minimum(length, 8)]
    ) + length.view(np.uint64)
    long_words = np.flatnonzero(length > 8)
    long_word_index, chunk_index = spread((length[long_words] - 1) // 8)
    word_index = long_words[long_word_index]
    byte_offset = 8 * (chunk_index + 1)
    chunks = (
        uint64_view[start[word_index] + byte_offset]
        & _LOW_BYTE_MASKS[np.minimum(length[word_index] - byte_offset, 8)]
    )
    np.add.at(
        hashes, word_index, splitmix64(splitmix64(chunks) + byte_offset.view(np.uint64))
    )
    return splitmix64(hashes)
