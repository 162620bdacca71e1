"""Word shingle sets and their b-bit MinHash signatures.

See Li and König, "b-bit minwise hashing", WWW 2010. Here b is 16, and each 16-bit value is called a *symbol*.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from emberwatch.llm.words import (
    TokenizedTexts,
    hash_ngrams,
    splitmix64,
    run_bounds,
    split_words,
    spread,
)

SYMBOL_BYTES = 2
SKETCH_SCHEMA = "n_shingles BIGINT, digest BINARY, signature BINARY"


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts match if the Jaccard similarity of their shingle sets is at least ``percent``.

    Texts are split into words on ASCII whitespace, with A-Z lower-cased. A text with fewer than
    ``shingle_words`` words forms a single shingle. A text without words has no shingles and never matches.
    """

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingles need a word or more, and percent must be above 0 and at most 100"
            )


@dataclass(frozen=True)
class ShingleSets:
    """Sets of 64-bit shingle hashes: set ``i`` is ``values[bounds[i]:bounds[i + 1]]``, sorted ascending."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_texts(cls, texts: pa.Array, width: int) -> ShingleSets:
        """Build one shingle set per text."""
        words = split_words(texts)
        return cls.of_stretches(words, words.bounds[:-1], words.bounds[1:], width)

    @classmethod
    def of_stretches(
        cls, words: TokenizedTexts, starts: np.ndarray, ends: np.ndarray, width: int
    ) -> ShingleSets:
        """Build one shingle set per word range ``[starts[i], ends[i])``."""
        set_ids, offsets = spread(
            np.where(ends > starts, np.maximum(ends - starts, width), 0)
        )
        positions = starts[set_ids] + offsets
        padded = words.hashes.take(positions, mode="clip") * (positions < ends[set_ids])
        values = hash_ngrams(padded, width)
        in_range = set_ids[: len(values)] == set_ids[width - 1 :]
        set_ids = set_ids[width - 1 :][in_range]
        values = values[in_range]
        boundary_ids = np.arange(len(starts) + 1)
        for start, end in pairwise(np.searchsorted(set_ids, boundary_ids).tolist()):
            values[start:end].sort()
        distinct = run_bounds(set_ids, values)[:-1]
        return cls(values[distinct], np.searchsorted(set_ids[distinct], boundary_ids))

    @property
    def sizes(self) -> np.ndarray:
        """The number of shingles in each set."""
        return np.diff(self.bounds)

    def sketches(self, num_symbols: int) -> dict[str, pa.Array]:
        """Return the ``SKETCH_SCHEMA`` columns: set size, 128-bit digest and signature of length ``num_symbols``."""
        non_empty = self.sizes > 0
        starts = self.bounds[:-1][non_empty]
        hashes = splitmix64(self.values)
        digests = np.zeros((len(non_empty), 2), np.uint64)
        digests[non_empty] = np.column_stack(
            [np.add.reduceat(half, starts) for half in (hashes, splitmix64(~hashes))]
        )

        # Multiplying well-mixed hashes by an odd number permutes them. The high bits determine the minimum.
        hashes32 = hashes.astype(np.uint32)
        factors = (
            splitmix64(np.arange(1, num_symbols + 1, dtype=np.uint64)).astype(np.uint32)
            | 1
        )
        permuted = np.empty_like(hashes32)
        minima = [
            np.minimum.reduceat(np.multiply(hashes32, factor, out=permuted), starts)
            for factor in factors
        ]
        signatures = np.zeros((len(non_empty), num_symbols), np.uint16)
        signatures[non_empty] = np.array(minima).T.astype(np.uint16)
        return {
            "n_shingles": pa.array(self.sizes),
            "digest": _rows_to_binary(digests),
            "signature": _rows_to_binary(signatures),
        }


def _rows_to_binary(matrix: np.ndarray) -> pa.Array:
    row_type = pa.binary(matrix.shape[1] * matrix.itemsize)
    return pa.Array.from_buffers(
        row_type, len(matrix), [None, pa.py_buffer(matrix.tobytes())]
    ).cast(pa.binary())
