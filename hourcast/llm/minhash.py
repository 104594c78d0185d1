"""Word shingling, b-bit MinHash signatures and multi-index hashing."""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa

from hourcast.llm import arrays


def build_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit fingerprints of each text's distinct word shingles, and per-text bounds.

    A non-empty text with fewer than ``width`` words produces a single shingle of all its words.
    """
    words, bounds = arrays.hash_words(texts)
    word_counts = np.diff(bounds)
    shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
    shingles = arrays.hash_word_windows(words, bounds, width)[
        arrays.concat_ranges(bounds[:-1], shingle_counts)
    ]
    row_idx = arrays.element_row_indices(arrays.lengths_to_bounds(shingle_counts))
    _, duplicate_idx = arrays.find_duplicates_in_rows(shingles, row_idx)
    shingle_counts -= np.bincount(row_idx[duplicate_idx], minlength=len(shingle_counts))
    return np.delete(shingles, duplicate_idx), arrays.lengths_to_bounds(shingle_counts)


def intersection_and_union_sizes(
    left: pa.Array, right: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the intersection and union sizes of the full shingle sets for each pair of texts."""
    shingles, bounds = zip(
        build_shingle_sets(left, width), build_shingle_sets(right, width)
    )
    row_idx = np.concatenate(
        [arrays.element_row_indices(side_bounds) for side_bounds in bounds]
    )
    _, shared_idx = arrays.find_duplicates_in_rows(np.concatenate(shingles), row_idx)
    intersection_sizes = np.bincount(row_idx[shared_idx], minlength=len(left))
    return intersection_sizes, np.diff(sum(bounds)) - intersection_sizes


@dataclass(frozen=True)
class MultiIndex:
    """Multi-index hashing (Norouzi, Punjani and Fleet) over ``bits``-bit MinHash signatures.

    Signatures are split into chunks and compared by Hamming distance. If two are within
    ``max_distance``, the pigeonhole principle guarantees a chunk with at most ``chunk_errors``
    mismatches. Each chunk gets one key for every way to omit that many positions, so such a pair
    always shares a key.
    """

    chunks: int = 32
    chunk_length: int = 5
    chunk_errors: int = 1
    bits: int = 16

    def __post_init__(self) -> None:
        if not (0 <= self.chunk_errors < self.chunk_length and 1 <= self.bits <= 16):
            raise ValueError(
                "a chunk must be longer than its errors, and bits from 1 to 16"
            )

    @property
    def length(self) -> int:
        return self.chunks * self.chunk_length

    @property
    def max_distance(self) -> int:
        return self.chunks * (self.chunk_errors + 1) - 1

    @property
    def n_keys(self) -> int:
        return self.chunks * math.comb(self.chunk_length, self.chunk_errors)

    def miss_chance(self, similarity: float) -> float:
        """Return the probability that a pair with this Jaccard similarity exceeds ``max_distance``."""
        p_mismatch = (1 - similarity) * (1 - 2**-self.bits)
        return sum(
            math.comb(self.length, distance)
            * p_mismatch**distance
            * (1 - p_mismatch) ** (self.length - distance)
            for distance in range(self.max_distance + 1, self.length + 1)
        )

    def signatures(self, shingles: np.ndarray, bounds: np.ndarray) -> pa.Array:
        """Compute one binary MinHash signature per shingle set.

        Shingles are already hashed, so multiplying by an odd constant is an adequate permutation.
        """
        multipliers = arrays.mix64(np.arange(1, self.length + 1, dtype=np.uint64)) | 1
        nonempty_rows = np.flatnonzero(np.diff(bounds))
        starts = bounds[nonempty_rows]
        permuted = np.empty_like(shingles)
        min_hashes = np.zeros((len(bounds) - 1, self.length), np.uint64)
        for position, multiplier in enumerate(multipliers):
            np.multiply(shingles, multiplier, out=permuted)
            min_hashes[nonempty_rows, position] = np.minimum.reduceat(permuted, starts)
        values = (arrays.mix64(min_hashes) >> (64 - self.bits)).astype("<u2")
        return arrays.to_binary_column(
            values.ravel(), self.length * np.arange(len(bounds))
        )

    def matrix(self, signatures: pa.Array | pa.ChunkedArray) -> np.ndarray:
        return arrays.flat_bytes(signatures)[0].view("<u2").reshape(-1, self.length)

    def keys(self, signatures: np.ndarray) -> np.ndarray:
        """Return one row of ``n_keys`` index keys per signature."""
        chunks = signatures.reshape(-1, self.chunks, self.chunk_length)
        position_subsets = combinations(
            range(self.chunk_length), self.chunk_length - self.chunk_errors
        )
        keys = []
        for subset_idx, positions in enumerate(position_subsets):
            key = arrays.mix64(
                np.arange(self.chunks, dtype=np.uint64) + subset_idx * self.chunks + 1
            )
            for position in positions:
                key = (key + chunks[:, :, position]) * arrays.GOLDEN_RATIO_64
            keys.append(key)
        return np.concatenate(keys, axis=1).view(np.int64)

    def distances(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        mismatches = (left != right).view(np.uint8)
        return mismatches.sum(axis=-1, dtype=np.min_scalar_type(self.length)).astype(
            np.int32
        )
