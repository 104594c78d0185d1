"""Binary quantization of rotated vectors, with guaranteed bounds on their inner products.

A unit vector decomposes into its code, scaled by the stored alignment, plus a residual orthogonal
to the code (Gao and Long). A query's inner product with the code takes a few popcounts. Its inner
product with the residual is unknown, but Cauchy-Schwarz bounds it by the product of two known norms.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from hourcast.llm import arrays

_ROTATION_ROUNDS = 3
_QUERY_BITS = 4
_MAX_QUERY_LEVEL = (1 << _QUERY_BITS) - 1
# Covers float32 rounding error, which is amplified by taking square roots of small differences.
_ROUNDING_TOLERANCE = 2e-3


def code_bits(dim: int) -> int:
    """Return the code size in bits for ``dim`` dimensions: a power of two, and at least 64."""
    return max(64, 1 << (dim - 1).bit_length())


def normalize_and_rotate(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the L2-normalized, rotated rows and their original norms. Zero rows stay zero.

    The rotation is fixed: it alternates pseudo-random sign flips with Hadamard transforms, so no
    rotation matrix has to be shared.
    """
    n_rows = len(vectors)
    n_bits = code_bits(vectors.shape[1])
    norms = np.linalg.norm(vectors, axis=1)
    columns = np.zeros((n_bits, n_rows))
    columns[: vectors.shape[1]] = vectors.T / np.where(norms > 0, norms, 1)
    hashes = arrays.mix64(
        np.arange(1, _ROTATION_ROUNDS * n_bits + 1, dtype=np.uint64)
        * arrays.GOLDEN_RATIO_64
    )
    for signs in np.where(hashes >> 63, -1, 1).reshape(_ROTATION_ROUNDS, n_bits, 1):
        columns *= signs / np.sqrt(n_bits)
        for level in range(n_bits.bit_length() - 1):
            low, high = columns.reshape(
                n_bits >> level + 1, 2, n_rows << level
            ).swapaxes(0, 1)
            low[:], high[:] = low + high, low - high
    return columns.T, norms


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(np.packbits(bits, axis=1)).view(np.uint64)


class BinaryCodes(NamedTuple):
    """Each rotated vector's packed sign bits, cosine similarity to its sign vector, and norm."""

    words: np.ndarray
    alignment: np.ndarray
    length: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> BinaryCodes:
        unit_vectors, norms = normalize_and_rotate(vectors)
        alignment = np.abs(unit_vectors).sum(axis=1) / np.sqrt(unit_vectors.shape[1])
        return cls(_pack_bits(unit_vectors > 0), *np.float32([alignment, norms]))

    def take(self, rows: slice) -> BinaryCodes:
        return BinaryCodes(*(field[rows] for field in self))


class QuantizedQueries:
    """Query vectors, rotated, quantized to 16 levels and stored as bit planes."""

    def __init__(self, vectors: np.ndarray):
        unit_vectors, norms = normalize_and_rotate(vectors)
        self._bits = unit_vectors.shape[1]
        step = (
            np.abs(unit_vectors).max(axis=1, keepdims=True, initial=1e-30)
            / _MAX_QUERY_LEVEL
        )
        levels = np.rint((unit_vectors / step + _MAX_QUERY_LEVEL) / 2).astype(np.uint8)
        dequantized = (2.0 * levels - _MAX_QUERY_LEVEL) * step
        self._planes = [
            _pack_bits(levels >> bit & 1) for bit in reversed(range(_QUERY_BITS))
        ]
        self._unit, self._square, self._error, self._length = np.float32(
            [
                step / np.sqrt(self._bits),
                np.square(dequantized).sum(axis=1, keepdims=True),
                np.linalg.norm(dequantized - unit_vectors, axis=1, keepdims=True)
                + _ROUNDING_TOLERANCE,
                norms[:, None],
            ]
        )

    def _along(self, codes: BinaryCodes) -> np.ndarray:
        """Return the inner product of each quantized query with each unit-normalized code."""
        count_dtype = np.min_scalar_type(_MAX_QUERY_LEVEL * self._bits)
        weighted_hamming = np.zeros((len(self._unit), len(codes.words)), count_dtype)
        for plane in self._planes:
            weighted_hamming += weighted_hamming
            for query_words, code_words in zip(plane.T, codes.words.T):
                weighted_hamming += np.bitwise_count(query_words[:, None] ^ code_words)
        return (
            _MAX_QUERY_LEVEL * self._bits - 2 * weighted_hamming.astype(np.float32)
        ) * self._unit

    def intervals(self, codes: BinaryCodes) -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper bounds on each query's inner product with each encoded vector."""
        projection = self._along(codes)
        orthogonal_norm = np.sqrt(np.maximum(self._square - projection * projection, 0))
        residual_norm = np.sqrt(np.maximum(1 - codes.alignment**2, 0))
        estimate = projection * codes.alignment
        margin = orthogonal_norm * residual_norm + self._error
        scale = self._length * codes.length
        return (estimate - margin) * scale, (estimate + margin) * scale
