"""NumPy views of Arrow text columns, and vectorised helpers shared by several operators.

A ragged column is a flat array with ``bounds``: row ``i`` is ``flat[bounds[i]:bounds[i + 1]]``.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 19

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit values."""
    values = values ^ (values >> 30)
    values *= _MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    bounds = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=bounds[1:])
    return bounds


def element_row_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the row index of each element of a ragged column."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the indices of the given ranges into one array."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the bounds of the runs of consecutive rows that are equal in all columns."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def row_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum each row of a ragged column. Empty rows sum to 0."""
    sums = np.zeros(len(bounds) - 1, np.int64 if values.dtype == bool else values.dtype)
    non_empty = np.flatnonzero(np.diff(bounds))
    sums[non_empty] = np.add.reduceat(values, bounds[non_empty], dtype=sums.dtype)
    return sums


def lookup_sorted(
    keys: np.ndarray, sorted_keys: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Look up each key in a sorted table, returning 0 for missing keys."""
    if not len(sorted_keys):
        return np.zeros(len(keys), values.dtype)
    indices = np.searchsorted(sorted_keys, keys).clip(max=len(sorted_keys) - 1)
    return np.where(sorted_keys[indices] == keys, values[indices], 0)


def find_duplicates_in_rows(
    values: np.ndarray, rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return index pairs that link equal hashes within each row.

    The second array contains all but one index from each group of duplicates.
    """
    keys = values + mix64(rows.astype(np.uint64))
    order = np.argsort(keys)
    keys = keys[order]
    matches = np.flatnonzero(keys[1:] == keys[:-1])
    return order[matches], order[matches + 1]


def iter_text_blocks(texts: pa.Array, size: int = BLOCK_BYTES) -> Iterator[pa.Array]:
    """Yield slices of about ``size`` bytes to keep temporary arrays small. No text is split."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy()
    for start, end in pairwise(run_bounds(lengths_to_bounds(lengths)[:-1] // size)):
        yield texts[start:end]


def flat_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and row bounds of a string or binary column, treating nulls as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_binary_column(flat: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Encode each row of a ragged column as one binary value."""
    offsets = bounds.astype(np.int64) * flat.itemsize
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(flat))]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def matrix_to_binary(matrix: np.ndarray) -> pa.Array:
    """Encode each row of a matrix as one binary value."""
    return to_binary_column(
        matrix.ravel(), matrix.shape[1] * np.arange(len(matrix) + 1)
    )


def binary_to_matrix(rows: pa.Array | pa.ChunkedArray, dtype: np.dtype) -> np.ndarray:
    """Decode a non-empty column produced by ``matrix_to_binary`` back into a matrix."""
    return flat_bytes(rows)[0].view(dtype).reshape(len(rows), -1)


def to_list_column(flat: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), flat)


def is_ascii_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of spaces and the five control characters from tab to carriage return."""
    return (data == 0x20) | (data - np.uint8(0x09) < 5)


def is_ascii_upper(data: np.ndarray) -> np.ndarray:
    return data - np.uint8(ord("A")) < 26


def ascii_lower(data: np.ndarray) -> np.ndarray:
    """Lowercase the ASCII letters A to Z, leaving other bytes unchanged."""
    return data | (is_ascii_upper(data) * np.uint8(0x20))


def find_word_boundaries(
    data: np.ndarray, split_points: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of non-whitespace runs, also split at ``split_points``."""
    non_space = ~is_ascii_whitespace(data)
    mid_word = np.zeros(len(data) + 1, bool)
    mid_word[1:-1] = non_space[1:] & non_space[:-1]
    mid_word[split_points] = False
    return (
        np.flatnonzero(non_space & ~mid_word[:-1]),
        np.flatnonzero(non_space & ~mid_word[1:]) + 1,
    )


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read a zero-padded little-endian uint64 at each byte offset, including ``len(data)``."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=1).copy()


def hash_byte_ranges(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Compute a platform-independent 64-bit hash of each non-empty byte range."""
    chunks = sliding_uint64(data)

    def hash_chunks(offsets: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        remaining = remaining.view(np.uint64)
        excess_bits = (8 - np.minimum(remaining, 8)) << 3
        return mix64((chunks[offsets] << excess_bits) + remaining * GOLDEN_RATIO_64)

    lengths = ends - starts
    hashes = hash_chunks(starts, lengths)
    long_ranges = np.flatnonzero(lengths > 8)
    n_tail_chunks = (lengths[long_ranges] - 1) >> 3
    tail_offsets = 8 * concat_ranges(np.ones_like(n_tail_chunks), n_tail_chunks)
    range_ids = np.repeat(long_ranges, n_tail_chunks)
    tail_hashes = hash_chunks(
        starts[range_ids] + tail_offsets, lengths[range_ids] - tail_offsets
    )
    hashes[long_ranges] += row_sums(tail_hashes, lengths_to_bounds(n_tail_chunks))
    return hashes


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash each text's words after ASCII lowercasing, and return the hashes and row bounds."""
    data, bounds = flat_bytes(texts)
    starts, ends = find_word_boundaries(data, bounds)
    return hash_byte_ranges(ascii_lower(data), starts, ends), np.searchsorted(
        starts, bounds
    )


def hash_word_windows(
    word_hashes: np.ndarray, bounds: np.ndarray, width: int
) -> np.ndarray:
    """Hash the n-gram of ``width`` words starting at each word, truncated at the end of its row."""
    positions = np.arange(len(word_hashes)) + (width - 1) * element_row_indices(bounds)
    size = len(word_hashes) + (width - 1) * len(bounds)
    padded = np.zeros(size + width, np.uint64)
    padded[positions] = word_hashes
    hashes = np.zeros(size, np.uint64)
    for offset in range(width):
        hashes ^= hashes >> 29
        hashes *= GOLDEN_RATIO_64
        hashes += padded[offset : offset + size]
    return mix64(hashes[positions])
