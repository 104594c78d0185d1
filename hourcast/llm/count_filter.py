"""A log-frequency Bloom filter (Talbot and Osborne): approximate counts without storing keys.

A key with count ``c`` is inserted once for each level from 1 to ``1 + floor(log2 c)``. A lookup
probes successive levels until one misses, so a level can be overestimated but never underestimated.

The filter consists of segments, each built by the task that counted its keys and sized for them.
All bits of an entry lie in one 64-bit word, which makes a probe a single memory access. A key's
high 32 bits select its segment, and only its low 32 bits are used within that segment.
"""

from __future__ import annotations

import numpy as np

from hourcast.llm import arrays

_BITS_PER_KEY = 5
_MAX_LEVEL = 63


def segment_index(keys: np.ndarray, n_segments: int) -> np.ndarray:
    """Return each key's segment. Monotonic in the unsigned key, so sorting groups keys by segment."""
    return ((keys >> 32) * np.uint64(n_segments) >> 32).view(np.int64)


def low_32_bits(keys: np.ndarray) -> np.ndarray:
    return keys.astype(np.uint32, copy=False)


def quantize_counts(counts: np.ndarray) -> np.ndarray:
    return np.frexp(counts)[1]


def expected_counts(levels: np.ndarray) -> np.ndarray:
    """Return each level's mean count under Zipf's law, preserving the total. Level 0 maps to 0."""
    min_counts = 2.0 ** np.arange(_MAX_LEVEL)
    return np.append(0, 1 + (min_counts - 1) * np.log(4)).take(levels)


def _word_indices_and_masks(
    keys: np.ndarray, level: int, n_words: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's word index within its segment and its bit mask at the given level."""
    hashes = arrays.mix64(
        low_32_bits(keys) + np.uint64(level * int(arrays.GOLDEN_RATIO_64) % 2**64)
    )
    masks = np.zeros(len(keys), np.uint64)
    for bit in range(_BITS_PER_KEY):
        masks |= np.uint64(1) << ((hashes >> 6 * bit) & 63)
    return ((hashes >> 32) * n_words >> 32).view(np.int64), masks


def build_segment(
    keys: np.ndarray, counts: np.ndarray, bits_per_entry: int
) -> np.ndarray:
    levels = quantize_counts(counts)
    words = np.zeros(int(levels.sum()) * bits_per_entry // 64 + 1, np.uint64)
    for level in range(1, levels.max(initial=0) + 1):
        keys = keys[levels >= level]
        levels = levels[levels >= level]
        np.bitwise_or.at(
            words, *_word_indices_and_masks(keys, level, np.uint64(len(words)))
        )
    return words


def lookup_levels(
    words: np.ndarray, bounds: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Return the level of each key. ``bounds`` holds the segment offsets into ``words``."""
    levels = np.zeros(len(keys), np.int8)
    segments = segment_index(keys, len(bounds) - 1)
    starts = bounds[segments]
    sizes = np.diff(bounds).astype(np.uint64)[segments]
    active = np.flatnonzero(sizes)
    for level in range(1, _MAX_LEVEL + 1):
        word_indices, masks = _word_indices_and_masks(
            keys[active], level, sizes[active]
        )
        active = active[(words[starts[active] + word_indices] & masks) == masks]
        if not len(active):
            break
        levels[active] = level
    return levels
