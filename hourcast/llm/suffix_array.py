"""Per-task steps of the suffix array job: suffix sorting, LCP computation and merging sorted runs."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from hourcast.llm.arrays import sliding_uint64

# Two group ids and a position are packed into one 63-bit sort key.
_POSITION_BITS = 21
MAX_SHARD_BYTES = (1 << _POSITION_BITS) - 1
_LOAD, _LANE = 8, 32


class SuffixArray(NamedTuple):
    """Suffix positions sorted by their first ``depth`` bytes. Tied suffixes share a ``group``."""

    order: np.ndarray
    group: np.ndarray
    depth: int


def _pack_prefix_keys(data: np.ndarray) -> tuple[np.ndarray, int]:
    """Pack as many bytes of each suffix as fit into a key, in a dense alphabet where 0 is the end."""
    codes = np.cumsum(np.bincount(data, minlength=256) > 0)
    symbol_bits = int(codes[-1]).bit_length()
    symbols_per_key = 2 * _POSITION_BITS // symbol_bits
    keys, n_packed = codes.take(data), 1
    while n_packed < symbols_per_key:
        # Where the two halves overlap, they hold the same symbols in the same bits.
        step = min(n_packed, symbols_per_key - n_packed)
        extended = keys << step * symbol_bits
        extended[:-step] |= keys[step:]
        keys, n_packed = extended, n_packed + step
    return keys, symbols_per_key


def sort_suffixes(data: np.ndarray, min_depth: int) -> SuffixArray:
    """Sort a non-empty shard's suffixes by at least ``min_depth`` bytes (Larsson and Sadakane).

    Uses prefix doubling: each pass sorts the remaining unsorted groups by the group of the suffix
    ``depth`` bytes ahead. Suffixes in singleton groups are skipped in later passes.
    """
    size = len(data)
    keys, depth = _pack_prefix_keys(data)
    group = np.zeros(size + 1, np.int32)
    order = None
    slots = np.arange(size, dtype=np.int32)
    positions = np.arange(size)
    while True:
        keys <<= _POSITION_BITS
        keys |= positions
        keys.sort()
        np.bitwise_and(keys, MAX_SHARD_BYTES, out=positions)
        keys >>= _POSITION_BITS
        is_group_start = np.ones(len(keys) + 1, bool)
        np.not_equal(keys[1:], keys[:-1], out=is_group_start[1:-1])
        group_ids = np.maximum.accumulate((slots + 1) * is_group_start[:-1])
        if order is None:
            order = positions
        else:
            order[slots] = positions
        group[positions] = group_ids
        unsorted = np.flatnonzero(~(is_group_start[1:] & is_group_start[:-1]))
        if depth >= min_depth or not len(unsorted):
            return SuffixArray(order, group[:-1], max(depth, min_depth))
        slots = slots.take(unsorted)
        positions = positions.take(unsorted)
        keys = np.left_shift(group_ids.take(unsorted), _POSITION_BITS, dtype=np.int64)
        keys |= group[min(depth, size) :].take(positions, mode="clip")
        depth *= 2


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Stably argsort up to ``MAX_SHARD_BYTES`` 42-bit keys, using the much faster ``np.sort``."""
    return np.sort(keys << _POSITION_BITS | np.arange(len(keys))) & MAX_SHARD_BYTES


def _count_matching_bytes(xor: np.ndarray) -> np.ndarray:
    """Count the leading bytes that two 64-bit words have in common, given their XOR."""
    mismatch_mask = -xor
    mismatch_mask |= xor
    return (64 - np.bitwise_count(mismatch_mask)) >> 3


def _extend_matches(
    words: np.ndarray, positions: np.ndarray, neighbours: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Return match lengths for ascending positions whose first word equals their neighbour's.

    Runs of consecutive positions are split into lanes of bounded length and processed in lockstep.
    """
    continues_lane = np.append(
        (np.diff(positions, prepend=-2) == 1) & (positions % _LANE != 0), False
    )
    lengths = np.full(len(positions), _LOAD)
    cursors = np.flatnonzero(~continues_lane[:-1])
    while len(cursors):
        active = cursors[lengths[cursors] < limits[cursors]]
        while len(active):
            matched = lengths[active]
            xor = (
                words[positions[active] + matched] ^ words[neighbours[active] + matched]
            )
            lengths[active] = matched = np.minimum(
                matched + _count_matching_bytes(xor), limits[active]
            )
            active = active[(xor == 0) & (matched < limits[active])]
        cursors = cursors[continues_lane[cursors + 1]] + 1
        lengths[cursors] = np.maximum(lengths[cursors - 1] - 1, _LOAD)
    return lengths


def compute_lcp_array(data: np.ndarray, suffixes: SuffixArray) -> np.ndarray:
    """Compute each suffix's LCP length with its predecessor, capped at the sorted depth (Kasai).

    One 64-bit comparison resolves most adjacent pairs. The rest are processed in text order, where
    a position's LCP is at least the previous position's minus one, so the comparison resumes there.
    Tied suffixes are in arbitrary order, so they give no lower bound for the following positions.
    """
    order, group, depth = suffixes
    words = sliding_uint64(data)
    first_words = words.take(order)
    lcp = np.zeros(len(data), np.int32)
    lcp[1:] = _count_matching_bytes(first_words[1:] ^ first_words[:-1])

    def max_lcp(ranks: np.ndarray) -> np.ndarray:
        return np.minimum(len(data) - np.maximum(order[ranks], order[ranks - 1]), depth)

    # Padding past the end of the data must not count towards a match.
    after_short_suffix = np.flatnonzero(order[:-1] > len(data) - _LOAD) + 1
    lcp[after_short_suffix] = np.minimum(
        lcp[after_short_suffix], max_lcp(after_short_suffix)
    )
    pending = np.flatnonzero(lcp >= min(_LOAD, depth))
    is_tied = group.take(order.take(pending)) == group.take(order.take(pending - 1))
    lcp[pending[is_tied]] = depth
    pending = pending[~is_tied]
    pending = pending[stable_argsort(order[pending])]
    lcp[pending] = _extend_matches(
        words, order[pending], order[pending - 1], max_lcp(pending)
    )
    return lcp


def merge_sorted_runs(
    windows: np.ndarray, group_ids: np.ndarray, run_ids: np.ndarray
) -> np.ndarray:
    """Merge and deduplicate each group's sorted runs, keeping the window from the earliest run.

    ``windows`` has one row of bytes per window, sorted by group, run and content. Each pass binary
    searches for the windows of each odd run in the preceding even run, and inserts the missing
    ones. Returns the indices of the retained rows, sorted by group and content.
    """
    records = np.empty(
        len(windows), [("pair", ">u8"), ("bytes", np.uint8, windows.shape[1])]
    )
    records["bytes"] = windows
    sort_keys = records.view(f"S{records.itemsize}")
    retained = np.arange(len(windows))
    while run_ids[retained].any():
        is_odd_run = run_ids[retained] % 2 == 1
        run_ids = run_ids >> 1
        records["pair"] = group_ids << 32 | run_ids
        even_rows = retained[~is_odd_run]
        odd_rows = retained[is_odd_run]
        if not len(even_rows):
            continue
        even_keys = sort_keys[even_rows]
        odd_keys = sort_keys[odd_rows]
        insert_at = np.searchsorted(even_keys, odd_keys)
        is_missing = even_keys.take(insert_at, mode="clip") != odd_keys
        retained = np.insert(even_rows, insert_at[is_missing], odd_rows[is_missing])
    return retained
