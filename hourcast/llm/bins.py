"""Bin packing for one bounded group of items: best-fit decreasing, then swap-based local search."""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Sequence
from itertools import combinations


def _lowest_set_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1


def best_fit_decreasing(lengths: Sequence[int], capacity: int) -> list[list[int]]:
    """Assign each item, longest first, to the fullest bin that can fit it."""
    bins: list[list[int]] = []
    bins_by_free_space: dict[int, list[list[int]]] = defaultdict(list)
    free_space_mask = 0
    for item in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        length = lengths[item]
        if free_space_mask >> length:
            free_space = length + _lowest_set_bit(free_space_mask >> length)
            best_bin = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        else:
            free_space, best_bin = capacity, []
            bins.append(best_bin)
        best_bin.append(item)
        bins_by_free_space[free_space - length].append(best_bin)
        free_space_mask |= 1 << (free_space - length)
    return bins


class _SwapCandidateIndex:
    """Index of the ``count``-item subsets that queued bins can swap out, keyed by total length."""

    def __init__(self, lengths: Sequence[int], count: int):
        self.lengths, self.count = lengths, count
        self.by_length: dict[int, dict[int, tuple]] = defaultdict(dict)
        self.by_bin: dict[int, dict[int, tuple]] = {}
        self.available = 0

    def add(self, bin_id: int, items: list[int]) -> None:
        items_by_length = defaultdict(list)
        for item in items:
            items_by_length[self.lengths[item]].append(item)
        representatives = [
            item for group in items_by_length.values() for item in group[: self.count]
        ]
        self.by_bin[bin_id] = {
            sum(self.lengths[item] for item in candidate): candidate
            for candidate in combinations(representatives, self.count)
        }
        for length, candidate in self.by_bin[bin_id].items():
            self.by_length[length][bin_id] = candidate
            self.available |= 1 << length

    def withdraw(self, bin_id: int) -> dict[int, tuple]:
        candidates = self.by_bin.pop(bin_id)
        for length in candidates:
            del self.by_length[length][bin_id]
            if not self.by_length[length]:
                self.available ^= 1 << length
        return candidates

    def best_gain(self, outgoing_length: int, free_space: int) -> int:
        """Return the largest gain over ``outgoing_length`` that fits in ``free_space``, or 0."""
        return (
            (self.available >> (outgoing_length + 1)) & ((1 << free_space) - 1)
        ).bit_length()


def _run_local_search_pass(
    bins: list[list[int]], lengths: Sequence[int], capacity: int
) -> bool:
    """Fill each underfull bin, fullest first, by swapping items with bins that are no fuller.

    The fuller bin always gains length, so every swap increases the sum of squared bin loads.
    """
    singles = _SwapCandidateIndex(lengths, 1)
    pairs = _SwapCandidateIndex(lengths, 2)
    free_space = [capacity - sum(lengths[item] for item in items) for items in bins]
    queue: list[tuple[int, int]] = []

    def enqueue(bin_id: int) -> None:
        if bins[bin_id] and free_space[bin_id]:
            singles.add(bin_id, bins[bin_id])
            pairs.add(bin_id, bins[bin_id])
            heapq.heappush(queue, (free_space[bin_id], bin_id))

    for bin_id in range(len(bins)):
        enqueue(bin_id)
    improved = False
    while queue:
        queued_free_space, target = heapq.heappop(queue)
        if queued_free_space != free_space[target] or target not in singles.by_bin:
            continue
        target_singles = singles.withdraw(target)
        target_pairs = pairs.withdraw(target)
        swap_types = (
            ({0: ()}, singles),
            (target_singles, singles),
            (target_pairs, singles),
            (target_singles, pairs),
        )
        swaps = (
            (index.best_gain(length, free_space[target]), length, outgoing, index)
            for target_candidates, index in swap_types
            for length, outgoing in target_candidates.items()
        )
        gain, length, outgoing, index = max(swaps, key=lambda swap: swap[0])
        if not gain:
            continue
        source, incoming = next(reversed(index.by_length[length + gain].items()))
        singles.withdraw(source)
        pairs.withdraw(source)
        bins[target] = [item for item in bins[target] if item not in outgoing] + list(
            incoming
        )
        bins[source] = [item for item in bins[source] if item not in incoming] + list(
            outgoing
        )
        free_space[target] -= gain
        free_space[source] += gain
        enqueue(target)
        enqueue(source)
        improved = True
    return improved


def improve_packing(
    bins: list[list[int]], lengths: Sequence[int], capacity: int
) -> list[list[int]]:
    """Apply moves and one-for-one or two-for-one swaps that increase the sum of squared bin loads.

    This concentrates free space in the emptiest bins, which are removed once empty. The search
    stops when no improving swap remains or the bin count reaches the total-length lower bound.
    """
    bins, min_bins = list(bins), -(-sum(lengths) // capacity)
    while len(bins) > min_bins and _run_local_search_pass(bins, lengths, capacity):
        bins = [items for items in bins if items]
    return bins
