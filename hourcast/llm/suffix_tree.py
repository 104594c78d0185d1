"""Suffix trees for constant-time longest common prefix (LCP) queries between suffixes of a text.

Each text's tree is built with Ukkonen's algorithm. The LCP of two suffixes is the path to their
lowest common ancestor, which is the shallowest node between their leaves on the tree's Euler tour
(Bender and Farach-Colton). Tours and queries are vectorised over all texts in a block.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np

from hourcast.llm import arrays


class RangeMinimumTable:
    """A sparse table: row ``k`` holds the minimum of the ``2**k`` values from each position."""

    def __init__(self, values: np.ndarray, max_width: int):
        self.table = np.empty((max_width.bit_length(), len(values)), values.dtype)
        self.table[0] = values
        for level, (prev_row, row) in enumerate(pairwise(self.table)):
            half = 1 << level
            np.minimum(prev_row[:-half], prev_row[half:], out=row[:-half])
            row[-half:] = prev_row[-half:]

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the minimum of each half-open range, which must span 1 to ``max_width`` values."""
        level = np.frexp(ends - starts)[1] - 1
        return np.minimum(
            self.table[level, starts], self.table[level, ends - (1 << level)]
        )

    def next_smaller(self, positions: np.ndarray) -> np.ndarray:
        """Return the next position with a smaller value, if it is at most ``max_width`` away.

        Otherwise the returned position is further away than that, or past the end.
        """
        values = self.table[0, positions]
        result = positions + 1
        for level in reversed(range(len(self.table))):
            result += (self.table[level].take(result, mode="clip") >= values) << level
        return result


def build_suffix_tree(text: list[int]) -> tuple[list[int], list[int], list[int]]:
    """Build the suffix tree of ``n`` symbols that end in a unique sentinel (Ukkonen's algorithm).

    Leaf ``i`` is the suffix starting at ``i``, node ``n`` is the root, and internal nodes follow.
    Returns the parent of every node and, for the root and internal nodes, the string depth and one
    suffix from the node's subtree.
    """
    n = len(text)
    parents = [n] * (n + 1)
    depths = [0]
    suffixes = [0]
    suffix_links = [0]
    children = [{}]
    node = depth = start = 0
    edges = children[0]
    for end, symbol in enumerate(text):
        pending_link = 0
        while True:
            # Suffix ``start`` is the longest without a leaf, and ``node`` lies on its path.
            length = end - start
            edge_symbol = text[start + depth]
            child = edges.get(edge_symbol)
            if child is None:
                edges[edge_symbol] = start
                if not node:
                    start += 1
                    break
                parents[start], suffix_links[pending_link], pending_link = (
                    n + node,
                    node,
                    0,
                )
            else:
                child_suffix = child
                if child > n:
                    internal = child - n
                    if depths[internal] <= length:
                        node = internal
                        depth = depths[internal]
                        edges = children[internal]
                        continue
                    child_suffix = suffixes[internal]
                next_symbol = text[child_suffix + length]
                if next_symbol == symbol:
                    suffix_links[pending_link] = node
                    break
                edges[edge_symbol] = parents[child] = parents[start] = len(parents)
                suffix_links[pending_link] = pending_link = len(depths)
                parents.append(n + node)
                depths.append(length)
                suffixes.append(start)
                suffix_links.append(0)
                children.append({next_symbol: child, symbol: start})
            start += 1
            if node:
                node = suffix_links[node]
                depth, edges = depth - 1, children[node]
    return parents, depths, suffixes


def _build_forest(
    symbols: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build one suffix tree per text and join the roots under a super-root, which is the last node.

    Returns each node's parent, depth and one suffix from its subtree. A leaf's id is the position
    of its suffix. The root of a text uses the text's sentinel as its suffix.
    """
    leaf_parents = []
    internal_parents = []
    depths = []
    suffixes = []
    internal_counts = []
    for start, end in pairwise(bounds.tolist()):
        parents, tree_depths, tree_suffixes = build_suffix_tree(
            symbols[start:end].tolist()
        )
        leaf_parents += parents[: end - start]
        internal_parents += parents[end - start :]
        depths += tree_depths
        suffixes += tree_suffixes
        internal_counts.append(len(tree_depths))

    lengths = np.diff(bounds)
    super_root = len(symbols) + len(depths)
    roots = len(symbols) + arrays.lengths_to_bounds(internal_counts)[:-1]
    offsets = np.repeat(np.tile(roots - lengths, 2), [*lengths, *internal_counts])
    parent = np.append(
        np.fromiter(leaf_parents + internal_parents, np.int64, super_root) + offsets,
        super_root,
    )
    leaves = np.arange(len(symbols))
    depth = np.concatenate([np.repeat(bounds[1:], lengths) - leaves, depths, [0]])
    suffix = np.concatenate(
        [leaves, suffixes + np.repeat(bounds[:-1], internal_counts), [0]]
    )
    parent[roots], suffix[roots] = super_root, bounds[1:] - 1
    return parent, depth, suffix


def euler_tour(parent: np.ndarray, edge_symbols: np.ndarray) -> np.ndarray:
    """Return the nodes of a tree's Euler tour, which traverses each edge down and back up.

    The last node is the root, and children are visited in ``edge_symbols`` order. Subtree sizes and
    entry times are summed by pointer jumping (1, 2, 4... levels), so deep trees need few passes.
    """
    root = len(parent) - 1
    jumps = []
    nodes = np.flatnonzero(parent != root)
    jump_target = parent.copy()
    while len(nodes):
        jumps.append((nodes, jump_target[nodes]))
        jump_target[nodes] = jump_target[jump_target[nodes]]
        nodes = nodes[jump_target[nodes] != root]

    subtree_steps = np.full(len(parent), 2)
    for nodes, ancestors in jumps:
        np.add.at(subtree_steps, ancestors, subtree_steps[nodes])
    order = np.argsort(parent[:root] << 32 | edge_symbols[:root])
    offsets = arrays.lengths_to_bounds(subtree_steps[order])
    sibling_bounds = arrays.run_bounds(parent[order])
    entry_time = np.zeros(len(parent), np.int64)
    entry_time[order] = (
        1
        + offsets[:-1]
        - np.repeat(offsets[sibling_bounds[:-1]], np.diff(sibling_bounds))
    )
    for nodes, ancestors in jumps:
        entry_time[nodes] += entry_time[ancestors]

    tour = np.empty(2 * root + 1, np.int64)
    tour[entry_time] = np.arange(len(parent))
    tour[(entry_time + subtree_steps - 1)[:root]] = parent[:root]
    return tour


class SuffixTrees:
    """Suffix trees for a ragged array of non-negative symbols whose rows end in unique sentinels.

    ``rank`` gives the lexicographic order of the suffixes within each row.
    """

    def __init__(self, symbols: np.ndarray, bounds: np.ndarray):
        parent, depth, suffix = _build_forest(symbols, bounds)
        tour = euler_tour(parent, symbols[suffix + depth[parent]])
        leaf_visits = np.flatnonzero(tour < len(symbols))
        self.rank = np.empty(len(symbols), np.int32)
        self.rank[tour[leaf_visits]] = np.arange(len(symbols))
        # Queries start and end at leaves, so only the minimum depth between adjacent leaves is needed.
        min_depths = np.minimum.reduceat(depth[tour], leaf_visits).astype(np.int32)
        self._ancestors = RangeMinimumTable(min_depths, int(np.diff(bounds).max()))

    def common_lengths(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Return the LCP length of the suffixes at each pair of distinct positions in the same row."""
        first = self.rank[first]
        second = self.rank[second]
        return self._ancestors.between(
            np.minimum(first, second), np.maximum(first, second)
        )
