"""Least-squares gradient boosting for a single series, run inside a Spark task.

MLlib fits one model per job rather than one per key, so this module implements Friedman's gradient
boosting (2001) on binned features in NumPy.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby, pairwise

import numpy as np

from hourcast.functions.numeric import TRAINING_FLOOR

_MAX_TRAVERSAL_NODES = 16_384
_PROBE_ROWS = 128


def fit_forest(
    x: np.ndarray,
    y: np.ndarray,
    trees: int,
    depth: int,
    learning_rate: float,
    bins: int,
    min_leaf_rows: int,
) -> dict[str, np.ndarray]:
    """Fit boosted trees and return their nodes as parallel arrays, with root indices in ``roots``.

    A row moves to ``lefts[node]``, or to ``lefts[node] + 1`` if its feature ``inputs[node]``
    exceeds ``thresholds[node]``. Leaves point to themselves. The prediction is the sum of the leaf
    ``outputs`` across trees. ``mape`` and ``rmse`` hold the training errors after each tree.
    """
    binned = _BinnedFeatures(x, bins)
    max_nodes = 2 ** (depth + 1) - 1
    splits = np.empty((trees, max_nodes), np.intp)
    outputs = np.empty((trees, max_nodes))
    residual = y - y.mean()
    mape = np.empty(trees)
    rmse = np.empty(trees)
    scale = np.maximum(np.abs(y), TRAINING_FLOOR)
    for tree in range(trees):
        splits[tree], leaf = _grow(binned, residual, depth, min_leaf_rows)
        leaf_sizes = np.maximum(np.bincount(leaf, minlength=max_nodes), 1)
        outputs[tree] = (
            learning_rate * np.bincount(leaf, residual, max_nodes) / leaf_sizes
        )
        residual -= outputs[tree, leaf]
        mape[tree], rmse[tree] = np.mean(np.abs(residual) / scale), np.sqrt(
            np.mean(residual**2)
        )
    outputs[0] += y.mean()

    is_split = binned.threshold[splits] < np.inf
    is_reachable = np.c_[
        np.ones(trees, bool), is_split[:, : max_nodes // 2].repeat(2, axis=1)
    ]
    node_ids = is_reachable.cumsum(dtype=np.int32).reshape(trees, max_nodes) - 1
    left_children = node_ids.copy()
    left_children[is_split] = node_ids[:, 1::2][is_split[:, : max_nodes // 2]]
    return {
        "roots": node_ids[:, 0],
        "lefts": left_children[is_reachable],
        "inputs": binned.input[splits[is_reachable]].astype(np.int32),
        "thresholds": binned.threshold[splits[is_reachable]],
        "outputs": outputs[is_reachable],
        "mape": mape,
        "rmse": rmse,
    }


def predict(forest: dict[str, np.ndarray], x: np.ndarray) -> np.ndarray:
    return predict_leaf_values(forest, x).sum(axis=1)


def predict_leaf_values(forest: dict[str, np.ndarray], x: np.ndarray) -> np.ndarray:
    """Return the leaf value per row and tree, traversing level by level. Roots may vary by row."""
    node = np.broadcast_to(forest["roots"], (len(x), forest["roots"].shape[-1]))
    flat_x = x.ravel()
    row_offsets = np.arange(len(x))[:, None] * x.shape[1]
    prev_node = None
    while not np.array_equal(node, prev_node):
        feature_values = flat_x.take(row_offsets + forest["inputs"].take(node))
        goes_right = feature_values > forest["thresholds"].take(node)
        node, prev_node = forest["lefts"].take(node) + goes_right, node
    return forest["outputs"].take(node)


def get_traversal_batches(n_rows: int, n_trees: int) -> list[slice]:
    """Return row slices small enough to traverse ``n_trees`` trees at once."""
    batch_size = max(_MAX_TRAVERSAL_NODES // n_trees, 1)
    return [slice(start, start + batch_size) for start in range(0, n_rows, batch_size)]


class _BinnedFeatures:
    """Samples encoded as quantile bin indices, numbered consecutively across all features.

    Features with low joint cardinality, such as those derived from the hour, are bundled.
    Histograms are built once per bundle over its combination codes, rather than once per feature.
    When several bins in a bundle split the rows identically, only the first can be selected, so
    only that ``bin`` is kept as a split candidate.
    """

    def __init__(self, x: np.ndarray, bins: int):
        columns = np.ascontiguousarray(x.T)
        self.input, self.threshold = _compute_bin_upper_edges(columns, bins)
        bin_offsets = self.input.searchsorted(np.arange(len(columns) + 1)).tolist()
        bin_ids = np.empty(columns.shape, np.min_scalar_type(bins * len(columns)))
        for feature_bins, column, (start, end) in zip(
            bin_ids, columns, pairwise(bin_offsets)
        ):
            feature_bins[:] = start + self.threshold[start:end].searchsorted(column)
        self.cells = np.ascontiguousarray(bin_ids.T)

        codes = []
        candidate_bins = []
        left_masks = []
        n_codes = 0
        for features, bundle_codes in bundle_features(bin_ids.T):
            sample_rows = np.empty(bundle_codes.max() + 1, np.intp)
            sample_rows[bundle_codes] = np.arange(len(bundle_codes))
            bundle_bins = np.bincount(features, minlength=len(bin_ids))[
                self.input
            ].nonzero()[0]
            goes_left = (
                self.cells.take(sample_rows, axis=0)[:, self.input[bundle_bins]]
                <= bundle_bins
            )
            unique_idx = (
                _first_unique_indices(goes_left.T) if len(features) > 1 else slice(None)
            )
            candidate_bins.append(bundle_bins[unique_idx])
            left_masks.append(goes_left[:, unique_idx])
            codes.append(n_codes + bundle_codes)
            n_codes += len(sample_rows)
        self.codes = np.column_stack(codes)
        self.counts = np.bincount(self.codes.ravel())
        self.places = np.argsort(np.concatenate(candidate_bins))
        self.bin = np.concatenate(candidate_bins)[self.places].astype(bin_ids.dtype)
        self.input, self.threshold = self.input[self.bin], self.threshold[self.bin]
        # Stack adjacent bundles of the same shape, such as lags, so they share one matmul call.
        mask_groups = (
            [mask.T for mask in group] for _, group in groupby(left_masks, np.shape)
        )
        self.stacks = [np.array(group, float).swapaxes(1, 2) for group in mask_groups]

    def left_totals(
        self, codes: np.ndarray, residual: np.ndarray, n_nodes: int = 1
    ) -> np.ndarray:
        """Return the cumulative row count and residual sum per node and bin, including that bin."""
        size = n_nodes * len(self.counts)
        hist = np.empty((2, size))
        hist[0] = (
            self.counts
            if codes is self.codes
            else np.bincount(codes.ravel(), None, size)
        )
        hist[1] = np.bincount(codes.ravel(), residual.repeat(codes.shape[1]), size)
        hist = hist.reshape(2 * n_nodes, -1)
        cumulative = np.empty((2 * n_nodes, len(self.places)))
        code_start = bin_start = 0
        for goes_left in self.stacks:
            n_bundles, n_codes, n_bins = goes_left.shape
            stack_hist = hist[:, code_start : code_start + n_bundles * n_codes].reshape(
                -1, n_bundles, n_codes
            )
            out = cumulative[:, bin_start : bin_start + n_bundles * n_bins].reshape(
                -1, n_bundles, n_bins
            )
            np.matmul(stack_hist.swapaxes(0, 1), goes_left, out=out.swapaxes(0, 1))
            code_start = code_start + n_bundles * n_codes
            bin_start = bin_start + n_bundles * n_bins
        return cumulative.take(self.places, axis=1).reshape(2, n_nodes, -1)


def _first_unique_indices(rows: np.ndarray) -> list[int]:
    first_indices: dict[bytes, int] = {}
    for i, row in enumerate(rows):
        first_indices.setdefault(row.tobytes(), i)
    return list(first_indices.values())


def _compute_bin_upper_edges(
    columns: np.ndarray, bins: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each bin's feature index and upper edge.

    Low-cardinality features get one bin per distinct value; the rest are split at quantiles.
    """
    sorted_values = np.array([np.sort(column) for column in columns])
    n_rows = columns.shape[1]
    is_bin_end = np.ones(sorted_values.shape, bool)
    is_bin_end[:, :-1] = sorted_values[:, 1:] > sorted_values[:, :-1]
    bin_ends = np.flatnonzero(is_bin_end)
    offsets = bin_ends.searchsorted(np.arange(len(sorted_values) + 1) * n_rows)
    high_cardinality = np.flatnonzero(np.diff(offsets) > bins)
    quantiles = bin_ends.searchsorted(
        high_cardinality[:, None] * n_rows + np.arange(1, bins) * n_rows // bins
    )
    is_bin_end[high_cardinality, :-1] = False
    is_bin_end.put(
        bin_ends.take(np.minimum(quantiles, offsets[high_cardinality + 1, None] - 2)),
        True,
    )
    bin_ends = np.flatnonzero(is_bin_end)
    features, ranks = np.divmod(bin_ends, n_rows)
    edges = np.full(len(bin_ends), np.inf)
    is_inner = ranks < n_rows - 1
    edges[is_inner] = (
        sorted_values.take(bin_ends[is_inner]) / 2
        + sorted_values.take(bin_ends[is_inner] + 1) / 2
    )
    return features, edges


def bundle_features(bin_ids: np.ndarray) -> list[tuple[list[int], np.ndarray]]:
    """Bundle features and return each bundle's feature indices and per-row combination codes.

    A feature joins a bundle if that does not increase the total histogram size. A small row sample
    usually rules a bundle out, so all rows are counted only for the remaining candidates.
    """
    bundles: list[tuple[list[int], np.ndarray]] = []
    probe_rows = np.linspace(
        0, len(bin_ids) - 1, min(len(bin_ids), _PROBE_ROWS)
    ).astype(np.intp)
    probe_codes = np.empty((bin_ids.shape[1], len(probe_rows)), int)
    cardinalities = np.empty(bin_ids.shape[1], int)

    def iter_candidate_bundles(probe_bins: np.ndarray, n_bins: int) -> Iterator[int]:
        if bundles:
            yield (last := len(bundles) - 1)
            joint_codes = (probe_codes[:last] * n_bins + probe_bins).astype(np.uint16)
            joint_codes.sort(axis=1)
            n_changes = (joint_codes[:, 1:] != joint_codes[:, :-1]).sum(axis=1)
            yield from (n_changes < cardinalities[:last] + n_bins).nonzero()[0][::-1]

    for feature_idx, column in enumerate(bin_ids.T):
        dense_ranks = (np.bincount(column) > 0).cumsum()
        column, n_bins = (dense_ranks - 1).take(column), int(dense_ranks[-1])
        for bundle_idx in iter_candidate_bundles(column.take(probe_rows), n_bins):
            features, codes = bundles[bundle_idx]
            joint_codes = codes * n_bins + column
            counts = np.bincount(joint_codes)
            if (cardinality := np.count_nonzero(counts)) <= len(
                counts
            ) // n_bins + n_bins:
                features.append(feature_idx)
                if cardinality > cardinalities[bundle_idx]:
                    codes[:] = ((counts > 0).cumsum() - 1).take(joint_codes)
                    probe_codes[bundle_idx], cardinalities[bundle_idx] = (
                        codes.take(probe_rows),
                        cardinality,
                    )
                break
        else:
            probe_codes[len(bundles)], cardinalities[len(bundles)] = (
                column.take(probe_rows),
                n_bins,
            )
            bundles.append(([feature_idx], column))
    return bundles


def _grow(
    binned: _BinnedFeatures, residual: np.ndarray, depth: int, min_leaf_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Grow a tree level by level and return each node's split bin and each row's leaf.

    Node ``i`` has children ``2i + 1`` and ``2i + 2``. A bin with an infinite upper edge is the
    sentinel for no split.
    """
    bin_ids = binned.cells
    top_bin = binned.threshold.argmax()
    row_offsets = np.arange(0, bin_ids.size, bin_ids.shape[1])
    splits = np.full(2 ** (depth + 1) - 1, top_bin)
    node = np.zeros(len(bin_ids), np.intp)
    active_nodes = [0]
    totals = binned.left_totals(binned.codes, residual)
    gain_tolerance = 1e-18 * (residual @ residual)
    left_child = np.arange(len(splits))
    for level in range(depth if len(bin_ids) >= 2 * min_leaf_rows else 0):
        left_n, left_sum = totals[0], totals[1]
        node_n = left_n[:, top_bin, None]
        node_sum = left_sum[:, top_bin, None]
        size_product = node_n - left_n
        size_product *= left_n
        np.putmask(
            size_product,
            size_product < min_leaf_rows * (node_n - min_leaf_rows),
            np.inf,
        )
        gain = left_n * (node_sum / node_n)
        gain -= left_sum
        gain *= gain
        gain /= size_product
        # Histogram subtraction: scan only the smaller child and derive its sibling from the parent.
        parent_slots, smaller_children, larger_children, splittable_idx = [], [], [], []
        for slot, (parent, best_bin) in enumerate(
            zip(active_nodes, gain.argmax(axis=1).tolist())
        ):
            if gain.item(slot, best_bin) > gain_tolerance:
                splits[parent], left_child[parent] = best_bin, 2 * parent + 1
                n = node_n.item(slot)
                n_left = left_n.item(slot, best_bin)
                if max(n_left, n - n_left) >= 2 * min_leaf_rows:
                    if min(n_left, n - n_left) >= 2 * min_leaf_rows:
                        splittable_idx.append(len(parent_slots))
                    parent_slots.append(slot)
                    smaller_children.append(2 * parent + 1 + (2 * n_left > n))
                    larger_children.append(2 * parent + 2 - (2 * n_left > n))
        row_bins = bin_ids.take(row_offsets + binned.input.take(splits).take(node))
        node = left_child.take(node) + (row_bins > binned.bin.take(splits).take(node))
        if level + 1 == depth or not parent_slots:
            break
        offsets = np.full(len(splits), -1)
        offsets.put(smaller_children, np.arange(len(parent_slots)) * len(binned.counts))
        offsets = offsets.take(node)
        rows = (offsets >= 0).nonzero()[0]
        node_codes = binned.codes.take(rows, axis=0)
        node_codes += (
            offsets.take(rows).repeat(node_codes.shape[1]).reshape(node_codes.shape)
        )
        smaller_totals = binned.left_totals(
            node_codes, residual.take(rows), len(parent_slots)
        )
        active_nodes = larger_children + [smaller_children[i] for i in splittable_idx]
        totals = totals.take(parent_slots + splittable_idx, axis=1)
        totals[:, : len(parent_slots)] -= smaller_totals
        totals[:, len(parent_slots) :] = smaller_totals.take(splittable_idx, axis=1)
    return splits, node
