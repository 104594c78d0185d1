"""Blocks of binned samples, and the task-side aggregations used to train a shared model's trees.

Features with low joint cardinality are bundled into one 16-bit code, so a sample takes about 25
bytes and a few histogram updates. Node 1 is the root; node ``i`` has children ``2i``, ``2i + 1``.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa

from hourcast.models.trees import bundle_features

_MAX_COMBINATIONS = 1024

# Feature indices, their bins for each combination, and each row's combination code.
Bundle = tuple[list[int], np.ndarray, np.ndarray]
# Feature bundles, labels, and the number of training rows per fold.
Block = tuple[list[Bundle], np.ndarray, np.ndarray]
# Feature bundles and per-fold residuals.
Progress = tuple[list[Bundle], list[np.ndarray]]
# Maps each internal node to its split feature and the last bin that goes to the left child.
Splits = Mapping[int, tuple[int, int]]
# A tree's splits and each leaf's contribution to the prediction.
Step = tuple[Splits, Mapping[int, float]]


def packed(
    edges: Sequence[np.ndarray],
    folds: Sequence[int],
    size: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Pack ``features``, ``y`` and ``first_fold`` into pickled blocks of about ``size`` rows."""
    chunks, n_rows = [], 0
    for batch in filter(len, batches):
        x = batch["features"].flatten().to_numpy().reshape(len(batch), -1)
        binned = np.empty(x.shape[::-1], np.min_scalar_type(max(map(len, edges))))
        for feature, column in enumerate(x.T):
            binned[feature] = edges[feature].searchsorted(column)
        chunks.append((binned, batch["y"].to_numpy(), batch["first_fold"].to_numpy()))
        n_rows += len(batch)
        if n_rows >= size:
            yield _block(chunks, folds)
            chunks, n_rows = [], 0
    if chunks:
        yield _block(chunks, folds)


def _block(
    chunks: Sequence[tuple[np.ndarray, ...]], folds: Sequence[int]
) -> pa.RecordBatch:
    """Build a block sorted by ``first_fold``, so each fold's training rows form a prefix."""
    binned, y, first_fold = (np.concatenate(arrays, axis=-1) for arrays in zip(*chunks))
    order = first_fold.argsort(kind="stable")
    binned, merged = binned.take(order, axis=1), []
    for features, codes in sorted(
        bundle_features(binned.T), key=lambda bundle: bundle[1].max()
    ):
        if (
            merged
            and (merged[-1][1].max() + 1) * (codes.max() + 1) <= _MAX_COMBINATIONS
        ):
            prev_features, prev_codes = merged.pop()
            features = prev_features + features
            codes = prev_codes * (codes.max() + 1) + codes
        merged.append((features, codes))
    bundles = []
    for features, codes in merged:
        row_by_code = np.zeros(codes.max() + 1, np.intp)
        row_by_code[codes] = np.arange(len(codes))
        downcast_codes = codes.astype(np.min_scalar_type(codes.max()))
        bundles.append(
            (features, binned[np.ix_(features, row_by_code)], downcast_codes)
        )
    block = bundles, y[order], first_fold[order].searchsorted(folds, side="right")
    return pa.record_batch({"block": [pickle.dumps(block)]})


def started(block: Block) -> Progress:
    bundles, y, fold_sizes = block
    return bundles, [y[:n_rows] for n_rows in fold_sizes]


def advanced(stages: Sequence[Sequence[Step]], progress: Progress) -> Progress:
    """Return the residuals after applying more boosting stages, each with one tree per fold."""
    bundles = progress[0]
    residuals = [residual.copy() for residual in progress[1]]
    for steps in stages:
        for residual, (splits, leaf_values) in zip(residuals, steps):
            for leaf, rows in _leaf_membership(bundles, splits, len(residual)).items():
                residual[rows] -= leaf_values[leaf]
    return bundles, residuals


def left_totals(
    n_bins: Sequence[int],
    splits: Sequence[Splits],
    wanted: Sequence[tuple[int, int]],
    progress: Progress,
) -> np.ndarray:
    """Compute cumulative count and residual-sum histograms for each (fold, node) in ``wanted``."""
    bundles, residuals = progress
    folds = {fold for fold, _ in wanted}
    leaf_rows = {
        fold: _leaf_membership(bundles, splits[fold], len(residuals[fold]))
        for fold in folds
    }
    histograms = [
        np.empty((len(wanted), 2, bin_table.shape[1])) for _, bin_table, _ in bundles
    ]
    for i, (fold, node) in enumerate(wanted):
        rows = leaf_rows[fold][node]
        residual = residuals[fold]
        weights = residual if node == 1 else residual.take(rows)
        for histogram, (_, bin_table, codes) in zip(histograms, bundles):
            node_codes = (codes[: len(rows)] if node == 1 else codes.take(rows)).astype(
                np.intp
            )
            histogram[i, 0] = np.bincount(node_codes, None, bin_table.shape[1])
            histogram[i, 1] = np.bincount(node_codes, weights, bin_table.shape[1])
    by_feature = {}
    stat_ids = np.arange(2 * len(wanted))[:, None]
    for histogram, (features, bin_table, _) in zip(histograms, bundles):
        for feature, bins in zip(features, bin_table):
            flat_idx = stat_ids * n_bins[feature] + bins
            size = len(stat_ids) * n_bins[feature]
            per_bin = np.bincount(flat_idx.ravel(), histogram.ravel(), size)
            by_feature[feature] = per_bin.reshape(len(wanted), 2, -1).cumsum(axis=2)
    return np.concatenate(
        [by_feature[feature] for feature in sorted(by_feature)], axis=2
    )


def leaf_squares(stages: Sequence[Sequence[Step]], progress: Progress) -> np.ndarray:
    """Sum the squared residuals that each leaf was fitted to, ordered by tree, fold and leaf."""
    (bundles, residuals), squared_sums = advanced([], progress), []
    for steps in stages:
        for residual, (splits, leaf_values) in zip(residuals, steps):
            leaf_rows = _leaf_membership(bundles, splits, len(residual))
            for leaf, leaf_value in leaf_values.items():
                leaf_residual = residual.take(leaf_rows[leaf])
                squared_sums.append(leaf_residual @ leaf_residual)
                residual[leaf_rows[leaf]] = leaf_residual - leaf_value
    return np.array(squared_sums)


def _leaf_membership(
    bundles: Sequence[Bundle], splits: Splits, n_rows: int
) -> dict[int, np.ndarray]:
    """Route the first ``n_rows`` rows through the tree and return each leaf's row indices."""
    lookup = {
        i: (bins, codes) for ids, table, codes in bundles for i, bins in zip(ids, table)
    }
    by_node = {1: np.arange(n_rows)}
    for node, (feature, last_bin) in sorted(splits.items()):
        rows, (bins, codes) = by_node.pop(node), lookup[feature]
        is_left = (bins <= last_bin).take(codes.take(rows))
        by_node[2 * node], by_node[2 * node + 1] = rows.compress(
            is_left
        ), rows.compress(~is_left)
    return by_node
