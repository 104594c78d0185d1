"""Tests that per-series fitting skips computation that cannot affect the trees."""

import numpy as np

from hourcast.models import trees


def test_bundling_skips_pairwise_counts_for_independent_features(monkeypatch):
    bins = np.random.default_rng(0).integers(32, size=(2000, 40))
    bins[:, -1] = bins[:, 3] // 2
    calls, original_bincount = [], np.bincount
    monkeypatch.setattr(
        np, "bincount", lambda x: calls.append(x) or original_bincount(x)
    )
    bundles = [feature_indices for feature_indices, _ in trees.bundle_features(bins)]
    assert bundles == [[idx, 39] if idx == 3 else [idx] for idx in range(39)]
    assert len(calls) <= 2 * 40


def test_computes_bin_edges_for_all_features_at_once():
    x = np.arange(8.0)
    feature_indices, upper_edges = trees._compute_bin_upper_edges(
        np.array([x[::-1], x % 2, 0 * x, x.clip(max=4)]), 4
    )
    assert feature_indices.tolist() == [0, 0, 0, 0, 1, 1, 2, 3, 3, 3]
    assert upper_edges.tolist() == [
        2.5,
        4.5,
        6.5,
        np.inf,
        0.5,
        np.inf,
        np.inf,
        2.5,
        3.5,
        np.inf,
    ]


def test_deduplicates_equivalent_splits():
    hour = np.arange(240.0) % 24
    x = np.column_stack([hour, hour > 9, 2 * hour, hour % 2])
    assert trees._BinnedFeatures(x, 32).input.tolist() == [0] * 24 + [3]
    y = 5.0 * (hour > 9) + hour % 2
    forest = trees.fit_forest(x, y, 1, 2, 1, 32, 1)
    np.testing.assert_allclose(trees.predict(forest, x), y, atol=1e-9)


def test_skips_histograms_for_nodes_too_small_to_split(monkeypatch):
    x = np.arange(50.0)[:, None]
    row_counts = []
    original_left_totals = trees._BinnedFeatures.left_totals

    def spy_left_totals(binned, codes, *args):
        row_counts.append(len(codes))
        return original_left_totals(binned, codes, *args)

    monkeypatch.setattr(trees._BinnedFeatures, "left_totals", spy_left_totals)
    forest = trees.fit_forest(x, 1.0 * (x[:, 0] > 24), 1, 6, 1, 64, 20)
    assert row_counts == [50] and forest["thresholds"].tolist() == [
        24.5,
        np.inf,
        np.inf,
    ]
