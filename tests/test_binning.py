"""Test that binning a series' samples sorts each feature once and preserves row counts."""

import numpy as np

from hourcast.models.trees import _BinnedFeatures


def test_bin_totals_are_exact_with_one_sort_per_feature(monkeypatch):
    idx = np.arange(200)
    x = np.column_stack(
        [np.sin(idx), idx % 24, idx % 24 > 9, idx.clip(max=40), 0 * idx]
    )
    sort_calls = []

    def record_calls(sort_fn):
        return lambda *args, **kwargs: sort_calls.append(sort_fn) or sort_fn(
            *args, **kwargs
        )

    for name in ("sort", "unique"):
        monkeypatch.setattr(np, name, record_calls(getattr(np, name)))
    binned = _BinnedFeatures(x, 32)
    assert len(sort_calls) == x.shape[1]
    left_mask = x[:, binned.input] <= binned.threshold
    totals = binned.left_totals(binned.codes, idx * 1.0)[:, 0]
    np.testing.assert_array_equal(totals, [left_mask.sum(axis=0), idx @ left_mask])


def test_same_shape_features_are_aggregated_in_one_matmul(monkeypatch):
    x = np.random.default_rng(0).random((500, 11))
    products = []
    original_matmul = np.matmul
    monkeypatch.setattr(
        np,
        "matmul",
        lambda *args, out: products.append(original_matmul(*args, out=out)),
    )
    binned = _BinnedFeatures(x, 32)
    totals = binned.left_totals(binned.codes, x[:, 0])[:, 0]
    assert len(products) == 1
    left_mask = x[:, binned.input] <= binned.threshold
    np.testing.assert_allclose(totals, [left_mask.sum(axis=0), x[:, 0] @ left_mask])
