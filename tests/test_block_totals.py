"""Tests that memory use for block totals is linear, not quadratic, in the number of bins."""

import tracemalloc

import numpy as np

from hourcast.models import blocks


def test_left_totals_avoid_quadratic_memory():
    bin_codes = (np.arange(4000) * 7 % 1000).astype(np.uint16)
    residual = np.sin(np.arange(3000))
    bundles = [([0], np.arange(1000)[None], bin_codes)]
    splits = [{}, {1: (0, 399)}]
    requested_nodes = [(0, 1), (1, 3)]
    tracemalloc.start()
    totals = blocks.left_totals(
        [1000], splits, requested_nodes, (bundles, [residual, residual])
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 2_000_000
    for total, in_node in zip(totals, [np.full(3000, True), bin_codes[:3000] > 399]):
        goes_left = (bin_codes[:3000, None] <= np.arange(1000)) & in_node[:, None]
        np.testing.assert_allclose(
            total, [goes_left.sum(axis=0), residual @ goes_left], atol=1e-9
        )
