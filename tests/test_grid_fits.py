"""Tests that grid points sharing binned blocks are fitted concurrently and match separate fits."""

from dataclasses import replace
from threading import Barrier

import numpy as np

from hourcast.models.histograms import BinnedSamples
from hourcast.models.shared import UNPACKED_LIMIT_SETTING, SharedModel
from tests.samples import INPUTS, BOOSTING, make_observations


def test_fits_grid_points_concurrently(spark, configure, monkeypatch):
    configure(UNPACKED_LIMIT_SETTING, 100)
    samples_df = make_observations(spark).selectExpr("*", "0 AS first_fold")
    grid = [replace(BOOSTING, trees=2, depth=depth) for depth in (1, 2)]
    expected_models = [
        SharedModel.fit_one(samples_df, INPUTS, params) for params in grid
    ]
    original_fit = BinnedSamples.fit
    barrier = Barrier(len(grid), timeout=30)

    def fit_after_barrier(binned, estimator):
        barrier.wait()
        return original_fit(binned, estimator)

    monkeypatch.setattr(BinnedSamples, "fit", fit_after_barrier)
    for (model,), expected in zip(
        SharedModel.fit_grid(samples_df, INPUTS, [0], grid), expected_models
    ):
        assert model.trees.totalNumNodes == expected.trees.totalNumNodes
        np.testing.assert_allclose(
            model.importances(4), expected.importances(4), atol=1e-9
        )
