"""Test that shared models trained on binned blocks match MLlib without needing its caches."""

import numpy as np
import pytest
from pyspark.ml.regression import GBTRegressor

from hourcast.config import Boosting
from hourcast.models import histograms
from hourcast.models.fit_cache import FIT_CACHE_SETTING
from hourcast.models.inputs import Inputs
from hourcast.models.shared import UNPACKED_LIMIT_SETTING, SharedModel

INPUTS = Inputs((1,), ("x", "hour", "flat"))
BOOSTING = Boosting(trees=4, depth=3, learning_rate=0.4, bins=16, min_leaf_rows=60)


@pytest.fixture
def samples(spark):
    return spark.range(3000, numPartitions=3).selectExpr(
        "id % 7 AS series_id",
        "id AS row_idx",
        "if(id % 5 = 0, 2L, 1L) AS first_fold",
        "timestamp_ntz'2021-01-01' + make_dt_interval(0, int(id % 24)) AS ts",
        "sin(id) AS lag_1_y",
        "if(id % 11 = 0, NULL, cos(id * id)) AS x",
        "1D AS flat",
        "100 + 3 * sin(id) * cos(id * id) + id % 24 / 8 + sin(7 * id) AS y",
    )


def test_block_training_matches_mllib(samples, configure, monkeypatch):
    (expected,) = SharedModel.fit_grid(samples, INPUTS, [1], [BOOSTING])[0]
    configure(UNPACKED_LIMIT_SETTING, 100)
    monkeypatch.setattr(GBTRegressor, "fit", None)
    monkeypatch.setattr(histograms, "_CHAINED_TREES", 3)
    empty_model, fold1_model, fold2_model = SharedModel.fit_grid(
        samples, INPUTS, [0, 1, 2], [BOOSTING]
    )[0]
    assert empty_model.trees is None
    assert fold1_model.trees.totalNumNodes == expected.trees.totalNumNodes
    np.testing.assert_allclose(
        fold1_model.importances(4), expected.importances(4), atol=1e-9
    )
    errors = [
        model.staged_errors(samples, INPUTS)
        for model in (expected, fold1_model, fold2_model)
    ]
    np.testing.assert_allclose(errors[1], errors[0], rtol=1e-9)
    assert errors[2] != errors[1] and errors[2][-1][1] < errors[2][0][1]


def test_block_trained_model_is_cached_and_reloaded(
    samples, configure, monkeypatch, tmp_path
):
    configure(UNPACKED_LIMIT_SETTING, 100)
    configure(FIT_CACHE_SETTING, str(tmp_path))
    stump = Boosting(trees=1, depth=1)
    fitted_model = SharedModel.fit_one(samples, INPUTS, stump)
    monkeypatch.setattr(histograms.BinnedSamples, "_grow", None)
    cached_model = SharedModel.fit_one(samples, INPUTS, stump)
    assert cached_model.trees.toDebugString == fitted_model.trees.toDebugString
