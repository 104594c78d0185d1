"""Test that standard GBT pipelines use block training on large inputs and match MLlib predictions."""

import numpy as np
import pytest
from pyspark.ml.regression import GBTRegressor

from hourcast.config import Folds
from hourcast.models import histograms
from hourcast.models.ensemble import TrainingConfig
from hourcast.models.shared import UNPACKED_LIMIT_SETTING
from hourcast.models.store import ModelStore
from hourcast.workspace import Scratch
from tests.samples import INPUTS, make_observations


def test_saved_block_trained_pipelines_match_mllib(
    spark, configure, monkeypatch, tmp_path
):
    estimator = GBTRegressor(maxIter=2, maxDepth=3, minInstancesPerNode=12, seed=1)
    observations_df, config = make_observations(spark), TrainingConfig(
        INPUTS, Folds(2, 6), estimator
    )
    observations_df = observations_df.withColumn(
        "y", observations_df.y + 90 * observations_df.x.isNull().cast("int")
    )
    with Scratch(spark) as scratch:
        ensembles = [config.fit(observations_df, scratch)]
        configure(UNPACKED_LIMIT_SETTING, 100)
        monkeypatch.setattr(GBTRegressor, "fit", None)
        ensembles.append(
            ModelStore(spark, str(tmp_path)).kept(config.fit(observations_df, scratch))
        )
    results = [
        sorted(ensemble.in_sample(observations_df).collect()) for ensemble in ensembles
    ]
    np.testing.assert_allclose(
        *[[row.prediction for row in rows] for rows in results], rtol=1e-9
    )


@pytest.mark.parametrize(
    "option", [{"lossType": "absolute"}, {"subsamplingRate": 0.5}, {"weightCol": "x"}]
)
def test_unsupported_options_fall_back_to_mllib(spark, option):
    assert not histograms.supports_block_training(GBTRegressor(**option))
