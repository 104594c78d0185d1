"""Test that each model is fitted on exactly its own samples when batches span multiple series."""

import pickle

from hourcast.models.ensemble import TrainingConfig
from hourcast.models.per_series import SeriesModels
from hourcast.workspace import Scratch
from tests.plans import capture_writes, get_plan_text
from tests.samples import FOLDS, INPUTS, make_observations


def test_each_fit_receives_its_own_samples_in_order(spark, configure, monkeypatch):
    class RecordingEstimator:
        def fit(self, x, y):
            self.labels = y.tolist()

        def predict(self, x):
            return x[:, 0]

    observations_df = make_observations(spark, 40)
    written_dfs = capture_writes(monkeypatch)
    labels = [
        row.y for row in observations_df.orderBy("series_id", "row_idx").collect()
    ]
    for batch_size in (10_000, 52, 7):
        configure("spark.sql.execution.arrow.maxRecordsPerBatch", batch_size)
        with Scratch(spark) as scratch:
            ensemble = TrainingConfig(INPUTS, FOLDS, RecordingEstimator()).fit(
                observations_df, scratch
            )
            models = SeriesModels.all_folds(ensemble.models).collect()
        assert len(models) == 40 * FOLDS.count
        for model in models:
            expected_labels = labels[60 * model.series_id :][2 : 48 + 6 * model.fold]
            assert pickle.loads(model.pickled)[0].labels == expected_labels
    plan = get_plan_text(written_dfs[-1])
    assert "MapInArrow" in plan and plan.count("Sort [") == 1
