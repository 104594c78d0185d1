"""The set of series due for retraining is computed only once."""

import pytest

from hourcast.models.ensemble import TrainingConfig
from hourcast.sources.market import Market
from hourcast.streaming.forecasts import ModelRetraining
from hourcast.workspace import Scratch
from tests.plans import get_shuffle_columns
from tests.samples import make_observations


def test_retraining_samples_are_selected_without_shuffle(spark, tmp_path, monkeypatch):
    def fake_fit(config, samples_df, scratch):
        assert get_shuffle_columns(samples_df) == [] and samples_df.count() == 300
        raise InterruptedError

    monkeypatch.setattr(TrainingConfig, "fit", fake_fit)
    job = ModelRetraining(Market(spark), tmp_path)
    with Scratch(spark) as scratch, pytest.raises(InterruptedError):
        job._contest(job.models.read(), make_observations(spark), scratch)
