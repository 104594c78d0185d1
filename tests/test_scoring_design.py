"""Scoring-only runs compute lag features for just the tail of each series."""

from hourcast.config import ForecastSettings
from hourcast.operators.timeline import Timeline
from hourcast.plans.forecasts.design import DesignMatrix
from hourcast.sources.market import Market
from hourcast.workspace import Scratch


def test_scoring_computes_lags_only_within_lookback_window(spark, odd_dir, monkeypatch):
    market = Market(spark, odd_dir)
    settings = ForecastSettings(lags=(24, 30))
    expected = (
        DesignMatrix.lazy(market, settings)
        .rows.where("row_idx = 0 OR step > 0")
        .collect()
    )
    original_looking_back = Timeline.looking_back
    lag_input_dfs = []

    def spy_looking_back(timeline, df, *args):
        lag_input_dfs.append(df)
        return original_looking_back(timeline, df, *args)

    monkeypatch.setattr(Timeline, "looking_back", spy_looking_back)
    with Scratch(spark) as scratch:
        actual = DesignMatrix.for_scoring(market, settings, scratch).rows.collect()
    assert len(actual) == len(expected) and set(actual) == set(expected)
    assert lag_input_dfs[-1].where("row_idx BETWEEN 1 AND n_train - 31").isEmpty()
