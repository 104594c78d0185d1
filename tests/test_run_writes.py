"""A forecast run writes its backtest once."""

from hourcast.config import TRIAL_SETTINGS
from hourcast.plans.forecasts.runs import ForecastRun, run_forecast
from hourcast.sources.market import Market
from tests.plans import capture_writes


def test_backtest_is_written_directly_to_release(spark, odd_dir, tmp_path, monkeypatch):
    written_dfs = capture_writes(monkeypatch)
    run = run_forecast(
        Market(spark, odd_dir), str(tmp_path), TRIAL_SETTINGS.with_boosting(trees=1)
    )
    assert [df.columns for df in written_dfs].count(run.backtest.columns) == 1
    assert (
        ForecastRun.load(spark, str(tmp_path)).backtest.count()
        == run.backtest.count()
        > 0
    )
