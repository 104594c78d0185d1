"""Test that forecasts are joined to actual prices with a shuffle, regardless of file size."""

from hourcast.plans.baselines.rules import score_forecast
from hourcast.sources.market import Market
from tests.plans import get_plan_text


def test_actual_prices_are_not_broadcast(spark, odd_dir):
    actuals_df = Market(spark, odd_dir).feed("price_replies").current()
    forecast_df = actuals_df.selectExpr(
        "series_id", "ts", "1 AS step", "0D AS prediction"
    )
    assert "Broadcast" not in get_plan_text(score_forecast(forecast_df, actuals_df))
