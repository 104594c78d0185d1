"""Blend several estimators into one forecast, weighted per series by their backtest errors."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from hourcast.config import DAY_AHEAD_HOURS, ForecastSettings
from hourcast.operators.bands import Band
from hourcast.operators.blending import Blend
from hourcast.operators.folds import fold_scores
from hourcast.plans.forecasts.contests import (
    Estimators,
    compete,
    require_estimators,
    trees_and_linear,
)
from hourcast.plans.forecasts.gate import Gate
from hourcast.plans.forecasts.runs import ForecastRun, RunContext
from hourcast.sources.market import Market
from hourcast.workspace import Scratch


def run_blend(
    market: Market,
    estimators: Estimators,
    out_dir: str | None = None,
    settings: ForecastSettings = ForecastSettings(),
    shrinkage: float = Blend.shrinkage,
    gate: Gate | None = None,
    band: Band | None = None,
) -> ForecastRun:
    """Run the main forecast job with a weighted ensemble instead of a single estimator.

    Each member makes its own recursive forecast, output as ``pred_<name>``. Each backtest fold is
    blended with weights from earlier folds only, so ``cv_mape`` is comparable to that of a single
    estimator. The release also contains the members' ``models`` and the ``weights``.
    """
    require_estimators(estimators)
    blend = Blend(tuple(estimators), shrinkage)
    with Scratch(market.spark) as scratch:
        context = RunContext(market, out_dir, settings, scratch)
        reports, member_outputs = compete(context, estimators)
        member_backtests_df = blend.gathered(
            member_outputs["backtest"], ["fold", "ts", "y"]
        )
        member_forecasts_df = blend.gathered(member_outputs["forecast"], ["ts", "step"])
        weights_df = scratch.keep(blend.weights(member_backtests_df))
        context.draft.add("weights", blend.listed(weights_df))

        backtest_df = scratch.keep(blend.blended(member_backtests_df, weights_df))
        forecast_df = blend.blended(
            member_forecasts_df.withColumn("fold", lit(settings.folds.count)),
            weights_df,
        )
        scores_df = fold_scores(backtest_df, ["series_id"])
        cv_mape_df = scores_df.where("fold = 0").select("series_id", "cv_mape")
        outputs = {
            "forecast": forecast_df.drop("fold").join(cv_mape_df, "series_id"),
            "backtest": backtest_df,
            "fold_scores": scores_df,
            "missing_models": member_outputs["missing_models"],
        }
        return context.publish(reports, outputs, gate, band)


def forecast_blend(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: ForecastSettings = ForecastSettings(),
    estimators: Estimators | None = None,
) -> DataFrame:
    """Return the day-ahead forecast as each series' best blend of the tree and linear models."""
    members = estimators or trees_and_linear(settings)
    day_ahead_settings = replace(settings, horizon=DAY_AHEAD_HOURS)
    return run_blend(
        Market(spark, data_dir), members, out_dir, day_ahead_settings
    ).forecast
