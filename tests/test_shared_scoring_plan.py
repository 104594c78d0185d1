"""Shared-model scoring performs any shuffles before adding time features."""

from dataclasses import replace

from hourcast.config import ForecastSettings
from hourcast.models.ensemble import TrainingConfig
from hourcast.models.pipelines import Ridge
from hourcast.plans.forecasts.design import DesignMatrix, build_recipe
from hourcast.sources.market import Market
from hourcast.workspace import Scratch
from tests.plans import get_max_codegen_method_size, get_shuffle_columns
from tests.samples import FOLDS, INPUTS, BOOSTING, make_observations


def test_shared_trees_do_not_shuffle_time_features(spark):
    observed_df = make_observations(spark)
    boosting = replace(BOOSTING, trees=1, shared=True)
    with Scratch(spark) as scratch:
        backtest_df = (
            TrainingConfig(INPUTS, FOLDS, boosting)
            .fit(observed_df, scratch)
            .backtest(observed_df)
        )
        assert [
            "covariates" in columns for columns in get_shuffle_columns(backtest_df)
        ] == [False]


def test_pipeline_predicts_in_sample_without_shuffle(spark):
    observed_df = make_observations(spark)
    with Scratch(spark) as scratch:
        predictions_df = (
            TrainingConfig(INPUTS, FOLDS, Ridge())
            .fit(observed_df, scratch)
            .in_sample(observed_df)
        )
        assert get_shuffle_columns(predictions_df) == []
        assert dict(predictions_df.groupBy("fold").count().collect()) == {
            0: 5 * 46,
            1: 5 * 52,
        }


def test_pipeline_does_not_shuffle_time_features(spark):
    observed_df = make_observations(spark)
    with Scratch(spark) as scratch:
        backtest_df = (
            TrainingConfig(INPUTS, FOLDS, Ridge())
            .fit(observed_df, scratch)
            .backtest(observed_df)
        )
        assert [
            "spline_3" in columns for columns in get_shuffle_columns(backtest_df)
        ] == [False] * 2


def test_recursive_linear_forecast_stays_under_jit_method_size_limit(
    spark, odd_dir, configure
):
    settings = ForecastSettings(
        horizon=48, folds=replace(FOLDS, count=1), estimator=Ridge()
    )
    with Scratch(spark) as scratch:
        design = DesignMatrix.build(Market(spark, odd_dir), settings, scratch)
        ensemble = build_recipe(settings).fit(design.observed, scratch)
        configure("spark.sql.adaptive.enabled", False)
        assert (
            get_max_codegen_method_size(
                ensemble.forecast(design.future, settings.horizon)
            )
            < 8000
        )
