"""Forecast diagnostics: feature importance, training curves, model inputs and accuracy."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from hourcast.config import DAY_AHEAD_HOURS, FIVE_DAY_HOURS, ForecastSettings
from hourcast.models.store import ModelStore
from hourcast.operators.folds import fold_scores
from hourcast.operators.sets import union_with_label
from hourcast.operators.time_features import with_time_features
from hourcast.plans.baselines.rules import (
    YESTERDAY_LAG_COLUMN,
    backtest_rule,
    score_forecast,
)
from hourcast.plans.features.frame import feature_columns
from hourcast.plans.forecasts.design import DesignMatrix, build_recipe
from hourcast.plans.forecasts.runs import backtest_boosted_trees, run_forecast
from hourcast.sources.feeds import PRICE_KEY
from hourcast.sources.files import save_log
from hourcast.sources.market import Market
from hourcast.sources.releases import publish
from hourcast.workspace import Scratch, resolve_output_folder


def fit_boosted_trees(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: ForecastSettings = ForecastSettings(),
) -> DataFrame:
    """Fit and save each series' fold models, and return their split counts per feature."""
    training_config = build_recipe(settings.with_boosting(shared=False))
    market = Market(spark, data_dir, settings.period)
    store = ModelStore(spark, f"{resolve_output_folder(spark, out_dir)}/models")
    with Scratch(spark) as scratch:
        design = DesignMatrix.build(market, settings, scratch, with_future=False)
        store.train(training_config, design.observed, scratch)
    models = store.load(training_config.inputs, training_config.log_target).models
    split_counts = {
        fold: model.split_counts(training_config.inputs)
        for fold, model in enumerate(models)
    }
    return union_with_label(split_counts, "fold").select(
        "series_id", "fold", "feature", "n_splits"
    )


def fold_training_curves(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: ForecastSettings = ForecastSettings(),
) -> DataFrame:
    """Return the training error after each tree and the validation MAPE, per series and fold.

    The errors are recorded during training, so the curves need no extra pass over the data. They
    are saved as a tab-separated log.
    """
    market = Market(spark, data_dir, settings.period)
    log_path = f"{resolve_output_folder(spark, out_dir)}/fold_training_curves"
    with Scratch(spark) as scratch:
        observed = DesignMatrix.build(
            market, settings, scratch, with_future=False
        ).observed
        ensemble = build_recipe(settings.with_boosting(shared=False)).fit(
            observed, scratch
        )
        join_keys = ["series_id", "fold"]
        scores = fold_scores(ensemble.backtest(observed), ["series_id"])
        by_fold = {
            fold: model.training_curves() for fold, model in enumerate(ensemble.models)
        }
        curves = union_with_label(by_fold, "fold").join(
            scores.selectExpr(*join_keys, "mape AS fold_mape"), join_keys
        )
        return save_log(curves, log_path)


def attach_forecast(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: ForecastSettings = ForecastSettings(),
) -> DataFrame:
    """Join predictions to the future feature rows, leaving nulls for series too short to train on."""
    market = Market(spark, data_dir, settings.period)
    with Scratch(spark) as scratch:
        design = DesignMatrix.build(market, settings, scratch)
        ensemble = build_recipe(settings).fit(design.observed, scratch)
        forecast = ensemble.forecast(design.future, settings.horizon)
        predictions = forecast.select(*PRICE_KEY, "prediction").hint("merge")
        future = design.rows.where("step > 0").join(
            predictions, list(PRICE_KEY), "left"
        )
        future_rows = with_time_features(future).selectExpr(
            *PRICE_KEY,
            "date(ts) AS day_key",
            *feature_columns(settings.features),
            "prediction",
        )
        tables = {
            "future_rows": future_rows,
            "missing_models": ensemble.missing_models(design.future),
        }
        return publish(spark, resolve_output_folder(spark, out_dir), tables)[
            "future_rows"
        ]


def cv_mean_score(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: ForecastSettings = ForecastSettings(),
) -> DataFrame:
    """Compare each series' cross-validation MAPE for boosted trees and the naive previous-day baseline."""
    market = Market(spark, data_dir, settings.period)
    tree_backtest = backtest_boosted_trees(spark, data_dir, out_dir, settings)
    naive_backtest = backtest_rule(
        market, col(YESTERDAY_LAG_COLUMN), [DAY_AHEAD_HOURS], settings.folds
    )
    naive_scores = naive_backtest.where("fold = 0").selectExpr(
        "series_id", "cv_mape AS naive_cv_mape"
    )
    scores = (
        tree_backtest.select("series_id", "cv_mape")
        .distinct()
        .join(naive_scores, "series_id", "left")
    )
    return scores.withColumn("beats_naive", expr("cv_mape < naive_cv_mape"))


def forecast_accuracy(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: ForecastSettings = ForecastSettings(),
) -> DataFrame:
    """Score the five-day boosted-tree forecast against the actual prices received later, by lead day."""
    market = Market(spark, data_dir)
    run = run_forecast(market, out_dir, replace(settings, horizon=FIVE_DAY_HOURS))
    return score_forecast(run.forecast, market.feed("price_replies").current())
