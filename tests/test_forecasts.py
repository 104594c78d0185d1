"""Tests for tree-based forecasts: output rows, held-out accuracy and data leakage."""

from dataclasses import replace
from datetime import date
from inspect import signature
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark import TaskContext

from hourcast import Market, catalog
from hourcast.config import TRIAL_SETTINGS, Folds
from hourcast.models.ensemble import Ensemble, TrainingConfig
from hourcast.plans.forecasts import runs, skill
from tests import markets
from tests.compare import get_current_files, local, published, run_named_statement

KEY_COLUMNS = ["series_id", "ts"]
FOLD_COLUMNS = ["pred_fold_0", "pred_fold_1", "pred_fold_2"]
SHARED_MODEL_CONFIG = TRIAL_SETTINGS.with_boosting(shared=True, trees=3)


def assert_is_useful_forecast(forecast, data_dir, horizon=24, reserved_rows=1096):
    """Assert the forecast covers exactly the long series' horizon and beats the historical mean."""
    frame = run_named_statement("frame_rows", data_dir)
    expected = frame.query(
        f"0 < step <= {horizon} and n > {reserved_rows}"
    ).sort_values(KEY_COLUMNS)
    assert (
        forecast[[*KEY_COLUMNS, "step"]].values.tolist()
        == expected[[*KEY_COLUMNS, "step"]].values.tolist()
    )
    assert np.isfinite(forecast.filter(regex="fold|prediction")).all(axis=None)
    scored = forecast.merge(
        run_named_statement("load_price_replies", data_dir), on=KEY_COLUMNS
    ).dropna(subset="y")
    historical_mean = scored.series_id.map(frame.groupby("series_id").y.mean())
    assert (scored.y - scored.prediction).abs().mean() < (
        scored.y - historical_mean
    ).abs().mean()


def make_market_with_changed_prices(first_hour):
    """Return the faulty market's tables with all prices from ``first_hour`` onward replaced."""
    tables = markets.make_faulty_market()
    cutoff = markets.text(first_hour, "")
    tables["price_ticks"] = [
        (
            tick_id,
            series_id,
            time,
            9999.0 if (time or "") >= cutoff else price,
            fetched_at,
        )
        for tick_id, series_id, time, price, fetched_at in tables["price_ticks"]
    ]
    return tables


@pytest.fixture(scope="module")
def day_ahead(spark, odd_dir):
    return runs.run_forecast(Market(spark, odd_dir), settings=TRIAL_SETTINGS)


@pytest.fixture(scope="module")
def backtest(spark, odd_dir):
    return local(
        runs.backtest_boosted_trees(spark, odd_dir, settings=TRIAL_SETTINGS),
        *KEY_COLUMNS,
    )


def test_day_ahead_forecast_averages_backtested_models(day_ahead, backtest, odd_dir):
    forecast = local(day_ahead.forecast, *KEY_COLUMNS)
    assert_is_useful_forecast(forecast, odd_dir)
    np.testing.assert_allclose(forecast.prediction, forecast[FOLD_COLUMNS].mean(axis=1))
    scores = forecast.series_id.map(backtest.groupby("series_id").cv_mape.first())
    np.testing.assert_allclose(forecast.cv_mape, scores)
    np.testing.assert_allclose(forecast.query("series_id == 3").prediction, 123.45)


def test_run_reports_fold_scores_and_series_diagnostics(day_ahead):
    assert day_ahead.fold_scores.count() == 4 * 3
    short_series = {
        row.series_id: row.n_train for row in day_ahead.short_series.collect()
    }
    assert short_series == {-6: 408, 4: 0, 5: 0, 8: 1, 10: 0}
    late_series = {
        row.series_id: row.hours_behind for row in day_ahead.late_series.collect()
    }
    assert late_series == {2: 30, 4: 1824, -6: 1392, 8: 947}
    missing_models = sorted(day_ahead.missing_models.collect())
    assert missing_models == [(markets.UNPRICED_SERIES, fold) for fold in range(3)]


def test_forecast_is_unaffected_by_task_retries_and_row_order(
    spark, odd_dir, day_ahead
):
    def fail_first_attempts(batches):
        task = TaskContext.get()
        if task.partitionId() == 1 and task.attemptNumber() == 0:
            raise ConnectionError("executor lost, as made up for the test")
        yield from batches

    ticks_df = Market(spark, odd_dir).raw("price_ticks").repartition(3, "price")
    flaky_df = ticks_df.mapInArrow(fail_first_attempts, ticks_df.schema)
    run = runs.run_forecast(
        Market(spark, odd_dir, price_ticks=flaky_df), settings=TRIAL_SETTINGS
    )
    pd.testing.assert_frame_equal(
        local(run.forecast, *KEY_COLUMNS), local(day_ahead.forecast, *KEY_COLUMNS)
    )


def test_five_day_forecast_matches_day_ahead_on_first_day(spark, odd_dir, day_ahead):
    forecast = local(
        runs.forecast_five_days(spark, odd_dir, settings=TRIAL_SETTINGS), *KEY_COLUMNS
    )
    assert_is_useful_forecast(forecast, odd_dir, horizon=120)
    first_day = forecast.query("step <= 24").reset_index(drop=True)
    pd.testing.assert_frame_equal(first_day, local(day_ahead.forecast, *KEY_COLUMNS))


def test_long_validation_requires_longer_series_and_excludes_day_parts(
    spark, odd_dir, monkeypatch
):
    original_fit, configs = TrainingConfig.fit, []
    monkeypatch.setattr(
        TrainingConfig,
        "fit",
        lambda self, *args: configs.append(self) or original_fit(self, *args),
    )
    forecast = local(
        runs.forecast_long_validation(spark, odd_dir, settings=TRIAL_SETTINGS),
        *KEY_COLUMNS,
    )
    assert_is_useful_forecast(forecast, odd_dir, reserved_rows=1384)
    (config,) = configs
    assert (len(config.inputs.names), config.folds) == (42, Folds(3, 120))
    assert "is_morning" not in config.inputs.names


def test_series_without_zone_feeds_are_still_forecast(spark, odd_dir):
    forecast_df = runs.forecast_all_covariates(spark, odd_dir, settings=TRIAL_SETTINGS)
    assert_is_useful_forecast(local(forecast_df, *KEY_COLUMNS), odd_dir)


def test_weather_features_reduce_error_for_weather_driven_prices(spark, tmp_path):
    temperature = np.random.default_rng(0).uniform(-10, 10, 424)
    prices = 200 - 8 * temperature
    tables = markets.make_faulty_market() | {
        "price_ticks": markets.make_ticks(1, dict(enumerate(prices[:400]))),
        "weather_obs": [
            (hour, 41.0, 29.0, markets.at(hour - 3), degrees, None, markets.at(0))
            for hour, degrees in enumerate(temperature)
        ],
    }
    data_dir = markets.write(tmp_path, tables)
    settings = replace(TRIAL_SETTINGS, lags=(24,))
    errors_without_weather, errors_with_weather = (
        local(job(spark, data_dir, settings=settings), "ts").prediction - prices[400:]
        for job in (runs.forecast_day_ahead, runs.forecast_all_covariates)
    )
    assert errors_with_weather.abs().mean() < errors_without_weather.abs().mean() / 5


def test_period_forecast_uses_common_origin_and_ignores_out_of_range_data(
    spark, odd_dir, tmp_path
):
    origin = markets.at(markets.HOURS - 7)
    start = date(2021, 1, 9)
    tables = make_market_with_changed_prices(markets.HOURS - 6)
    tables["price_ticks"].append(
        (10**6, 1, markets.text(191), 9999.0, markets.at(9999))
    )
    forecast, perturbed_forecast = (
        local(
            runs.forecast_for_period(
                spark, data_dir, tmp_path, TRIAL_SETTINGS, start, origin
            ),
            *KEY_COLUMNS,
        )
        for data_dir in (odd_dir, markets.write(tmp_path / "changed", tables))
    )
    pd.testing.assert_frame_equal(forecast, perturbed_forecast)
    assert (forecast.ts - pd.to_timedelta(forecast.step, "h") == origin).all()
    per_series = forecast.groupby("series_id").first()
    assert per_series.hours_behind.to_dict() == {1: 0, 2: 24, 3: 0, 7: 0}
    assert per_series.n_train[1] == markets.HOURS - 6 - 24 * (8 + 2 + 1)
    first_series = forecast.query("series_id == 1")
    true_prices = [
        markets.true_price(1, markets.HOURS - 7 + step) for step in first_series.step
    ]
    assert np.abs(first_series.prediction - true_prices).mean() < 15
    assert set(published(tmp_path, "late_series").series_id) == {2, -6, 8}


def test_failed_write_leaves_previous_run_intact(
    spark, odd_dir, day_ahead, monkeypatch
):
    output_dir = Path(
        day_ahead.forecast.inputFiles()[0].removeprefix("file://")
    ).parents[3]
    files_before = get_current_files(output_dir)
    failing_df = spark.sql(
        "SELECT int(raise_error('disk full, made up for the test')) AS fold"
    )
    monkeypatch.setattr(Ensemble, "missing_models", lambda *_: failing_df)
    with pytest.raises(Exception, match="disk full"):
        runs.run_forecast(
            Market(spark, odd_dir), output_dir, TRIAL_SETTINGS.with_boosting(trees=1)
        )
    assert get_current_files(output_dir) == files_before


def test_all_jobs_default_to_1000_trees():
    jobs = [*catalog.discover_jobs().values(), runs.run_forecast, runs.train_models]
    settings_params = [signature(job).parameters.get("settings") for job in jobs]
    assert {param.default.boosting.trees for param in settings_params if param} == {
        1000
    }


def test_shared_model_forecast_replaces_previous_output(
    spark, sample_dir, odd_dir, tmp_path
):
    first_forecast = local(
        runs.forecast_day_ahead(spark, sample_dir, tmp_path, settings=TRIAL_SETTINGS),
        *KEY_COLUMNS,
    )
    assert_is_useful_forecast(first_forecast, sample_dir)
    runs.forecast_shared_models(spark, odd_dir, tmp_path, SHARED_MODEL_CONFIG)
    assert_is_useful_forecast(
        published(tmp_path, "forecast").sort_values(KEY_COLUMNS), odd_dir
    )


def test_merged_history_advances_forecast_origin(spark, odd_dir, tmp_path):
    forecast = local(
        runs.forecast_merged_history(spark, odd_dir, tmp_path, settings=TRIAL_SETTINGS),
        *KEY_COLUMNS,
    )
    hours = range(markets.HOURS + 120, markets.HOURS + 144)
    first_series = forecast.query("series_id == 1")
    assert list(first_series.ts) == [markets.at(hour) for hour in hours]
    assert (
        np.abs(
            first_series.prediction - [markets.true_price(1, h) for h in hours]
        ).mean()
        < 15
    )
    assert 11 in set(published(tmp_path, "short_series").series_id)


def test_log_target_models_skip_nonpositive_prices(spark, odd_dir):
    forecast = local(
        runs.forecast_log_target(spark, odd_dir, settings=TRIAL_SETTINGS), *KEY_COLUMNS
    )
    assert_is_useful_forecast(forecast, odd_dir)
    fold_predictions = np.exp(forecast.filter(like="log_fold"))
    np.testing.assert_allclose(forecast.prediction, fold_predictions.mean(axis=1))
    nonpositive_counts = (
        run_named_statement("frame_rows", odd_dir)
        .query("y <= 0")
        .series_id.value_counts()
    )
    assert list(forecast.n_nonpositive) == [
        nonpositive_counts.get(s, 0) for s in forecast.series_id
    ]
    assert forecast.n_nonpositive.any()


def test_saved_models_reproduce_forecast_and_report_unseen_series(
    spark, odd_dir, day_ahead, tmp_path
):
    forecast = local(
        runs.forecast_from_saved_models(spark, odd_dir, tmp_path, TRIAL_SETTINGS),
        *KEY_COLUMNS,
    )
    np.testing.assert_array_equal(forecast.prediction, forecast.prediction_before_save)
    np.testing.assert_allclose(
        forecast.prediction, local(day_ahead.forecast, *KEY_COLUMNS).prediction
    )

    tables = markets.make_faulty_market()
    tables["price_ticks"] += markets.make_ticks(
        50, dict.fromkeys(range(markets.HOURS), 80.0)
    )
    runs.score_with_models(
        spark, markets.write(tmp_path, tables), f"{tmp_path}/models", tmp_path
    )
    missing_models = published(tmp_path, "missing_models")
    assert missing_models.series_id.value_counts().to_dict() == {
        markets.UNPRICED_SERIES: 3,
        50: 3,
    }


def test_backtest_scores_validation_rows_and_beats_naive_baseline(backtest, odd_dir):
    folds = run_named_statement("expanding_folds", odd_dir).query(
        "fold_role == 'validation'"
    )
    expected = folds.merge(
        run_named_statement("frame_rows", odd_dir).query("n > 1096"), on=KEY_COLUMNS
    ).sort_values(KEY_COLUMNS)
    assert (
        backtest[[*KEY_COLUMNS, "fold"]].values.tolist()
        == expected[[*KEY_COLUMNS, "fold"]].values.tolist()
    )
    np.testing.assert_array_equal(backtest.y, expected.y)
    abs_error = (backtest.y - backtest.prediction).abs()
    relative_error = abs_error / backtest.y.abs().clip(lower=2.0**-52)
    fold_mape = relative_error.groupby([backtest.series_id, backtest.fold]).transform(
        "mean"
    )
    np.testing.assert_allclose(backtest.fold_mape, fold_mape)
    cv_mape = fold_mape.groupby(backtest.series_id).transform("mean")
    np.testing.assert_allclose(backtest.cv_mape, cv_mape)
    assert abs_error.mean() < (expected.y - expected.yesterday).abs().mean()


def test_validation_prices_do_not_leak_into_their_fold(spark, odd_dir, tmp_path):
    settings = replace(TRIAL_SETTINGS, folds=Folds(count=2, rows=48))
    perturbed_dir = markets.write(
        tmp_path, make_market_with_changed_prices(markets.HOURS - 96)
    )
    before, after = (
        local(
            runs.backtest_boosted_trees(spark, data_dir, settings=settings),
            *KEY_COLUMNS,
        )
        .query("series_id == 1")
        .groupby("fold")
        .prediction.agg(list)
        for data_dir in (odd_dir, perturbed_dir)
    )
    assert before[0] == after[0]
    assert before[1] != after[1]


def test_split_counts_report_feature_usage_per_model(spark, odd_dir):
    counts = local(skill.fit_boosted_trees(spark, odd_dir, settings=TRIAL_SETTINGS))
    per_model = counts.groupby(["series_id", "fold"]).n_splits.sum()
    assert list(per_model.index) == [
        (series, fold) for series in (1, 2, 3) for fold in range(3)
    ]
    assert per_model[[1, 2]].between(10, 10 * 63).all()
    assert list(per_model[3]) == [0, 0, 0]
    assert "dayofweek" in set(counts.feature)
    assert "quarter" not in set(counts.feature)


def test_attach_forecast_leaves_null_predictions_for_short_series(
    spark, odd_dir, day_ahead
):
    attached = local(
        skill.attach_forecast(spark, odd_dir, settings=TRIAL_SETTINGS), *KEY_COLUMNS
    )
    assert len(attached) == len(
        run_named_statement("frame_rows", odd_dir).query("0 < step <= 24")
    )
    expected = local(day_ahead.forecast, *KEY_COLUMNS).prediction
    np.testing.assert_allclose(attached.prediction.dropna(), expected)


def test_cv_mean_score_compares_trees_with_naive_baseline(spark, odd_dir, backtest):
    scores = local(
        skill.cv_mean_score(spark, odd_dir, settings=TRIAL_SETTINGS), "series_id"
    )
    scores = scores.set_index("series_id")
    naive_mape = (
        run_named_statement("backtest_naive", odd_dir)
        .groupby("series_id")
        .cv_mape.first()
    )
    np.testing.assert_allclose(
        scores.cv_mape, backtest.groupby("series_id").cv_mape.first()
    )
    np.testing.assert_allclose(scores.naive_cv_mape, naive_mape[scores.index])


def test_mae_stays_bounded_over_five_day_horizon(spark, odd_dir):
    scores = local(
        skill.forecast_accuracy(spark, odd_dir, settings=TRIAL_SETTINGS), "lead_day"
    )
    scores = scores.query("series_id == 1")
    assert list(scores.lead_day) == [1, 2, 4, 5]
    assert set(scores.n_scored) == {24}
    assert scores.mae.max() < 15
