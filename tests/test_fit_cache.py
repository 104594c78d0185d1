"""Tests that a cached fit is reused if and only if refitting would produce the same trees."""

from dataclasses import replace

import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql.functions import expr, lit

from hourcast.config import Boosting
from hourcast.models.fit_cache import FIT_CACHE_SETTING, fit_cache_key, fit_once
from hourcast.models.shared import build_gbt_regressor

STUMP_BOOSTING = Boosting(trees=2, depth=1, min_leaf_rows=1)


def samples(spark, x="id", y="id * id", n_rows=40, partitions=1):
    features = array_to_vector(expr(f"array(double({x}), 1D)")).alias("features")
    return spark.range(0, n_rows, 1, partitions).select(
        features, expr(f"double({y}) AS y")
    )


@pytest.fixture
def fitted_depths(configure, monkeypatch, tmp_path):
    """Enable the fit cache and record the max depth of each fit that actually runs."""
    configure(FIT_CACHE_SETTING, str(tmp_path / "fits"))
    original_fit, depths = GBTRegressor.fit, []

    def spy_fit(estimator, df):
        depths.append(estimator.getMaxDepth())
        return original_fit(estimator, df)

    monkeypatch.setattr(GBTRegressor, "fit", spy_fit)
    return depths


def test_cache_key_changes_with_any_sample_or_parameter(spark):
    estimator = build_gbt_regressor(STUMP_BOOSTING)
    datasets = [
        samples(spark),
        samples(spark, y="if(id = 7, 49.000001, id * id)"),
        samples(spark, x="if(id = 7, 8, id)"),
        samples(spark, x="39 - id", y="(39 - id) * (39 - id)"),
        samples(spark, partitions=2),
        samples(spark, n_rows=0),
    ]
    overrides = [{"trees": 3}, {"seed": 1}, {"learning_rate": 0.5}]
    keys = [fit_cache_key(estimator, df) for df in datasets]
    keys += [
        fit_cache_key(
            build_gbt_regressor(replace(STUMP_BOOSTING, **params)), datasets[0]
        )
        for params in overrides
    ]
    assert len(set(keys)) == len(keys)
    assert (
        fit_cache_key(
            build_gbt_regressor(STUMP_BOOSTING),
            samples(spark).withColumn("note", lit(1)),
        )
        == keys[0]
    )


def test_resumed_grid_search_refits_only_the_model_that_failed_to_save(
    spark, fitted_depths
):
    df = samples(spark)
    grid = [build_gbt_regressor(replace(STUMP_BOOSTING, depth=n)) for n in (1, 2)]
    first_model = fit_once(grid[0], df)
    original_save = GBTRegressionModel.save

    def save_then_fail(model, path):
        original_save(model, path)
        raise OSError("stopped")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(GBTRegressionModel, "save", save_then_fail)
        fit_once(grid[1], df)
    resumed_models = [fit_once(estimator, df) for estimator in grid]
    assert fitted_depths == [1, 2, 2]
    assert (
        resumed_models[0].transform(df).collect() == first_model.transform(df).collect()
    )


def test_cache_is_disabled_when_setting_is_unset(spark, fitted_depths, tmp_path):
    spark.conf.unset(FIT_CACHE_SETTING)
    for _ in range(2):
        fit_once(build_gbt_regressor(STUMP_BOOSTING), samples(spark))
    assert fitted_depths == [1, 1] and not (tmp_path / "fits").exists()
