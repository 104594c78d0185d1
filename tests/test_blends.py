"""Tests for estimator blending: optimal weights, no look-ahead, and publishing as a single run."""

from dataclasses import replace
from itertools import product

import numpy as np
import pytest

from hourcast import Market, cli
from hourcast.config import TRIAL_SETTINGS, Folds
from hourcast.operators.blending import Blend, solve_simplex_weights
from hourcast.plans.forecasts.runs import run_forecast
from hourcast.sources.releases import ReleaseStore
from hourcast.workspace import create_small_dataframe
from tests.compare import get_current_folders, local, published

BACKTEST_SCHEMA = (
    "estimator string, series_id long, fold int, ts int, y double, prediction double"
)


def test_simplex_weights_are_at_least_as_good_as_grid_search():
    rng = np.random.default_rng(5)
    errors = rng.normal(size=(200, 12, 3)) @ rng.normal(1, 1, size=(200, 3, 3))
    products = errors.transpose(0, 2, 1) @ errors
    shrunk = products * (0.9 + 0.1 * np.eye(3))
    grid = np.array(
        [(a, b, 80 - a - b) for a, b in product(range(81), repeat=2) if a + b <= 80]
    )
    weights = solve_simplex_weights(products, 0.1)
    assert (
        (weights >= 0).all()
        and (weights == 0).any()
        and np.allclose(weights.sum(axis=1), 1)
    )
    min_grid_loss = np.einsum("gi,nij,gj->ng", grid / 80, shrunk, grid / 80).min(axis=1)
    assert (
        np.einsum("ni,nij,nj->n", weights, shrunk, weights) <= min_grid_loss + 1e-9
    ).all()


@pytest.mark.parametrize(
    "products, shrinkage, expected",
    [
        ([[1, 2], [2, 4]], 1, [0.8, 0.2]),
        ([[1, 2], [2, 4]], 0.25, [1, 0]),
        ([[9, 9], [9, 9]], 0.01, [0.5, 0.5]),
        ([[3, 0], [0, 0]], 0.25, [0, 1]),
        ([[0, 0], [0, 0]], 0.25, [0.5, 0.5]),
        ([[1e-200, 0], [0, 1e200]], 0.25, [1, 0]),
    ],
)
def test_simplex_weights_match_hand_computed_values(products, shrinkage, expected):
    assert solve_simplex_weights(np.array([products], float), shrinkage)[
        0
    ] == pytest.approx(expected)


def test_blend_weights_use_only_earlier_folds(spark):
    records = [
        (1, 0, 0, 10.0, 11.0, 12.0),
        (1, 0, 1, None, 90.0, 10.0),
        (1, 1, 2, 10.0, 12.0, 9.0),
        (1, 1, 3, 10.0, None, 70.0),
        (2, 0, 0, None, 1.0, 3.0),
        (2, 1, 1, 4.0, 4.0, 6.0),
    ]
    rows = [
        (name, *record[:4], pred)
        for record in records
        for name, pred in zip("ab", record[4:])
    ]
    blend = Blend(("a", "b"), shrinkage=1)
    backtest_df = blend.gathered(
        create_small_dataframe(spark, rows, BACKTEST_SCHEMA), ["fold", "ts", "y"]
    )
    weights_df = blend.weights(backtest_df)
    weights_a = local(
        blend.listed(weights_df).where("estimator = 'a'"), "series_id", "fold"
    )
    assert list(weights_a.fold) == [1, 2, 1, 2] and list(weights_a.n_errors) == [
        1,
        2,
        0,
        1,
    ]
    assert list(weights_a.weight) == pytest.approx([0.8, 0.5, 0.5, 1])
    blended = local(blend.blended(backtest_df, weights_df), "series_id", "ts")
    assert list(blended.prediction) == pytest.approx([11.5, 50, 11.4, 70, 2, 5])
    assert blend.weights(backtest_df.limit(0)).count() == 0


@pytest.mark.parametrize(
    "members, shrinkage", [("", 1), ("aa", 1), ("abcdefghijk", 1), ("ab", 0)]
)
def test_rejects_invalid_blend_config(members, shrinkage):
    with pytest.raises(ValueError):
        Blend(tuple(members), shrinkage)


def test_blend_outputs_are_published_and_versioned_with_forecast(
    spark, odd_dir, tmp_path
):
    options = "--trees 3 --learning-rate 0.3 --folds 2 --blend-with linear --band 80"
    cli.main(f"forecast --data {odd_dir} --out {tmp_path} {options}".split(), spark)
    forecast = published(tmp_path, "forecast")
    backtest = published(tmp_path, "backtest")
    coverage = published(tmp_path, "coverage")
    weights = published(tmp_path, "weights")
    assert len(forecast) == coverage.n_forecast.sum() > 0
    assert (forecast.lower <= forecast.upper).equals(forecast.n_errors >= 9)

    member_columns = ["pred_main", "pred_linear"]
    final_weights = (
        weights.query("fold == 2").set_index(["series_id", "estimator"]).weight
    )
    for series_id, rows in forecast.groupby("series_id"):
        series_backtest = backtest[backtest.series_id == series_id].dropna()
        errors = (
            series_backtest[member_columns].to_numpy()
            - series_backtest[["y"]].to_numpy()
        )
        expected = solve_simplex_weights((errors.T @ errors)[None], Blend.shrinkage)[0]
        np.testing.assert_allclose(
            final_weights[series_id][["main", "linear"]], expected, atol=1e-9
        )
        np.testing.assert_allclose(
            rows.prediction, rows[member_columns] @ expected, atol=1e-6
        )

    unblended_settings = replace(
        TRIAL_SETTINGS.with_boosting(trees=1), folds=Folds(1, 24)
    )
    run_forecast(Market(spark, odd_dir), tmp_path, unblended_settings)
    assert not {"models", "weights"} & set(get_current_folders(tmp_path))
    ReleaseStore(spark, tmp_path).roll_back(1)
    assert {"models", "weights"} <= set(get_current_folders(tmp_path))
