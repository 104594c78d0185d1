"""Check statistical estimates and least-squares fits against pandas and NumPy references."""

import numpy as np
import pandas as pd
import pytest

from hourcast.config import FUELS, PRICE_LAGS
from hourcast.operators.correlation import (
    compute_autocorrelations,
    compute_correlation_matrix,
)
from hourcast.operators.regression import run_forward_selection
from hourcast.operators.timeline import Timeline
from hourcast.plans.analysis import correlations, lags
from hourcast.plans.baselines.persistence import approx_forecast_intervals
from hourcast.plans.ingest import quality
from hourcast.workspace import create_small_dataframe
from tests.compare import local, run_named_statement


def assert_is_quantile(estimate, values, quantile, tolerance):
    assert estimate in values
    assert (values < estimate).sum() <= (quantile + tolerance) * len(values) + 1
    assert (values <= estimate).sum() >= (quantile - tolerance) * len(values) - 1


def test_correlation_uses_complete_pairs_and_is_null_for_a_constant(spark):
    rows = [(1, 1, 0.1), (2, None, 7.0), (None, 9, 0.1), (4, 3, 0.1), (7, 4, 0.1)]
    df = create_small_dataframe(spark, rows, "x int, y int, z double")
    matrix = {
        row[:2]: row[2:] for row in compute_correlation_matrix(df, df.columns).collect()
    }
    assert matrix["x", "y"] == (3, pytest.approx(0.981981, abs=1e-6))
    assert matrix["y", "z"] == (4, None)
    assert matrix["z", "z"] == (5, pytest.approx(1))


def test_correlation_is_numerically_stable_with_large_offset_across_batches(spark):
    df = spark.range(0, 70_000, 1, 3).selectExpr(
        "1e9 + sin(id) AS x",
        "if(id BETWEEN 9000 AND 50000, NULL, sin(id) + cos(id * id)) AS y",
    )
    matrix = local(compute_correlation_matrix(df, ["x", "y"])).pivot(
        index="col_a", columns="col_b"
    )
    np.testing.assert_allclose(matrix["corr"], (local(df) - [1e9, 0]).corr(), atol=1e-7)


def test_autocorrelation_pairs_rows_across_blocks(spark):
    df = spark.range(20_000).selectExpr(
        "0 AS k", "id AS ts", "nullif(id * id % 101, 4) / 1 AS y"
    )
    y = local(df, "ts").y
    for row in compute_autocorrelations(
        df, Timeline(("k",)), "y", [1, 101, 1024]
    ).collect():
        assert row.n_pairs == (y + y.shift(row.lag_rows)).count()
        assert row.corr == pytest.approx(y.autocorr(row.lag_rows), abs=1e-9)


def test_linear_autoregression_matches_ridge_solution(spark, odd_dir):
    lag_cols = [f"lag_{lag}_y" for lag in PRICE_LAGS]
    fits = local(lags.linear_autoregression(spark, odd_dir)).set_index(
        ["series_id", "term"]
    )
    series = (
        run_named_statement("lagged_design_matrix", odd_dir)
        .dropna(subset=lag_cols)
        .groupby("series_id")
    )
    assert len(fits) == 12 * len(series) == 36
    for series_id, samples in series:
        n = len(samples)
        inputs = np.vstack(
            [np.c_[np.ones(n), samples[lag_cols]], np.sqrt(n) * np.eye(12)[1:]]
        )
        expected = np.linalg.lstsq(inputs, np.r_[samples.y, np.zeros(11)], rcond=None)[
            0
        ]
        fit = fits.loc[series_id].loc[["intercept", *lag_cols]]
        np.testing.assert_allclose(fit.coefficient, expected, atol=1e-7)
        assert set(fit.n_samples) == {n}


def test_greedy_selection_matches_refitting_every_candidate(spark, odd_dir):
    prices = run_named_statement("load_prices", odd_dir).sort_values(
        ["series_id", "ts"]
    )
    shifted = {
        lag: prices.groupby("series_id").y.shift(lag)
        for lag in (0, *lags.CANDIDATE_LAGS)
    }
    samples = pd.DataFrame(shifted).dropna()

    def compute_rmse(lag_subset):
        inputs = np.c_[np.ones(len(samples)), samples[lag_subset]]
        fitted = inputs @ np.linalg.lstsq(inputs, samples[0], rcond=None)[0]
        return np.sqrt(np.mean((samples[0] - fitted) ** 2))

    selected_lags = []
    for row in lags.greedy_lag_selection(spark, odd_dir).orderBy("round_no").collect():
        remaining_lags = [
            lag for lag in lags.CANDIDATE_LAGS if lag not in selected_lags
        ]
        selected_lags.append(
            min(remaining_lags, key=lambda lag: compute_rmse([*selected_lags, lag]))
        )
        assert row[:3] == (len(selected_lags), selected_lags[-1], len(samples))
        assert row.rmse == pytest.approx(compute_rmse(selected_lags), abs=1e-9)
    assert len(selected_lags) == 6


def test_forward_selection_breaks_ties_by_order_and_handles_empty_input(spark):
    df = spark.range(50).selectExpr(
        "sin(id) + id AS y", "5 AS flat", "id AS a", "2 * id AS twin"
    )
    selected = run_forward_selection(df, "y", ["flat", "a", "twin"], 5).collect()
    assert [row.input for row in selected] == ["a", "flat", "twin"]
    assert run_forward_selection(df.limit(0), "y", ["a"], 1).count() == 0


def test_approx_feature_quantiles_are_within_rank_error_bounds(spark, odd_dir):
    sources = {
        "load_prices": ["y"],
        "load_consumption": ["consumption"],
        "load_generation": list(FUELS),
        "load_weather": ["air_temp", "pres"],
    }
    profile = local(quality.approx_feature_quantiles(spark, odd_dir), "pct").groupby(
        "feature"
    )
    assert len(profile) == 18
    for source, features in sources.items():
        for feature, column in run_named_statement(source, odd_dir)[features].items():
            values = column.dropna().to_numpy()
            quantiles = profile.get_group(feature)
            assert list(quantiles.pct) == list(range(1, 100))
            assert set(quantiles.n_values) == {len(values)}
            assert quantiles.estimate.is_monotonic_increasing
            for pct, estimate in zip(quantiles.pct, quantiles.estimate):
                assert_is_quantile(estimate, values, pct / 100, 0.001)


def test_approx_feed_coverage_is_within_tolerance(spark, odd_dir):
    ticks = run_named_statement("timed_ticks", odd_dir).query("ts >= '2021-01-01'")
    ticks_by_day = ticks.groupby(ticks.ts.dt.date)
    coverage = quality.approx_feed_coverage(spark, odd_dir).collect()
    assert len(coverage) == len(ticks_by_day)
    for row in coverage:
        day_ticks = ticks_by_day.get_group(row.day_key)
        n_slots = len(day_ticks.drop_duplicates(["series_id", "ts"]))
        assert row.n_rows == len(day_ticks)
        assert row.approx_series == pytest.approx(
            day_ticks.series_id.nunique(), rel=0.05
        )
        assert row.approx_slots == pytest.approx(n_slots, rel=0.05)


def test_forecast_intervals_use_historical_residual_quantiles(spark, odd_dir):
    prices = run_named_statement("load_prices", odd_dir)
    shifted = (
        prices.assign(ts=prices.ts + pd.Timedelta(days=1))
        .set_index(["series_id", "ts"])
        .y
    )
    residuals = (prices.set_index(["series_id", "ts"]).y - shifted).dropna()
    intervals = local(approx_forecast_intervals(spark, odd_dir), "ts")
    assert set(intervals.series_id) == set(
        residuals.index.get_level_values("series_id")
    )
    for series_id, group in intervals.groupby("series_id"):
        origin = prices[prices.series_id == series_id].ts.max().floor("h")
        series_residuals = residuals[series_id].to_numpy()
        assert list(group.ts) == list(pd.date_range(origin, periods=25, freq="h")[1:])
        assert set(group.n_residuals) == {len(series_residuals)}
        assert_is_quantile(
            group.resid_low.unique().item(), series_residuals, 0.05, 0.005
        )
        assert_is_quantile(
            group.resid_high.unique().item(), series_residuals, 0.95, 0.005
        )
        np.testing.assert_array_equal(
            group.prediction, shifted[series_id].reindex(group.ts)
        )
        np.testing.assert_array_equal(
            group.band_low, group.prediction + group.resid_low
        )
        np.testing.assert_array_equal(
            group.band_high, group.prediction + group.resid_high
        )


@pytest.mark.parametrize("size, slack", [(100_000, 1e-9), (4000, 0.05)])
def test_sampled_correlations_approximate_exact_values(spark, odd_dir, size, slack):
    observed = run_named_statement("select_model_columns", odd_dir).drop(
        columns=["series_id", "ts"]
    )
    exact = observed.corr().y.drop("y").sort_index()
    sampled = local(
        correlations.approx_target_correlation(spark, odd_dir, size), "feature"
    )
    assert list(sampled.feature) == list(exact.index)
    assert set(sampled.n_rows) == {len(observed)}
    assert sampled.n_sampled.unique().item() == pytest.approx(
        min(size, len(observed)), rel=0.05
    )
    np.testing.assert_allclose(sampled["corr"], exact, atol=slack)


def test_autocorrelation_matches_pandas_regardless_of_block_alignment(spark):
    lengths = {0: 7168, 1: 7169, 2: 8192, 3: 8193, 4: 16_000, 5: 20_000}
    df = spark.range(6 * 20_000).selectExpr(
        "id DIV 20000 AS series_id",
        "id % 20000 AS ts",
        "if(id BETWEEN 108000 AND 116500, NULL, sin(id / 4) + cos(id * id)) AS y",
    )
    df = df.where(f"ts < array{tuple(lengths.values())}[series_id]")
    actual = local(
        compute_autocorrelations(df, Timeline(("series_id",)), "y", [1, 24, 1024])
    )
    series = local(df, "series_id", "ts").groupby("series_id").y
    expected = [
        series.get_group(key).autocorr(lag) for _, key, lag, *_ in actual.itertuples()
    ]
    assert len(actual) == 6 * 3
    np.testing.assert_allclose(actual["corr"], expected, atol=1e-9)
