"""Price lag selection and time-alignment checks for row-based lags."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, map_from_arrays

from hourcast.config import PRICE_LAGS, SPARSE_PRICE_LAGS
from hourcast.functions.clock import seconds_between
from hourcast.operators.regression import run_forward_selection, fit_ridge
from hourcast.operators.windows import lag_name, lag_names, with_lags
from hourcast.plans.features.frame import build_price_rows
from hourcast.sources.market import Market

CANDIDATE_LAGS = tuple(sorted({*PRICE_LAGS, *SPARSE_PRICE_LAGS}))


def linear_autoregression(
    spark: SparkSession, data_dir: str, penalty: float = 1.0
) -> DataFrame:
    """Fit a per-series ridge regression on price lags: a cheap, interpretable tree-model proxy."""
    market = Market(spark, data_dir)
    lagged_df = with_lags(build_price_rows(market), market.series, ["y"], PRICE_LAGS)
    return fit_ridge(
        lagged_df, ["series_id"], "y", lag_names(["y"], PRICE_LAGS), penalty
    )


def greedy_lag_selection(
    spark: SparkSession, data_dir: str, picks: int = 6
) -> DataFrame:
    """Use forward selection to find the price lags that most improve a market-wide linear fit."""
    market = Market(spark, data_dir)
    lag_cols = lag_names(["y"], CANDIDATE_LAGS)
    lagged_df = with_lags(market.prices, market.series, ["y"], CANDIDATE_LAGS)
    lag_by_name = map_from_arrays(lit(list(lag_cols)), lit(list(CANDIDATE_LAGS)))
    return run_forward_selection(lagged_df, "y", lag_cols, picks).select(
        col("pick").alias("round_no"),
        lag_by_name[col("input")].alias("lag_rows"),
        "n_samples",
        "rmse",
    )


def lag_alignment_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often, and by how much, gaps and extra rows misalign row-based lags in time."""
    market = Market(spark, data_dir)
    epoch_seconds = seconds_between(expr("timestamp_ntz'1970-01-01'"), "ts")
    prices_df = build_price_rows(market).withColumn("second", epoch_seconds)
    misalignment_sql = ", ".join(
        f"{lag}, second - {lag_name('second', lag)} - {3600 * lag}"
        for lag in PRICE_LAGS
    )
    return (
        with_lags(prices_df, market.series, ["second"], PRICE_LAGS)
        .selectExpr(
            "series_id",
            f"stack({len(PRICE_LAGS)}, {misalignment_sql}) AS (lag_rows, slip)",
        )
        .where("slip IS NOT NULL")
        .groupBy("series_id", "lag_rows")
        .agg(
            expr("count(*) AS n_pairs"),
            expr("count_if(slip != 0) AS n_misaligned"),
            expr("min(slip) AS min_slip_seconds"),
            expr("max(slip) AS max_slip_seconds"),
        )
    )
