"""Optional seasonal and daily features: spline bases, upcoming holidays and lagged daily rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hourcast.config import DAILY_LAGS, HOLIDAY_LOOKAHEADS
from hourcast.operators.grid import forward_fill_with_source
from hourcast.operators.time_features import with_cycle_splines
from hourcast.operators.windows import lag_name, with_lags, with_upcoming_counts
from hourcast.sources.feeds import CALENDAR_FLAGS
from hourcast.sources.market import DAYS, Market, join_daily

HOLIDAY_KINDS = ("ramadan", "public_holiday", "religious_day", "national_day")


def periodic_splines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each price hour with 24 cubic hour-of-day and 7 quadratic hour-of-week splines."""
    hour_splines_df = with_cycle_splines(
        _select_price_hours(Market(spark, data_dir)), "hour", "hour(ts)", period=24
    )
    hour_of_week = "24 * weekday(ts) + hour(ts)"
    return with_cycle_splines(
        hour_splines_df, "week", hour_of_week, period=168, n_splines=7, degree=2
    )


def upcoming_holiday_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count holidays of each kind in the three and seven calendar rows after each price hour."""
    market = Market(spark, data_dir)
    counts_df = with_upcoming_counts(
        market.calendar, DAYS, HOLIDAY_KINDS, HOLIDAY_LOOKAHEADS
    )
    return join_daily(
        _select_price_hours(market), counts_df.drop(*CALENDAR_FLAGS), "inner"
    ).drop("day_key")


def daily_covariate_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add five gas price and exchange rate lags to each price hour, excluding current values."""
    market = Market(spark, data_dir)
    gas_lags_df = _with_daily_lags(
        _select_price_hours(market), market.gas_prices, "gas_price"
    )
    return _with_daily_lags(gas_lags_df, market.fx_rates, "fx_rate")


def backward_fill_gas_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the previous gas price per hour, backward-filling nulls within each series.

    Backward filling leaks future values, so use it for analysis only and not in backtests.
    """
    market = Market(spark, data_dir)
    lag_column = lag_name("gas_price", 1)
    lagged_df = _with_daily_lags(
        _select_price_hours(market), market.gas_prices, "gas_price"
    )
    gas_lag_df = lagged_df.select("series_id", "ts", lag_column)
    return forward_fill_with_source(gas_lag_df, market.series.reversed(), lag_column)


def _select_price_hours(market: Market) -> DataFrame:
    return market.prices.select("series_id", "ts")


def _with_daily_lags(
    hourly_df: DataFrame, daily_df: DataFrame, value_column: str
) -> DataFrame:
    lagged_df = with_lags(daily_df, DAYS, [value_column], DAILY_LAGS).drop(value_column)
    return join_daily(hourly_df, lagged_df).drop("day_key")
