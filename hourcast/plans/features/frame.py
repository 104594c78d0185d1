"""Build the model frame: observed and future hours of every series, with all their features.

Steps that sort rows run while the DataFrame is still narrow. The roughly thirty columns derived
from the timestamp alone are added last, after all shuffles and sorts.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lag, lit, to_date

from hourcast.config import (
    ALL_FEATURES,
    DAY_AHEAD_HOURS,
    FIVE_DAY_HOURS,
    PRICE_LAGS,
    REALISED_LAG,
    FeatureSwitches,
    Folds,
    Period,
)
from hourcast.functions.calendar import CALENDAR_PARTS, CYCLICAL_COLUMNS, DAY_PART_FLAGS
from hourcast.functions.clock import hours_between, timestamp_ntz_literal
from hourcast.operators.folds import assign_folds
from hourcast.operators.grid import explode_horizon, with_future_hours
from hourcast.operators.time_features import SPLINE_COLUMNS, with_time_features
from hourcast.operators.windows import lag_names, with_lags
from hourcast.plans.features.zones import with_zone_features, zone_columns
from hourcast.sources.feeds import CALENDAR_FLAGS
from hourcast.sources.market import Market, join_daily
from hourcast.sources.releases import ReleaseStore
from hourcast.workspace import Scratch, resolve_output_folder, save

RATE_COLUMNS = ("gas_price", "fx_rate")
EXPLICIT_PRICE_LAG = f"price_{REALISED_LAG}_rows_back"

_BASE_COLUMNS = ("series_id", "ts", "y", "split", "day_key")
_SPLITS = ("train", "pred")
_DERIVED_COLUMN_EXPRS = {
    "split": "if(step = 0, 'train', 'pred')",
    "gas_fx_ratio": "try_divide(gas_price, fx_rate)",
}


def time_feature_columns(switches: FeatureSwitches) -> tuple[str, ...]:
    """Return the names of the features derived from the timestamp and the holiday calendar."""
    return (
        *CALENDAR_PARTS,
        *(CYCLICAL_COLUMNS if switches.cyclical else ()),
        *(SPLINE_COLUMNS if switches.splines else ()),
        *(CALENDAR_FLAGS if switches.holidays else ()),
    )


def optional_columns(switches: FeatureSwitches) -> tuple[str, ...]:
    """Return the names of the enabled opt-in features: the explicit price lag and zone features."""
    return (
        *((EXPLICIT_PRICE_LAG,) if switches.price_lag else ()),
        *zone_columns(switches),
    )


def feature_columns(switches: FeatureSwitches) -> tuple[str, ...]:
    return (
        *time_feature_columns(switches),
        *RATE_COLUMNS,
        "gas_fx_ratio",
        "is_business_time",
        *(DAY_PART_FLAGS if switches.day_parts else ()),
        *optional_columns(switches),
    )


def covariate_columns(switches: FeatureSwitches = FeatureSwitches()) -> tuple[str, ...]:
    """Return the training feature names, excluding ``year`` because a new year is always unseen."""
    return tuple(name for name in feature_columns(switches) if name != "year")


def get_required_feeds(switches: FeatureSwitches) -> list[str]:
    """Return the names of the raw feeds needed to build the model frame."""
    required_by_table = {
        "price_ticks": True,
        "gas_replies": True,
        "fx_lines": True,
        "calendar_lines": switches.holidays,
        "generation_records": switches.generation,
        "consumption_replies": switches.consumption,
        "weather_obs": switches.weather,
    }
    return [table for table, is_required in required_by_table.items() if is_required]


def join_calendar_days(
    df: DataFrame, market: Market, switches: FeatureSwitches
) -> DataFrame:
    """Add ``day_key`` and, if enabled, the holiday flags.

    The flags come from an inner join, which drops days missing from the calendar.
    """
    if switches.holidays:
        return join_daily(df, market.calendar, "inner")
    return df.withColumn("day_key", to_date("ts"))


def find_rows_missing_calendar(
    df: DataFrame, market: Market, switches: FeatureSwitches
) -> DataFrame:
    """Return the rows that ``join_calendar_days`` drops, with their ``day_key``."""
    return join_daily(df, market.calendar, "left_anti").where(lit(switches.holidays))


def get_series_origins(
    market: Market, last_hours_df: DataFrame | None = None
) -> DataFrame:
    """Return each series' ``origin``: the period's origin if set, or the series' last hour."""
    origin = (
        timestamp_ntz_literal(market.period.origin)
        if market.period.origin
        else col("last_hour")
    )
    return (last_hours_df or market.last_hours).select(
        "series_id", origin.alias("origin")
    )


def late_series(market: Market, last_hours_df: DataFrame) -> DataFrame:
    """Return series that end before the period's origin or, if unset, the latest hour overall."""
    latest_hour = last_hours_df.agg(F.max("last_hour")).scalar()
    origin = (
        timestamp_ntz_literal(market.period.origin)
        if market.period.origin
        else latest_hour
    )
    hours_behind = hours_between("last_hour", origin).cast("int")
    return last_hours_df.withColumn("hours_behind", hours_behind).where(
        "hours_behind > 0"
    )


def build_future_rows(origins_df: DataFrame, horizon: int) -> DataFrame:
    return explode_horizon(origins_df, horizon).selectExpr(
        "*", "double(NULL) AS y", "'pred' AS split"
    )


def lost_hours(origins_df: DataFrame, market: Market, horizon: int) -> DataFrame:
    """Count the horizon hours on days missing from the calendar, for each affected series."""
    unmatched_df = join_daily(
        explode_horizon(origins_df, horizon), market.calendar, "left_anti"
    )
    return unmatched_df.groupBy("series_id", "origin").agg(
        count("*").alias("n_lost"), F.min("day_key").alias("first_lost_day")
    )


def build_tagged_hours(market: Market, horizon: int = 0) -> DataFrame:
    """Return each series' observed rows (``step`` 0, train split) and next ``horizon`` hours."""
    if horizon:
        df = with_future_hours(
            market.prices, market.series, horizon, market.period.origin
        )
    else:
        df = market.prices.withColumn("step", lit(0))
    return df.withColumn("split", expr(_DERIVED_COLUMN_EXPRS["split"]))


def build_series_hours(
    market: Market, horizon: int = 0, switches: FeatureSwitches = FeatureSwitches()
) -> DataFrame:
    """Return observed and future hours after the calendar join, including the warm-up period."""
    return join_calendar_days(build_tagged_hours(market, horizon), market, switches)


def with_daily_rates(df: DataFrame, market: Market) -> DataFrame:
    """Add the gas price and exchange rate for each row's date, where available."""
    return join_daily(join_daily(df, market.gas_prices), market.fx_rates)


def build_filled_hours(
    market: Market, horizon: int = 0, switches: FeatureSwitches = FeatureSwitches()
) -> DataFrame:
    """Return series hours with forward-filled rates, using only quotes from days in that series."""
    rates_df = with_daily_rates(build_series_hours(market, horizon, switches), market)
    return market.series.filled(rates_df, RATE_COLUMNS)


def drop_warmup_rows(df: DataFrame, period: Period) -> DataFrame:
    return df.where(col("day_key") >= period.first_model_day)


def build_price_rows(market: Market, horizon: int = 0) -> DataFrame:
    """Return model frame rows with only prices and holiday flags, for jobs that need no more."""
    return drop_warmup_rows(build_series_hours(market, horizon), market.period)


def with_price_lag(
    df: DataFrame, market: Market, switches: FeatureSwitches
) -> DataFrame:
    if not switches.price_lag:
        return df
    return market.series.looking_back(
        df,
        REALISED_LAG,
        lambda window: {EXPLICIT_PRICE_LAG: lag("y", REALISED_LAG).over(window)},
    )


def build_rows_with_rates(
    market: Market, horizon: int = 0, switches: FeatureSwitches = FeatureSwitches()
) -> DataFrame:
    """Return model frame rows with forward-filled and lagged columns, seeded by warm-up rows."""
    df = with_price_lag(build_filled_hours(market, horizon, switches), market, switches)
    ratio = expr(_DERIVED_COLUMN_EXPRS["gas_fx_ratio"])
    return drop_warmup_rows(df, market.period).withColumn("gas_fx_ratio", ratio)


def enrich_with_zone_features(
    df: DataFrame, market: Market, switches: FeatureSwitches, horizon: int = 0
) -> DataFrame:
    """Add zone features to the output of ``build_rows_with_rates``, shuffling if any is enabled.

    Derived columns make up half of each row's size, so they are dropped before the shuffle and
    recomputed after it.
    """
    if not zone_columns(switches):
        return df
    narrow_df = df.drop("day_key", *CALENDAR_FLAGS, *_DERIVED_COLUMN_EXPRS)
    joined_df = join_calendar_days(
        with_zone_features(narrow_df, market, switches, horizon), market, switches
    )
    restored_df = joined_df.withColumns(
        {name: expr(sql) for name, sql in _DERIVED_COLUMN_EXPRS.items()}
    )
    return restored_df.select(*df.columns, "zone_id", *zone_columns(switches))


def with_row_positions(
    df: DataFrame, market: Market, lags: Sequence[int] = ()
) -> DataFrame:
    """Add ``row_idx``, the series' observed row count ``n_train``, and any requested price lags."""
    counted_df = market.series.with_totals(
        df, {"n_train": count(expr("if(step = 0, 1, NULL)"))}
    )
    indexed_df = market.series.numbered(counted_df)
    return with_lags(indexed_df, market.series, ["y"], lags) if lags else indexed_df


def build_frame(
    market: Market,
    horizon: int = FIVE_DAY_HOURS,
    switches: FeatureSwitches = FeatureSwitches(),
) -> DataFrame:
    """Build the full model frame, or only its observed rows if ``horizon`` is 0."""
    df = enrich_with_zone_features(
        build_rows_with_rates(market, horizon, switches), market, switches, horizon
    )
    return with_time_features(df).selectExpr(*_BASE_COLUMNS, *feature_columns(switches))


class FrameSplits(NamedTuple):
    """Historical rows with the label ``y`` and covariates, and future rows with covariates only."""

    history: DataFrame
    future: DataFrame


def write_frame_splits(
    market: Market, path: str, horizon: int, switches: FeatureSwitches
) -> FrameSplits:
    """Publish the history and future splits to separate directories, scanning the feeds once.

    Every row belongs to exactly one split. Observed hours with a null price stay in the history to
    keep row-based lags aligned. Reading the small future split never scans history files.

    Each split is written separately from a narrow, materialised DataFrame. A partitioned write
    would sort all feature columns just to separate two splits, and spill to disk.
    """
    columns = ["series_id", "ts", "y", *covariate_columns(switches)]
    narrow_df = enrich_with_zone_features(
        build_rows_with_rates(market, horizon, switches), market, switches, horizon
    )
    draft = ReleaseStore(market.spark, path).draft()
    with Scratch(market.spark) as scratch:
        features_df = with_time_features(
            scratch.keep(narrow_df.drop("step", "day_key"))
        )
        for split in _SPLITS:
            split_df = features_df.where(col("split") == split).select(columns)
            split_df.write.parquet(f"{draft.path}/rows/split={split}")
    schema = features_df.select("split", *columns).schema
    published_df = market.spark.read.schema(schema).parquet(
        draft.publish().path("rows")
    )
    history_df, future_df = (
        published_df.where(col("split") == split).select(columns) for split in _SPLITS
    )
    return FrameSplits(history_df, future_df.drop("y"))


def _select_hourly_features(
    df: DataFrame, market: Market, switches: FeatureSwitches, horizon: int = 0
) -> DataFrame:
    df = with_zone_features(
        with_price_lag(df, market, switches), market, switches, horizon
    )
    feature_names = (*time_feature_columns(switches), *optional_columns(switches))
    return with_time_features(df).selectExpr(*_BASE_COLUMNS, *feature_names)


def history_features(
    spark: SparkSession,
    data_dir: str,
    switches: FeatureSwitches = FeatureSwitches(),
    period: Period = Period(),
) -> DataFrame:
    """Return observed hours with their calendar features and any enabled optional features."""
    market = Market(spark, data_dir, period)
    return _select_hourly_features(
        build_series_hours(market, switches=switches), market, switches
    )


def future_features(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    horizon: int = FIVE_DAY_HOURS,
    switches: FeatureSwitches = FeatureSwitches(),
    period: Period = Period(),
) -> DataFrame:
    """Return the ``history_features`` columns for each series' future hours, with a null price.

    24-row lags are populated for the first 24 hours and null after that. Series with hours dropped
    because of calendar gaps are written to ``uncovered_horizons``.
    """
    market = Market(spark, data_dir, period)
    output_dir = resolve_output_folder(spark, out_dir)
    origins_df = save(get_series_origins(market), f"{output_dir}/origins")
    if switches.holidays:
        save(
            lost_hours(origins_df, market, horizon), f"{output_dir}/uncovered_horizons"
        )
    if switches.price_lag:
        df = build_series_hours(market, horizon, switches)
    else:
        df = join_calendar_days(
            build_future_rows(origins_df, horizon), market, switches
        )
    return _select_hourly_features(df, market, switches, horizon).where(
        "split = 'pred'"
    )


def uncovered_horizons(
    spark: SparkSession, data_dir: str, horizon: int = FIVE_DAY_HOURS
) -> DataFrame:
    """Return the series with calendar gaps in their horizon, and the first missing day of each."""
    market = Market(spark, data_dir)
    return lost_hours(get_series_origins(market), market, horizon)


def model_frame(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    horizon: int = FIVE_DAY_HOURS,
    switches: FeatureSwitches = FeatureSwitches(),
    period: Period = Period(),
) -> DataFrame:
    """Validate the feeds and save the model frame, overwriting the previous one."""
    market = Market(spark, data_dir, period)
    output_dir = resolve_output_folder(spark, out_dir)
    return market.validating(
        get_required_feeds(switches),
        output_dir,
        lambda: save(
            build_frame(market, horizon, switches), f"{output_dir}/model_frame"
        ),
    )


def model_frame_all_covariates(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    period: Period = Period(),
) -> DataFrame:
    """Save the day-ahead model frame with generation, consumption, weather and the price lag."""
    return model_frame(spark, data_dir, out_dir, DAY_AHEAD_HOURS, ALL_FEATURES, period)


def build_training_samples(
    market: Market,
    lags: Sequence[int] = PRICE_LAGS,
    switches: FeatureSwitches = FeatureSwitches(),
) -> DataFrame:
    """Return labelled rows with enough history for the longest lag, without time features."""
    df = with_row_positions(
        build_rows_with_rates(market, switches=switches), market, lags
    )
    samples_df = df.where(f"row_idx >= {max(lags)} AND y IS NOT NULL")
    return with_zone_features(samples_df, market, switches)


def lagged_design_matrix(
    spark: SparkSession, data_dir: str, period: Period = Period()
) -> DataFrame:
    """Return training samples with the hourly price as label, 11 price lags and 35 covariates."""
    samples_df = with_time_features(
        build_training_samples(Market(spark, data_dir, period))
    )
    input_columns = (*lag_names(["y"], PRICE_LAGS), *covariate_columns())
    return samples_df.selectExpr("series_id", "ts", "row_idx", "y", *input_columns)


def expanding_folds(
    spark: SparkSession, data_dir: str, folds: Folds = Folds()
) -> DataFrame:
    """Return the training and validation rows of each backtest fold, per series."""
    market = Market(spark, data_dir)
    folds_df = assign_folds(with_row_positions(build_price_rows(market), market), folds)
    return folds_df.select("series_id", "fold", "ts", "row_idx", "fold_role")
