"""Each stage of the model frame as a standalone job, for debugging unexpected feature values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, hour, to_date

from hourcast.config import FIVE_DAY_HOURS, FeatureSwitches, Period
from hourcast.functions import calendar
from hourcast.functions.clock import add_hours
from hourcast.operators.sets import union_with_label
from hourcast.operators.time_features import SPLINE_COLUMNS, with_hour_splines
from hourcast.plans.features import frame
from hourcast.sources.feeds import CALENDAR_FLAGS, PRICE_KEY
from hourcast.sources.market import Market
from hourcast.workspace import resolve_output_folder


def horizon_bounds(
    spark: SparkSession, data_dir: str, horizon: int = FIVE_DAY_HOURS
) -> DataFrame:
    """Return each series' origin and the first and last hour of its forecast horizon."""
    bounds = {
        "first_ts": add_hours("origin", 1),
        "last_ts": add_hours("origin", horizon),
    }
    return frame.get_series_origins(Market(spark, data_dir)).withColumns(bounds)


def future_frame(
    spark: SparkSession, data_dir: str, horizon: int = FIVE_DAY_HOURS
) -> DataFrame:
    """Return a null-price row per series and horizon hour, regardless of calendar coverage."""
    future_df = frame.build_future_rows(
        frame.get_series_origins(Market(spark, data_dir)), horizon
    )
    return future_df.select(*PRICE_KEY, "y", "split")


def union_history_future(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of observed and future hours, before the calendar join drops any days."""
    hours_df = frame.build_tagged_hours(Market(spark, data_dir), FIVE_DAY_HOURS)
    return hours_df.select(*PRICE_KEY, "y", "split")


def tag_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model frame row's split (train or pred) and forecast step in hours."""
    return frame.build_price_rows(Market(spark, data_dir), FIVE_DAY_HOURS).select(
        *PRICE_KEY, "split", "step"
    )


def day_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each price hour's date, the join key for the daily tables."""
    return _build_price_hour_features(spark, data_dir, {"day_key": to_date("ts")})


def calendar_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the month, hour, year, weekday, quarter, day and ISO week of each price hour."""
    return _build_price_hour_features(spark, data_dir, calendar.calendar_parts("ts"))


def cyclical_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sine and cosine encodings of each price hour's month and hour."""
    return _build_price_hour_features(
        spark, data_dir, calendar.cyclical_encodings("ts")
    )


def business_time_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the price hours that fall within weekday business hours."""
    return _build_price_hour_features(
        spark, data_dir, {"is_business_time": calendar.business_time_flag("ts")}
    )


def daypart_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each price hour as morning, noon, evening or night."""
    return _build_price_hour_features(spark, data_dir, calendar.day_part_flags("ts"))


def season_of_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each price hour's season, from 1 for winter to 4 for autumn."""
    return _build_price_hour_features(
        spark, data_dir, {"season": calendar.season("ts")}
    )


def join_hour_splines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twelve hour-of-day spline features of each price hour."""
    hours_df = _build_price_hour_features(spark, data_dir, {"hour": hour("ts")})
    return with_hour_splines(hours_df).select(*PRICE_KEY, *SPLINE_COLUMNS)


def join_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price hours covered by the calendar, with their holiday flags."""
    return frame.build_series_hours(Market(spark, data_dir)).select(
        *PRICE_KEY, *CALENDAR_FLAGS
    )


def join_daily_covariates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gas price and exchange rate for each hour's date, before forward filling."""
    market = Market(spark, data_dir)
    rates_df = frame.with_daily_rates(
        frame.build_series_hours(market, FIVE_DAY_HOURS), market
    )
    return rates_df.select(*PRICE_KEY, *frame.RATE_COLUMNS)


def forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill the gas price and exchange rate over gaps and future hours, warm-up included."""
    return frame.build_filled_hours(Market(spark, data_dir), FIVE_DAY_HOURS).select(
        *PRICE_KEY, *frame.RATE_COLUMNS
    )


def covariate_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model frame row's gas price in foreign currency."""
    return frame.build_rows_with_rates(Market(spark, data_dir), FIVE_DAY_HOURS).select(
        *PRICE_KEY, "gas_fx_ratio"
    )


def trim_warmup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prices used for modelling: covered by the calendar and after the warm-up."""
    return frame.build_price_rows(Market(spark, data_dir)).select(*PRICE_KEY, "y")


def row_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model frame row's index within its series, on which lags and folds are based."""
    market = Market(spark, data_dir)
    return market.series.numbered(
        frame.build_price_rows(market, FIVE_DAY_HOURS)
    ).select(*PRICE_KEY, "row_idx")


def split_history_future(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    horizon: int = FIVE_DAY_HOURS,
    switches: FeatureSwitches = FeatureSwitches(),
    period: Period = Period(),
) -> DataFrame:
    """Write the training and prediction splits separately, then read back and union them."""
    path = f"{resolve_output_folder(spark, out_dir)}/model_rows"
    splits = frame.write_frame_splits(
        Market(spark, data_dir, period), path, horizon, switches
    )
    return union_with_label({"train": splits.history, "pred": splits.future}, "split")


def split_extents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and time range per series and split."""
    df = frame.build_price_rows(Market(spark, data_dir), FIVE_DAY_HOURS)
    return df.groupBy("series_id", "split").agg(
        count("*").alias("n_rows"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def select_model_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the key, label and covariate columns of the observed model frame rows."""
    observed_df = frame.build_frame(Market(spark, data_dir), horizon=0)
    return observed_df.select(*PRICE_KEY, "y", *frame.covariate_columns())


def _build_price_hour_features(
    spark: SparkSession, data_dir: str, columns: dict[str, Column]
) -> DataFrame:
    return Market(spark, data_dir).prices.select(*PRICE_KEY).withColumns(columns)
