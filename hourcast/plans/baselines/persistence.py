"""Persistence and same-hour mean baselines, using time-based rather than row-based lags."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    greatest,
    map_from_entries,
    percentile_approx,
    struct,
    to_date,
    unix_date,
    when,
)

from hourcast.config import DAY_AHEAD_HOURS
from hourcast.functions.clock import (
    day_start,
    hour_start,
    hours_between,
    is_on_the_hour,
    add_hours,
)
from hourcast.functions.numeric import error_metrics, mean_ignoring_nulls
from hourcast.operators.grid import explode_horizon
from hourcast.operators.timeline import Timeline
from hourcast.operators.versions import as_of_join, get_latest_records
from hourcast.operators.windows import with_day_lags
from hourcast.sources.feeds import PRICE_KEY, TICK_VERSION
from hourcast.sources.market import Market

# Number of days in the lookback window of the same-hour mean baseline.
AVERAGED_DAYS = 6

# Accuracy for percentile_approx: the relative rank error is at most 1 / accuracy.
_RANK_ACCURACY = 1000


def filter_recent_days(df: DataFrame, timeline: Timeline, days: int) -> DataFrame:
    """Keep the last ``days`` days of each series and add ``origin``.

    The origin is the series' latest timestamp, truncated to the hour.
    """
    return (
        timeline.with_totals(df, {"last_ts": F.max("ts")})
        .where(f"ts > last_ts - INTERVAL {days} DAYS")
        .withColumn("origin", hour_start("last_ts"))
        .drop("last_ts")
    )


def forecast_same_hour_mean(
    prices_df: DataFrame, timeline: Timeline, horizon: int, days: int = 1
) -> DataFrame:
    """Forecast each series from its ``origin`` as the same-hour mean of the last ``days`` days.

    Only those days' prices (at most 24 per day) are collected into a map, which serves as the
    lookup for every forecast step.
    """
    keys = list(timeline.keys)
    recent_df = filter_recent_days(prices_df.select(*keys, "ts", "y"), timeline, days)
    map_entry = struct(hours_between("ts", "origin").cast("int"), "y")
    price_by_age = map_from_entries(collect_list(when(is_on_the_hour("ts"), map_entry)))
    price_maps_df = recent_df.groupBy(*keys, "origin").agg(price_by_age.alias("by_age"))
    same_hour_exprs = [f"by_age[pmod(-step, 24) + {24 * day}]" for day in range(days)]
    return explode_horizon(price_maps_df, horizon).select(
        *keys,
        "step",
        "origin",
        "ts",
        mean_ignoring_nulls(same_hour_exprs).alias("prediction"),
    )


def build_daily_forecasts(prices_df: DataFrame, days: int = AVERAGED_DAYS) -> DataFrame:
    """Build a next-day same-hour mean forecast for every ``origin_day`` present in a series."""
    hourly_prices_sql = ", ".join(
        f"max(if(hour = {hour}, y, NULL))" for hour in range(24)
    )
    daily_profiles_df = (
        prices_df.withColumn("hour", when(is_on_the_hour("ts"), F.hour("ts")))
        .groupBy("series_id", to_date("ts").alias("origin_day"))
        .agg(expr(f"array({hourly_prices_sql}) AS profile"))
    )
    day_window = Window.partitionBy("series_id").orderBy(unix_date("origin_day"))
    lookback_window = day_window.rangeBetween(1 - days, 0)
    same_hour_exprs = [f"get(profiles, {day})[hour]" for day in range(days)]
    return (
        daily_profiles_df.withColumn(
            "profiles", collect_list("profile").over(lookback_window)
        )
        .withColumn("hour", expr("explode(sequence(0, 23))"))
        .select(
            "series_id",
            add_hours(day_start("origin_day"), col("hour") + 24).alias("ts"),
            "origin_day",
            expr(" + ".join(f"int({y} IS NOT NULL)" for y in same_hour_exprs)).alias(
                "n_inputs"
            ),
            mean_ignoring_nulls(same_hour_exprs).alias("prediction"),
        )
    )


def rolling_origin_errors(
    spark: SparkSession, data_dir: str, max_lead_days: int = 5
) -> DataFrame:
    """Compute persistence errors per series and lead day, using every past day as an origin."""
    leads = {f"lead_{days}": days for days in range(1, max_lead_days + 1)}
    prices_df = Market(spark, data_dir).prices.where("y IS NOT NULL")
    stack_args = ", ".join(f"{days}, {name}" for name, days in leads.items())
    return (
        with_day_lags(prices_df, ["series_id"], "y", leads)
        .selectExpr(
            "series_id",
            "y",
            f"stack({len(leads)}, {stack_args}) AS (lead_day, prediction)",
        )
        .where("prediction IS NOT NULL")
        .groupBy("series_id", "lead_day")
        .agg(*error_metrics("n_scored", "bias", "mae", "rmse"))
    )


def approx_forecast_intervals(
    spark: SparkSession, data_dir: str, coverage: float = 0.9
) -> DataFrame:
    """Return the persistence forecast with intervals from approximate residual quantiles."""
    market = Market(spark, data_dir)
    tail_prob = round((1 - coverage) / 2, 12)
    lagged_df = with_day_lags(market.prices, ["series_id"], "y", {"yesterday": 1})
    residual = expr("y - yesterday")
    quantiles_df = lagged_df.groupBy("series_id").agg(
        count(residual).alias("n_residuals"),
        percentile_approx(residual, [tail_prob, 1 - tail_prob], _RANK_ACCURACY).alias(
            "tails"
        ),
    )
    forecast_df = forecast_same_hour_mean(market.prices, market.series, DAY_AHEAD_HOURS)
    return forecast_df.join(
        quantiles_df.where("n_residuals > 0"), "series_id"
    ).selectExpr(
        "series_id",
        "ts",
        "prediction",
        "n_residuals",
        "tails[0] AS resid_low",
        "tails[1] AS resid_high",
        "prediction + tails[0] AS band_low",
        "prediction + tails[1] AS band_high",
    )


def replay_requests_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay past requests by repeating the request day's prices as known at request time.

    A request reads only its own day's prices. Ticks fetched before that day are deduplicated to one
    version per hour and ticks fetched after it are dropped, so the as-of join sorts at most one
    day's distinct timestamps.

    Spark estimates the size of the requested hours from the request file, although each request
    explodes into up to 120 rows. Sort-merge join hints keep it from collecting them on the driver
    for a broadcast.
    """
    market = Market(spark, data_dir)
    request_keys = ["series_id", "requested_at"]
    ticks_df = market.feed("price_ticks").versions()
    candidates_df = (
        ticks_df.where(is_on_the_hour("ts") & expr("date(fetched_at) <= date(ts)"))
        .withColumn("day", day_start("ts"))
        .join(
            market.requests.select(
                "series_id", day_start("requested_at").alias("day")
            ).distinct(),
            ["series_id", "day"],
            "left_semi",
        )
        .withColumn("known_at", greatest("fetched_at", "day"))
    )
    versions_df = get_latest_records(
        candidates_df, [*PRICE_KEY, "known_at"], TICK_VERSION, ["tick_id", "y"]
    )
    lookups_df = (
        market.requests.select(request_keys)
        .distinct()
        .withColumn("hour", expr("explode(sequence(0, 23))"))
        .withColumn("ts", add_hours(day_start("requested_at"), "hour"))
    )
    as_of_prices_df = as_of_join(
        lookups_df, versions_df, PRICE_KEY, "requested_at", "known_at"
    ).selectExpr(*request_keys, "hour", "tick_id AS source_tick_id", "y AS prediction")
    horizon_df = explode_horizon(market.requests, col("horizon")).withColumn(
        "hour", F.hour("ts")
    )
    actuals_df = market.prices.withColumnRenamed("y", "actual")
    return (
        horizon_df.join(as_of_prices_df.hint("merge"), [*request_keys, "hour"])
        .join(actuals_df.hint("merge"), list(PRICE_KEY), "left")
        .select(
            "request_id",
            "step",
            "series_id",
            "ts",
            "source_tick_id",
            "prediction",
            "actual",
        )
    )
