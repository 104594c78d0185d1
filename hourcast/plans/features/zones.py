"""Zone-level covariates: generation, consumption and city weather."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from hourcast.config import (
    CITIES_PER_ZONE,
    FUELS,
    REALISED_LAG,
    WEATHER_LAGS,
    FeatureSwitches,
)
from hourcast.operators.grid import with_future_hours
from hourcast.operators.skew import salted_join
from hourcast.operators.timeline import Timeline
from hourcast.operators.windows import lag_names, with_lags
from hourcast.sources.feeds import ZONE_KEY
from hourcast.sources.market import Market

LOCATION_KEY = ["latitude", "longitude"]

# Maps each pivoted column name to its city list position and source measure.
WEATHER_COLUMNS = {
    f"city{position}_{suffix}": (position, measure)
    for position in range(1, CITIES_PER_ZONE + 1)
    for suffix, measure in (("temp", "air_temp"), ("pres", "pres"))
}


def zone_columns(switches: FeatureSwitches) -> tuple[str, ...]:
    """Return the names of the feature columns that ``with_zone_features`` adds."""
    column_groups = (
        (switches.generation, lag_names(FUELS, [REALISED_LAG])),
        (switches.consumption, lag_names(["consumption"], [REALISED_LAG])),
        (switches.weather, tuple(WEATHER_COLUMNS)),
        (switches.weather_lags, lag_names(list(WEATHER_COLUMNS), WEATHER_LAGS)),
    )
    return tuple(
        name for is_enabled, names in column_groups if is_enabled for name in names
    )


def build_zone_tables(
    market: Market, switches: FeatureSwitches, horizon: int = 0
) -> list[DataFrame]:
    """Build one covariate table per enabled feed, keyed by zone and timestamp.

    With a ``horizon``, realised feeds are first extended past their last hour so that their lags
    cover the prediction rows.
    """
    tables = []
    if switches.generation:
        timeline = market.zones("generation_records")
        tables.append(_build_realised_lags(market.generation, timeline, horizon))
    if switches.consumption:
        timeline = market.zones("consumption_replies")
        tables.append(_build_realised_lags(market.consumption, timeline, horizon))
    if switches.weather:
        tables.append(
            build_zone_weather(market, WEATHER_LAGS if switches.weather_lags else ())
        )
    return tables


def with_zone_id(df: DataFrame, market: Market) -> DataFrame:
    """Add ``zone_id``, which is null if the series has no zone or is not in ``price_series``."""
    return df.join(
        market.raw("price_series").select("series_id", "zone_id"), "series_id", "left"
    )


def with_zone_features(
    df: DataFrame, market: Market, switches: FeatureSwitches, horizon: int = 0
) -> DataFrame:
    """Add ``zone_id`` and the zone's enabled covariates, matched exactly on ``ts``.

    Lags are computed once per zone, before the join fans them out to the zone's series. The join
    key includes both zone and hour, which avoids skew even for the largest zone.
    """
    tables = build_zone_tables(market, switches, horizon)
    if not tables:
        return df
    joined_df = with_zone_id(df, market)
    for table in tables:
        joined_df = joined_df.join(table, list(ZONE_KEY), "left")
    return joined_df.selectExpr(*df.columns, "zone_id", *zone_columns(switches))


def _build_realised_lags(
    realised_df: DataFrame, timeline: Timeline, horizon: int
) -> DataFrame:
    """Replace measures with their lags, since realised values are unknown at forecast time."""
    measures = [name for name in realised_df.columns if name not in ZONE_KEY]
    if horizon:
        realised_df = with_future_hours(realised_df, timeline, horizon).drop("step")
    return with_lags(realised_df, timeline, measures, [REALISED_LAG]).drop(*measures)


def filter_listed_cities(zone_cities_df: DataFrame) -> DataFrame:
    """Keep the cities whose ``list_pos`` has columns in the pivoted weather table."""
    return zone_cities_df.where(f"list_pos BETWEEN 1 AND {CITIES_PER_ZONE}").drop(
        "city"
    )


def pivot_weather(cities_df: DataFrame, weather_df: DataFrame) -> DataFrame:
    """Pivot city weather to one row per zone and timestamp at which any city has an observation.

    ``first_pos`` is the lowest list position among the cities observed at that timestamp.
    """
    pivot_exprs = [
        expr(f"max(if(list_pos = {position}, {measure}, NULL)) AS {name}")
        for name, (position, measure) in WEATHER_COLUMNS.items()
    ]
    city_weather_df = salted_join(weather_df, cities_df, LOCATION_KEY, spread_by="ts")
    return city_weather_df.groupBy(*ZONE_KEY).agg(
        F.min("list_pos").alias("first_pos"), *pivot_exprs
    )


def build_zone_weather(market: Market, lags: Sequence[int] = ()) -> DataFrame:
    """Return pivoted weather, with any lags, at the timestamps of each zone's anchor city.

    The anchor is the first listed city that has any observations.
    """
    timeline = market.zones("weather_obs")
    wide_df = pivot_weather(
        filter_listed_cities(market.raw("zone_cities")), market.weather
    )
    anchored_df = timeline.with_totals(wide_df, {"anchor_pos": F.min("first_pos")})
    aligned_df = anchored_df.where("first_pos = anchor_pos").drop(
        "first_pos", "anchor_pos"
    )
    return (
        with_lags(aligned_df, timeline, list(WEATHER_COLUMNS), lags)
        if lags
        else aligned_df
    )


def city_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly weather for each zone's listed cities, joined on coordinates, not on name."""
    market = Market(spark, data_dir)
    city_weather_df = salted_join(
        market.weather, market.raw("zone_cities"), LOCATION_KEY, spread_by="ts"
    )
    return city_weather_df.select(
        "zone_id", "list_pos", "ts", "city", "air_temp", "pres"
    )


def weather_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zone's pivoted weather at the timestamps of its first listed city with data."""
    return build_zone_weather(Market(spark, data_dir))


def weather_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each price hour to its zone's city weather, both current and lagged by 1 and 11 rows."""
    market = Market(spark, data_dir)
    switches = FeatureSwitches(weather=True, weather_lags=True)
    return with_zone_features(market.prices, market, switches)


def lagged_generation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each price hour to its zone's generation by fuel, lagged by 24 feed rows."""
    market = Market(spark, data_dir)
    return with_zone_features(market.prices, market, FeatureSwitches(generation=True))


def lagged_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each price hour to its zone's realised consumption, lagged by 24 feed rows."""
    market = Market(spark, data_dir)
    return with_zone_features(market.prices, market, FeatureSwitches(consumption=True))
