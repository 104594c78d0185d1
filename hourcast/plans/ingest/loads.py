"""Load each feed into a clean table.

Each load overwrites ``<out_dir>/<table>`` and writes invalid rows to
``<out_dir>/quarantine/<feed>`` with a ``reason``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit

from hourcast.config import Period
from hourcast.functions.clock import parse_wall_clock, is_time_text_in_period
from hourcast.sources import feeds
from hourcast.sources.files import land_csv, land_json, read_csv, read_json
from hourcast.sources.market import DAYS, Market
from hourcast.workspace import resolve_output_folder, save


def load_prices(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    period: Period = Period(),
) -> DataFrame:
    """Load the hourly price history, keeping the latest valid tick per series and timestamp."""
    market = Market(spark, data_dir, period)
    history = market.prices.withColumn("split", lit("train"))
    return _store(
        market, "price_ticks", history, resolve_output_folder(spark, out_dir), "prices"
    )


def load_price_replies(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    period: Period = Period(),
) -> DataFrame:
    """Flatten the price feed's JSON responses into hourly rows, keeping the latest response for each."""
    output_dir = resolve_output_folder(spark, out_dir)
    market = _land_and_read_feed(
        Market(spark, data_dir, period),
        "price_replies",
        output_dir,
        land_json,
        read_json,
    )
    hourly_prices = market.feed("price_replies").current("reply_id", "fetched_at")
    return _store(market, "price_replies", hourly_prices, output_dir, "reply_prices")


def load_price_slots(
    spark: SparkSession, data_dir: str, period: Period = Period()
) -> DataFrame:
    """Return the distinct delivery hours in the price feed as prediction rows with a null target."""
    responses = Market(spark, data_dir).raw("price_replies")
    exploded = responses.select("series_id", explode("times").alias("time_text"))
    parsed = feeds.with_pushdown_barrier(exploded, "ts", parse_wall_clock("time_text"))
    valid = parsed.where("ts IS NOT NULL").where(
        is_time_text_in_period("time_text", period)
    )
    slots = valid.select("series_id", "ts").distinct()
    return slots.selectExpr("*", "double(NULL) AS y", "'pred' AS split")


def load_gas_prices(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    period: Period = Period(),
) -> DataFrame:
    """Load daily gas prices, deduplicating overlapping responses by keeping the latest."""
    market = Market(spark, data_dir, period)
    output_dir = resolve_output_folder(spark, out_dir)
    return _store(market, "gas_replies", market.gas_prices, output_dir, "gas_prices")


def load_fx_rates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the exchange rate CSV export, keeping the first line per day and sorting by date."""
    output_dir = resolve_output_folder(spark, out_dir)
    market = _land_and_read_feed(
        Market(spark, data_dir), "fx_lines", output_dir, land_csv, read_csv
    )
    sorted_rates = DAYS.numbered(market.fx_rates).orderBy("day_key")
    return _store(market, "fx_lines", sorted_rates, output_dir, "fx_rates")


def load_calendar(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Load the holiday calendar CSV as a table of 0/1 flags sorted by date.

    With ``strict``, an unknown letter flag fails the load instead of being quarantined.
    """
    output_dir = resolve_output_folder(spark, out_dir)
    market = _land_and_read_feed(
        Market(spark, data_dir), "calendar_lines", output_dir, land_csv, read_csv
    )
    calendar = feeds.calendar_lines(
        market.raw("calendar_lines"), strict=strict
    ).current()
    return _store(
        market, "calendar_lines", calendar.orderBy("day_key"), output_dir, "calendar"
    )


def load_consumption(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    period: Period = Period(),
) -> DataFrame:
    """Load actual consumption, keeping the latest response per zone and hour."""
    market = Market(spark, data_dir, period)
    output_dir = resolve_output_folder(spark, out_dir)
    return _store(
        market, "consumption_replies", market.consumption, output_dir, "consumption"
    )


def load_generation(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    period: Period = Period(),
) -> DataFrame:
    """Load actual generation for the 14 fuels in use, keeping the latest record per zone and hour."""
    market = Market(spark, data_dir, period)
    output_dir = resolve_output_folder(spark, out_dir)
    return _store(
        market, "generation_records", market.generation, output_dir, "generation"
    )


def load_weather(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    period: Period = Period(),
) -> DataFrame:
    """Load temperature and pressure, keeping the latest observation per location and local hour."""
    market = Market(spark, data_dir, period)
    return _store(
        market,
        "weather_obs",
        market.weather,
        resolve_output_folder(spark, out_dir),
        "weather",
    )


def _store(
    market: Market, feed: str, df: DataFrame, output_dir: str, table: str
) -> DataFrame:
    return market.validating(
        [feed], output_dir, lambda: save(df, f"{output_dir}/{table}")
    )


def _land_and_read_feed(
    market: Market,
    feed: str,
    output_dir: str,
    writer: Callable[[DataFrame, str], None],
    reader: Callable[[SparkSession, str, str], DataFrame],
) -> Market:
    """Write an archived feed to the landing zone in its source file format, then read it back."""
    path = f"{output_dir}/landing/{feed}"
    market.check_columns(feed)
    writer(market.raw(feed), path)
    return Market(
        market.spark, period=market.period, **{feed: reader(market.spark, feed, path)}
    )
