"""Ingestion steps exposed as standalone jobs, for tracing how raw rows are cleaned."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from hourcast.config import Period
from hourcast.functions.clock import format_wall_clock, parse_wall_clock
from hourcast.sources.feeds import PRICE_KEY, explode_zipped_arrays
from hourcast.sources.market import Market

FEBRUARY_2021 = Period(date(2021, 2, 1), date(2021, 2, 28))


def zip_feed_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the price replies into one row per (time, price) pair, before validation."""
    return explode_zipped_arrays(
        Market(spark, data_dir).raw("price_replies"), "prices", "price"
    )


def wall_clock_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tick's ``time_text`` and its parsed timestamp, or null if parsing fails."""
    return (
        Market(spark, data_dir)
        .feed("price_ticks")
        .rows.select("tick_id", "time_text", "ts")
    )


def format_parse_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct ``time_text`` in the archive with its count and normalized form."""
    ticks_df = Market(spark, data_dir).raw("price_ticks")
    counts_df = ticks_df.groupBy("time_text").agg(count("*").alias("n_ticks"))
    return counts_df.withColumn(
        "standard_text", format_wall_clock(parse_wall_clock("time_text"))
    )


def to_local_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each weather observation's timestamp in UTC and in the market's local time."""
    return (
        Market(spark, data_dir)
        .feed("weather_obs")
        .rows.select("obs_id", "time_utc", "ts")
    )


def conform_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the required columns of all valid generation records, including superseded ones."""
    return Market(spark, data_dir).feed("generation_records").versions()


def dedup_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated price history with the source tick of each price."""
    return Market(spark, data_dir).current_prices("tick_id", "fetched_at")


def filter_time_range(
    spark: SparkSession, data_dir: str, period: Period = FEBRUARY_2021
) -> DataFrame:
    """Return the prices in a date range. Files and row groups outside the range are pruned."""
    return Market(spark, data_dir, period).prices


def sort_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price history sorted by series and timestamp, for export."""
    return Market(spark, data_dir).prices.orderBy(*PRICE_KEY)
