"""Jobs that apply price corrections or reconstruct the price history at a point in time."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hourcast.config import Period
from hourcast.functions.clock import timestamp_ntz_literal, extract_wall_clock_text
from hourcast.operators.skew import get_group_limit, find_large_groups
from hourcast.operators.timeline import SlicedTimeline, Timeline
from hourcast.operators.versions import build_validity_intervals
from hourcast.sources.feeds import PRICE_KEY, TICK_VERSION
from hourcast.sources.history import PriceHistory
from hourcast.sources.market import Market
from hourcast.workspace import resolve_output_folder, save

_FETCH_MINUTE_EXPR = "bigint(fetched_at - timestamp_ntz'0001-01-01') DIV 60"


def merge_price_replies(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert new and corrected prices into the stored history and return the full table.

    The archive is loaded on the first run only. ``outcome`` compares each row with that load.
    """
    market = Market(spark, data_dir)
    history = PriceHistory(
        spark, f"{resolve_output_folder(spark, out_dir)}/price_history"
    )
    history.seed(market)
    history.merge(market.feed("price_replies").versions())
    return history.outcomes()


def prices_as_of(
    spark: SparkSession, data_dir: str, as_of: datetime = datetime(2021, 3, 15, 18)
) -> DataFrame:
    """Return a point-in-time snapshot of the price history.

    Only ticks fetched at or before ``as_of`` are included, and the history ends on that date.
    """
    ticks = Market(spark, data_dir, Period(end=as_of.date())).feed("price_ticks")
    return ticks.where(col("fetched_at") <= timestamp_ntz_literal(as_of)).current(
        "tick_id", "fetched_at"
    )


def price_revisions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write every revision of each hourly price with its validity interval (SCD Type 2)."""
    market = Market(spark, data_dir)
    raw_df = market.raw("price_ticks")
    group_limit = get_group_limit(spark)
    skewed_hours_df = find_large_groups(
        raw_df, ["series_id", extract_wall_clock_text("time_text")], group_limit
    )
    versions_df = market.feed("price_ticks").versions()
    timeline = Timeline(PRICE_KEY, TICK_VERSION)
    if raw_df.count() > group_limit and not skewed_hours_df.isEmpty():
        versions_df = versions_df.distinct()
        timeline = SlicedTimeline(PRICE_KEY, TICK_VERSION, slice_of=_FETCH_MINUTE_EXPR)
    intervals_df = build_validity_intervals(versions_df, timeline, "y")
    return save(intervals_df, f"{resolve_output_folder(spark, out_dir)}/price_versions")
