"""A single entry point to a market's raw tables and the cleaned tables derived from them."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date
from functools import cached_property, partial
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, explode, to_date

from hourcast.config import Period
from hourcast.functions.clock import (
    hour_start,
    timestamp_ntz_literal,
    is_time_text_in_period,
    extract_wall_clock_text,
)
from hourcast.operators.skew import (
    hot_keys,
    leaves_cores_idle,
    get_sort_partition_count,
)
from hourcast.operators.timeline import (
    MixedTimeline,
    SlicedTimeline,
    Timeline,
    build_timeline,
)
from hourcast.operators.versions import get_latest_records
from hourcast.sources import feeds
from hourcast.sources.feeds import Feed
from hourcast.sources.files import read_parquet, require_columns
from hourcast.sources.schemas import get_id_column
from hourcast.workspace import save, run_concurrently

T = TypeVar("T")

# A cleaned daily table has at most one row per date (36,525 per century) regardless of market size,
# so it is safe to broadcast and to order in an unpartitioned window.
DAYS = Timeline((), ("day_key",))

_PERIOD_FEEDS = {
    "price_ticks": feeds.price_ticks,
    "price_replies": feeds.price_replies,
    "consumption_replies": feeds.consumption_replies,
    "generation_records": feeds.generation_records,
    "weather_obs": feeds.weather_obs,
    "gas_replies": feeds.gas_replies,
}
_NON_PERIOD_FEEDS = {
    "fx_lines": feeds.fx_lines,
    "calendar_lines": feeds.calendar_lines,
    "forecast_requests": feeds.forecast_requests,
}
FEEDS = (*_PERIOD_FEEDS, *_NON_PERIOD_FEEDS)


def join_daily(rows: DataFrame, daily_df: DataFrame, how: str = "left") -> DataFrame:
    """Broadcast join a table with one row per ``day_key`` to hourly rows, avoiding a shuffle."""
    return rows.withColumn("day_key", to_date("ts")).join(
        broadcast(daily_df), "day_key", how
    )


class Market:
    """Lazy access to ``<data_dir>/<table>.parquet``; a job reads only the tables it uses.

    A DataFrame passed under a raw table's name overrides the file. A cleaned ``history`` with
    ``series_id``, ``ts`` and ``y`` replaces the tick archive as the source of prices.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str | None = None,
        period: Period = Period(),
        history: DataFrame | None = None,
        **tables: DataFrame,
    ):
        for table, df in tables.items():
            require_columns(table, df.columns)
        self.spark = spark
        self.data_dir = data_dir
        self.period = period
        self._history = history
        self._given = tables
        self._tables = dict(tables)

    def during(self, period: Period) -> Market:
        return Market(self.spark, self.data_dir, period, self._history, **self._given)

    def with_history(self, history: DataFrame) -> Market:
        return Market(self.spark, self.data_dir, self.period, history, **self._given)

    def raw(self, table: str) -> DataFrame:
        if table not in self._tables:
            self._tables[table] = read_parquet(self.spark, table, self._path(table))
        return self._tables[table]

    def feed(self, table: str) -> Feed:
        """Return a raw table's ``Feed``. A small tick archive is repartitioned to use all cores."""
        raw_df = self.raw(table)
        if table == "price_ticks" and leaves_cores_idle(raw_df):
            raw_df = raw_df.repartition(
                self.spark.sparkContext.defaultParallelism, get_id_column(table)
            )
        return self._screened(table, raw_df)

    def check_columns(self, table: str) -> None:
        if table not in self._given:
            require_columns(table, self.spark.read.parquet(self._path(table)).columns)

    def rejected(self, table: str) -> DataFrame:
        """Return a feed's distinct invalid rows with their rejection ``reason``."""
        return self._screened(table, self.raw(table)).rejected().distinct()

    def quarantine(self, table: str, out_dir: str) -> DataFrame:
        return save(self.rejected(table), f"{out_dir}/quarantine/{table}")

    def validating(
        self, tables: Sequence[str], out_dir: str, step: Callable[[], T]
    ) -> T:
        """Check required columns, then run ``step`` and quarantine rejected rows concurrently."""
        if self._history is not None:
            tables = [table for table in tables if table != "price_ticks"]
        run_concurrently(
            self.spark, [partial(self.check_columns, table) for table in tables]
        )
        quarantine_tasks = [
            partial(self.quarantine, table, out_dir) for table in tables
        ]
        return run_concurrently(self.spark, [step, *quarantine_tasks])[0]

    def current_prices(self, *extra_cols: str) -> DataFrame:
        """Return ``series_id``, ``ts``, the latest archived price ``y`` and any version columns.

        Most downstream jobs work per series, so ticks are shuffled by series once and that
        partitioning serves both deduplication and later steps. Hot series, reloaded often enough
        to skew a task, are first deduplicated to one tick per timestamp across all partitions.
        """
        ticks_df = self.raw("price_ticks")
        hot_series_ids = self._hot_series
        if hot_series_ids is None or isinstance(
            self.series, SlicedTimeline | MixedTimeline
        ):
            return self.feed("price_ticks").current(*extra_cols)
        num_partitions = get_sort_partition_count(self.spark, ticks_df.count())
        if hot_series_ids:
            ticks_df = ticks_df.where(is_time_text_in_period("time_text", self.period))
            is_hot = col("series_id").isin(hot_series_ids)
            hot_ticks_df = ticks_df.where(is_hot).withColumn(
                "time_text", extract_wall_clock_text("time_text")
            )
            deduped_df = get_latest_records(
                hot_ticks_df, ["series_id", "time_text"], feeds.TICK_VERSION
            )
            ticks_df = ticks_df.where(~is_hot).unionByName(deduped_df)
        if leaves_cores_idle(self.raw("price_ticks")):
            repartitioned_df = ticks_df.repartition(num_partitions, "series_id")
            return feeds.price_ticks(repartitioned_df, self.period).current(*extra_cols)
        return feeds.price_ticks(ticks_df, self.period).current_by(
            "series_id", num_partitions, *extra_cols
        )

    @cached_property
    def prices(self) -> DataFrame:
        if self._history is None:
            return self.current_prices()
        in_period = to_date("ts").between(
            self.period.start, self.period.end or date.max
        )
        if self.period.origin:
            in_period &= hour_start("ts") <= timestamp_ntz_literal(self.period.origin)
        return self._history.select("series_id", "ts", "y").where(in_period)

    @cached_property
    def last_hours(self) -> DataFrame:
        """Each series' latest timestamp, truncated to ``last_hour``, even if its price is null."""
        prices_df = (
            self.feed("price_ticks").versions()
            if self._history is None
            else self.prices
        )
        return prices_df.groupBy("series_id").agg(
            hour_start(F.max("ts")).alias("last_hour")
        )

    @cached_property
    def series_ids(self) -> DataFrame:
        """The distinct series IDs in the price source, including series with no valid rows."""
        source_df = self.raw("price_ticks") if self._history is None else self._history
        return source_df.select("series_id").distinct()

    @cached_property
    def calendar(self) -> DataFrame:
        return self.feed("calendar_lines").current()

    @cached_property
    def gas_prices(self) -> DataFrame:
        return self.feed("gas_replies").current()

    @cached_property
    def fx_rates(self) -> DataFrame:
        """All exchange rates up to the period's end, to avoid look-ahead in backdated runs."""
        rates_df = self.feed("fx_lines").current()
        return (
            rates_df.where(col("day_key") <= self.period.end)
            if self.period.end
            else rates_df
        )

    @cached_property
    def consumption(self) -> DataFrame:
        return self.feed("consumption_replies").current()

    @cached_property
    def generation(self) -> DataFrame:
        self.check_columns("generation_records")
        return self.feed("generation_records").current()

    @cached_property
    def weather(self) -> DataFrame:
        return self.feed("weather_obs").current()

    @cached_property
    def requests(self) -> DataFrame:
        return self.feed("forecast_requests").versions().distinct()

    @cached_property
    def series(self) -> Timeline:
        """The ``Timeline`` ordering each price series. Only hot series can overload one task."""
        if self._history is not None:
            return build_timeline(self._history, "series_id")
        ticks_df = self.raw("price_ticks")
        hot_series_ids = self._hot_series
        if hot_series_ids == []:
            return Timeline(("series_id",))
        candidates_df = (
            ticks_df
            if hot_series_ids is None
            else ticks_df.where(col("series_id").isin(hot_series_ids))
        )
        return build_timeline(
            candidates_df, "series_id", extract_wall_clock_text("time_text")
        )

    def zones(self, table: str) -> Timeline:
        """Build the per-zone ``Timeline`` for the generation, consumption or weather table."""
        df = self.raw(table)
        if table == "weather_obs":
            return build_timeline(df, "zone_id", "time_utc")
        if table == "consumption_replies":
            df = df.select(explode("times").alias("time_text"))
        return build_timeline(df, "zone_id", extract_wall_clock_text("time_text"))

    @cached_property
    def _hot_series(self) -> list[object] | None:
        return hot_keys(self.raw("price_ticks"), "series_id")

    def _screened(self, table: str, rows: DataFrame) -> Feed:
        if table in _NON_PERIOD_FEEDS:
            return _NON_PERIOD_FEEDS[table](rows)
        return _PERIOD_FEEDS[table](rows, self.period)

    def _path(self, table: str) -> str:
        if self.data_dir is None:
            raise ValueError(
                f"{table} is needed: pass it as a DataFrame, or name a data folder"
            )
        return f"{self.data_dir}/{table}.parquet"
