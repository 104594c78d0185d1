"""Streaming jobs for the covariate tables: prices with consumption, and pivoted zone weather."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hourcast.config import REALISED_LAG
from hourcast.functions.clock import add_hours, week_start
from hourcast.operators.sets import build_bitmap_filter, union_all
from hourcast.operators.skew import salted_join, get_sort_partition_count
from hourcast.operators.versions import get_latest_records
from hourcast.plans.features.zones import (
    LOCATION_KEY,
    WEATHER_COLUMNS,
    filter_listed_cities,
    pivot_weather,
    with_zone_id,
)
from hourcast.sources import feeds
from hourcast.sources.feeds import (
    PRICE_KEY,
    REPLY_VERSION,
    TICK_VERSION,
    WEATHER_KEY,
    WEATHER_VERSION,
    ZONE_KEY,
)
from hourcast.sources.market import Market
from hourcast.sources.tables import Table
from hourcast.streaming.job import StreamJob, replay
from hourcast.streaming.prices import TICK_HISTORY_SCHEMA
from hourcast.workspace import COMPACT_PARQUET, Scratch


class ConsumptionJoin(StreamJob):
    """Join prices to their zone's previous-day consumption, regardless of arrival order.

    Consumption is stored under the price hour it joins to, so both tables share week partitions.
    """

    feeds = ("price_ticks", "consumption_replies")

    def __init__(self, market: Market, out_dir: str | None = None):
        super().__init__(market, out_dir)
        self.consumption = Table.by_week(
            self.spark,
            f"{self.out}/consumption_day_before",
            "zone_id bigint, ts timestamp_ntz, consumption_day_before double, "
            "fetched_at timestamp_ntz, reply_id bigint, position int",
            key="zone_id",
        )
        schema = f"{TICK_HISTORY_SCHEMA}, zone_id bigint, consumption_day_before double"
        path = f"{self.out}/prices_with_consumption"
        self.joined = Table.by_week(self.spark, path, schema, key="series_id")

    def events(self, ticks: DataFrame, replies: DataFrame) -> DataFrame:
        period = self.market.period
        consumption = (
            feeds.consumption_replies(replies, period)
            .versions()
            .withColumn("ts", add_hours("ts", REALISED_LAG))
            .withColumnRenamed("consumption", "consumption_day_before")
        )
        return union_all([feeds.price_ticks(ticks, period).versions(), consumption])

    def apply(self, batch: DataFrame, batch_id: int, scratch: Scratch) -> None:
        """Recompute the join for prices with a new tick or new consumption in their zone."""
        replies = batch.where("reply_id IS NOT NULL")
        weeks = self.consumption.upsert(replies, ZONE_KEY, REPLY_VERSION)
        reply_zones = replies.select("zone_id").distinct()
        affected_series = self.market.raw("price_series").join(
            reply_zones, "zone_id", "semi"
        )
        stored = self.joined.read(weeks, keys=affected_series).where(
            build_bitmap_filter(replies, ZONE_KEY)
        )
        ticks = batch.where("tick_id IS NOT NULL").select(
            *PRICE_KEY, "y", *TICK_VERSION
        )
        ticks_with_zone = with_zone_id(ticks, self.market)
        stale_prices = stored.join(replies.hint("merge"), list(ZONE_KEY), "semi")
        stale_prices = scratch.keep(
            stale_prices.select(ticks_with_zone.columns), **COMPACT_PARQUET
        )
        tick_zones = with_zone_id(
            ticks.select("series_id").distinct(), self.market
        ).select("zone_id")
        consumption = self.consumption.read(
            weeks | self.joined.partitions_of(ticks), keys=reply_zones.union(tick_zones)
        )
        num_partitions = get_sort_partition_count(
            self.spark, batch.count() + stale_prices.count()
        )
        updates = self._rejoined(
            stale_prices.union(ticks_with_zone),
            consumption.drop(*REPLY_VERSION),
            num_partitions,
        )
        self.joined.upsert(updates, PRICE_KEY, TICK_VERSION, is_dealt=True)

    @staticmethod
    def _rejoined(
        price_versions: DataFrame, consumption: DataFrame, num_partitions: int
    ) -> DataFrame:
        """Join the latest version of each price to the consumption for its zone and hour.

        Both sides are range-partitioned by week, zone and hour. Deduplication, the join and the
        write share that one shuffle, which also avoids skew from large zones or series that are
        reloaded often.
        """
        join_keys = ["week", *ZONE_KEY]
        value_col = "consumption_day_before"
        combined = union_all([price_versions, consumption.where("zone_id IS NOT NULL")])
        partitioned = combined.withColumn("week", week_start("ts")).repartitionByRange(
            num_partitions, *join_keys
        )
        latest = get_latest_records(
            partitioned, [*join_keys, "series_id"], TICK_VERSION
        )
        zone_consumption = F.max(value_col).over(Window.partitionBy(*join_keys))
        return latest.withColumn(value_col, zone_consumption).where(
            "tick_id IS NOT NULL"
        )

    def result(self) -> DataFrame:
        return self.joined.read().drop(*TICK_VERSION)


class WeatherWide(StreamJob):
    """Pivot each zone's weather by city, at the timestamps of the zone's anchor city.

    The anchor is the first city in the zone's list that has any observations.
    """

    feeds = ("weather_obs",)

    def __init__(self, market: Market, out_dir: str | None = None):
        super().__init__(market, out_dir)
        self.weather = Table.by_week(
            self.spark,
            f"{self.out}/weather",
            "latitude double, longitude double, ts timestamp_ntz, air_temp double, pres double, "
            "fetched_at timestamp_ntz, obs_id bigint",
            key="latitude",
        )
        self.anchors = Table.by_key(
            self.spark,
            f"{self.out}/anchors",
            "zone_id bigint, anchor_pos int",
            "zone_id",
        )
        weather_ddl = ", ".join(f"{name} double" for name in WEATHER_COLUMNS)
        schema = f"zone_id bigint, ts timestamp_ntz, {weather_ddl}"
        self.wide = Table.by_week(
            self.spark, f"{self.out}/weather_wide", schema, key="zone_id"
        )

    def events(self, observations: DataFrame) -> DataFrame:
        return feeds.weather_obs(observations, self.market.period).versions()

    def apply(self, batch: DataFrame, batch_id: int, scratch: Scratch) -> None:
        """Rebuild the zone hours in the batch, and the whole of any zone whose anchor changes.

        Anchors are written last, so that a retried batch still detects the change.
        """
        cities = filter_listed_cities(self.market.raw("zone_cities"))
        zone_hours = scratch.keep(
            salted_join(
                batch.select(*WEATHER_KEY), cities, LOCATION_KEY, spread_by="ts"
            )
        )
        stored_anchors = self.anchors.read(keys=zone_hours)
        changed_anchors = scratch.keep(
            zone_hours.groupBy("zone_id")
            .agg(F.min("list_pos").alias("anchor_pos"))
            .join(
                stored_anchors.withColumnRenamed("anchor_pos", "earlier_pos"),
                "zone_id",
                "left",
            )
            .where("earlier_pos IS NULL OR anchor_pos < earlier_pos")
            .drop("earlier_pos")
        )
        self.weather.upsert(batch, WEATHER_KEY, WEATHER_VERSION)
        anchors = stored_anchors.join(changed_anchors, "zone_id", "anti").unionByName(
            changed_anchors
        )
        anchor_positions = anchors.withColumnRenamed("anchor_pos", "first_pos")

        affected_cities = cities.join(
            zone_hours.select("zone_id").distinct(), "zone_id"
        )
        weather = self.weather.read(
            self.weather.partitions_of(batch), keys=affected_cities
        )
        updates = (
            pivot_weather(affected_cities, weather)
            .join(anchor_positions, ["zone_id", "first_pos"], "semi")
            .join(zone_hours, list(ZONE_KEY), "semi")
        )
        if changed_anchors.isEmpty():
            self.wide.upsert(updates, ZONE_KEY)
        else:
            stale_rows = self.wide.read(keys=changed_anchors).join(
                changed_anchors, "zone_id", "semi"
            )
            self.wide.replace_groups(
                updates, ZONE_KEY, union_all([zone_hours, stale_rows])
            )
            self.anchors.replace_groups(changed_anchors, ["zone_id"])

    def result(self) -> DataFrame:
        return self.wide.read()


def stream_consumption_join(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream ticks and consumption replies, joining prices to previous-day zone consumption."""
    return replay(ConsumptionJoin(Market(spark, data_dir), out_dir))


def stream_weather_wide(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream the weather observations into each zone's wide weather table."""
    return replay(WeatherWide(Market(spark, data_dir), out_dir))
