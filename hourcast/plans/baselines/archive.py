"""Publishing and backfilling of forecast archives partitioned by origin day."""

from __future__ import annotations

from datetime import date, timedelta
from itertools import count, islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, to_date

from hourcast.config import DAY_AHEAD_HOURS, FIVE_DAY_HOURS
from hourcast.operators.timeline import build_timeline
from hourcast.plans.baselines.persistence import (
    AVERAGED_DAYS,
    build_daily_forecasts,
    filter_recent_days,
    forecast_same_hour_mean,
)
from hourcast.sources.history import PRICE_SCHEMA, archived_rows, with_replies
from hourcast.sources.market import Market
from hourcast.sources.releases import Release
from hourcast.sources.tables import Table, read_release
from hourcast.workspace import Folder, Scratch, resolve_output_folder

_PUBLISHED_SCHEMA = "series_id bigint, origin_day date, step int, ts timestamp_ntz, prediction double, run_no int"
_STEP_KEY = ["series_id", "origin_day", "step", "ts"]
_BACKFILL_SCHEMA = "series_id bigint, ts timestamp_ntz, origin_day date, n_inputs int, prediction double"


class PublishedForecasts:
    """A forecast table in which each run overwrites only its own (series, origin day) groups.

    Each run is committed atomically as one release. Earlier releases remain available for reads,
    diffs and rollback, and unchanged partitions are shared between releases.
    """

    def __init__(self, spark: SparkSession, path: str, file_format: str = "parquet"):
        self.table = Table(
            spark, path, _PUBLISHED_SCHEMA, "origin_day", file_format=file_format
        )

    def publish(self, forecast_df: DataFrame, run_no: int) -> Release:
        """Publish any forecast that has ``series_id``, ``ts``, ``step`` and ``prediction``."""
        metadata_exprs = {
            "origin_day": expr("date(timestampadd(HOUR, -step, ts))"),
            "run_no": lit(run_no),
        }
        with Scratch(self.table.spark) as scratch:
            staged_df = scratch.keep(
                forecast_df.withColumns(metadata_exprs).select(self.table.columns)
            )
            self.table.replace_groups(staged_df, ["series_id", "origin_day"])
        return self.table.releases.current()

    def changes(self, old: Release, new: Release) -> DataFrame:
        """Return the forecast steps ``added``, ``withdrawn`` or ``revised`` between two releases.

        Only partitions whose directories differ between the releases are read.
        """

        def read_changed_partitions(
            release: Release, other: Release, side: str
        ) -> DataFrame:
            changed_days = [
                day
                for day, folder in release.folders.items()
                if folder != other.folders.get(day)
            ]
            df = (
                read_release(self.table.spark, release, changed_days)
                if changed_days
                else self.table.read([])
            )
            return df.selectExpr(
                *_STEP_KEY, f"prediction AS {side}_prediction", f"true AS is_{side}"
            )

        change_type_sql = (
            "CASE WHEN is_old IS NULL THEN 'added' WHEN is_new IS NULL THEN 'withdrawn' "
            "WHEN NOT old_prediction <=> new_prediction THEN 'revised' END AS change"
        )
        joined_df = read_changed_partitions(old, new, "old").join(
            read_changed_partitions(new, old, "new"), _STEP_KEY, "full"
        )
        diff_df = joined_df.selectExpr(
            *_STEP_KEY, "old_prediction", "new_prediction", change_type_sql
        )
        return diff_df.where("change IS NOT NULL")


class Backfill:
    """A resumable backfill of daily baseline forecasts, processed in batches of origin days.

    A batch is marked complete only after its partitions are written, so an interruption loses at
    most one batch.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = Table(spark, path, _BACKFILL_SCHEMA, "origin_day")
        self._progress = Folder(spark, f"{path}/_finished")

    def finished_days(self) -> set[date]:
        """Return the completed origin days, ignoring lines truncated by an interrupted write."""
        file_contents = [
            self._progress.read_text(name) for name in self._progress.names()
        ]
        lines = [
            line for text in file_contents for line in text.splitlines(keepends=True)
        ]
        return {
            date.fromisoformat(line.strip()) for line in lines if line.endswith("\n")
        }

    def resume(
        self, prices_table: Table, origin_days: set[date], span_days: int
    ) -> bool:
        """Backfill the oldest batch of pending days and return whether any days remain.

        Only the weekly price partitions that the batch needs are read.
        """
        pending_days = sorted(origin_days - self.finished_days())
        if batch_days := pending_days[:span_days]:
            lookback_start = batch_days[0] - timedelta(days=AVERAGED_DAYS - 1)
            prices_df = prices_table.read_between(
                lookback_start - timedelta(days=6), batch_days[-1]
            )
            forecasts_df = build_daily_forecasts(prices_df).where(
                col("origin_day").isin(batch_days)
            )
            self.table.replace_partitions(forecasts_df)
            self._progress.write_text(
                f"{batch_days[0]}.txt", "".join(f"{day}\n" for day in batch_days)
            )
        return len(pending_days) > span_days


def publish_forecasts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Publish a five-day baseline from the archive, then a day-ahead one after merging replies.

    If a series' origin day is unchanged, the second run fully overwrites its first forecast.
    """
    published = PublishedForecasts(
        spark, f"{resolve_output_folder(spark, out_dir)}/published", file_format
    )
    _publish_both_runs(Market(spark, data_dir), published)
    return published.table.read()


def published_changes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the five-day and day-ahead releases and return the diff between them."""
    published = PublishedForecasts(
        spark, f"{resolve_output_folder(spark, out_dir)}/published"
    )
    return published.changes(*_publish_both_runs(Market(spark, data_dir), published))


def _publish_both_runs(market: Market, published: PublishedForecasts) -> list[Release]:
    """Publish the five-day and day-ahead baselines and return their releases.

    Price replies never move an origin earlier, so both runs need only each series' last archived
    day.
    """
    with Scratch(market.spark) as scratch:
        archive_df = scratch.keep(
            filter_recent_days(archived_rows(market), market.series, days=1)
        )
        merged_df = with_replies(archive_df, market.feed("price_replies").versions())
        return [
            published.publish(
                forecast_same_hour_mean(df, build_timeline(df, "series_id"), horizon),
                run_no,
            )
            for run_no, df, horizon in (
                (1, archive_df, FIVE_DAY_HOURS),
                (2, merged_df, DAY_AHEAD_HOURS),
            )
        ]


def backfill_forecasts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    span_days: int = 60,
    max_spans: int | None = None,
) -> DataFrame:
    """Backfill the averaging baseline's day-ahead forecast for every historical origin day.

    Each batch of ``span_days`` days resumes from persisted progress alone. ``max_spans`` limits the
    number of batches per run; rerun with the same ``out_dir`` to continue.
    """
    backfill = Backfill(spark, f"{resolve_output_folder(spark, out_dir)}/backfill")
    with Scratch(spark) as scratch:
        prices_table = Table.by_week(spark, f"{scratch.path}/prices", PRICE_SCHEMA)
        prices_table.create(lambda: Market(spark, data_dir).prices)
        origin_days = {
            day
            for (day,) in prices_table.read().select(to_date("ts")).distinct().collect()
        }
        for _ in islice(count(), max_spans):
            if not backfill.resume(prices_table, origin_days, span_days):
                break
    return backfill.table.read()
