"""Accuracy of published forecasts, evaluated once actual prices are available."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, last, to_date

from hourcast.config import FIVE_DAY_HOURS
from hourcast.functions.numeric import error_metrics
from hourcast.operators.bands import lead_day
from hourcast.operators.timeline import build_timeline
from hourcast.plans.baselines.persistence import (
    filter_recent_days,
    forecast_same_hour_mean,
)
from hourcast.sources.feeds import PRICE_KEY
from hourcast.sources.market import Market
from hourcast.sources.releases import ReleaseStore, publish
from hourcast.workspace import Scratch, resolve_output_folder, save

# Runs without model selection or prediction intervals lack some of these columns; they read as null.
_ISSUED_SCHEMA = (
    "estimator string, series_id bigint, ts timestamp_ntz, step int, "
    "prediction double, lower double, upper double"
)


def read_issued_forecasts(
    spark: SparkSession, out_dir: str, since: int = 1
) -> DataFrame:
    """Read all stored forecasts from release ``since`` onward, tagged with their ``release`` number."""
    return ReleaseStore(spark, out_dir).history("forecast", _ISSUED_SCHEMA, since)


def track_record(forecasts: DataFrame, prices: DataFrame) -> DataFrame:
    """Score ``read_issued_forecasts`` output against actual prices ``y``, by release, series and lead day.

    ``n_scored`` counts the ``n_issued`` hours that have both a prediction and a price; ``bias`` and
    ``mae`` are null if there are none. ``in_band`` is the fraction of prices within the prediction
    interval, where one exists. ``revision`` is the mean absolute change from each hour's previous
    non-null prediction, which measures forecast stability for downstream consumers.

    Prices earlier than the first forecast hour are filtered out before the join.
    """
    join_keys = list(PRICE_KEY)
    first_hour = forecasts.agg(F.min("ts")).scalar()
    actuals = prices.select(*join_keys, "y").where(col("ts") >= first_hour)
    release_window = Window.partitionBy(*join_keys, "estimator").orderBy("release")
    preceding_window = release_window.rowsBetween(Window.unboundedPreceding, -1)
    change = col("prediction") - last("prediction", ignorenulls=True).over(
        preceding_window
    )
    joined = forecasts.join(actuals, join_keys, "left").withColumn("change", change)
    return joined.groupBy(
        "release", "estimator", "series_id", lead_day(col("step"))
    ).agg(
        count("*").alias("n_issued"),
        *error_metrics("n_scored", "bias", "mae"),
        expr("avg(int(y BETWEEN lower AND upper)) AS in_band"),
        avg(F.abs("change")).alias("revision"),
    )


def replay_daily_releases(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, days: int = 3
) -> DataFrame:
    """Backfill daily releases of the five-day baseline forecast and return their accuracy metrics.

    Replays the ``days`` days before the latest date in the archive. Each release uses only prices
    up to the end of its own day. The result is a benchmark for a trained model's track record.
    """
    if days < 1:
        raise ValueError("at least one day must be replayed")
    market = Market(spark, data_dir)
    output_dir = f"{resolve_output_folder(spark, out_dir)}/replayed"
    since = ReleaseStore(spark, output_dir).current().number + 1
    price_date = to_date("ts")
    with Scratch(spark) as scratch:
        prices = scratch.keep(market.prices)
        if latest_date := prices.agg(F.max(price_date)).first()[0]:
            start_date = latest_date - timedelta(days)
            lookback = filter_recent_days(
                prices.where(price_date < start_date), market.series, days=1
            )
            recent = scratch.keep(
                lookback.select(prices.columns).union(
                    prices.where(price_date >= start_date)
                )
            )
            timeline = build_timeline(recent, "series_id")
            for day_offset in range(days):
                history = recent.where(price_date <= start_date + timedelta(day_offset))
                publish(
                    spark,
                    output_dir,
                    {
                        "forecast": forecast_same_hour_mean(
                            history, timeline, FIVE_DAY_HOURS
                        )
                    },
                )
        metrics = track_record(read_issued_forecasts(spark, output_dir, since), prices)
        return save(metrics.drop("estimator", "in_band"), f"{output_dir}/track_record")
