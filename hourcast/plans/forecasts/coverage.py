"""Coverage reports for the series and hours missing from a forecast."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from hourcast.config import FIVE_DAY_HOURS, ForecastSettings
from hourcast.operators.grid import explode_horizon
from hourcast.plans.features.frame import (
    late_series,
    find_rows_missing_calendar,
    get_series_origins,
)
from hourcast.plans.forecasts.design import DesignMatrix
from hourcast.sources.market import Market
from hourcast.sources.releases import DraftRelease, ReleaseStore
from hourcast.workspace import Scratch, resolve_output_folder


def write_reports(
    market: Market, design: DesignMatrix, draft: DraftRelease, scratch: Scratch
) -> dict[str, DataFrame]:
    """Write the forecast coverage reports to the draft release. No fitted model is required.

    - ``lost_hours``: hours dropped from series with enough history because the date is missing from
      the calendar. Together with the forecast rows, these cover the full horizon.
    - ``coverage``: every series with its ``status``: complete, partial, lost or too_short.
    - ``short_series``: series too short to train on, with their actual and required row counts.
    - ``late_series``: series with stale prices, and how many hours they are behind.
    """
    settings = design.settings
    last_hours = scratch.keep(market.last_hours)
    lengths = design.series.select("series_id", "n_train")
    is_trainable = f"n_train > {settings.reserved_rows}"
    origins = get_series_origins(market, last_hours).join(
        lengths.where(is_trainable), "series_id", "semi"
    )
    lost_hours = find_rows_missing_calendar(
        explode_horizon(origins, settings.horizon), market, settings.features
    )
    lost_hours = lost_hours.select("series_id", "origin", "step", "ts", "day_key")
    tables = draft.add_all(
        {"lost_hours": lost_hours, "late_series": late_series(market, last_hours)}
    )

    lost_counts = tables["lost_hours"].groupBy("series_id")
    lost_counts = lost_counts.agg(
        count("*").alias("n_lost"), F.min("day_key").alias("first_lost_day")
    )
    status = (
        f"CASE WHEN NOT {is_trainable} THEN 'too_short' WHEN n_lost = {settings.horizon} THEN 'lost' "
        "WHEN n_lost > 0 THEN 'partial' ELSE 'complete' END AS status"
    )
    n_forecast = f"if({is_trainable}, {settings.horizon} - n_lost, 0) AS n_forecast"
    coverage = draft.add(
        "coverage",
        market.series_ids.join(lengths, "series_id", "left")
        .join(lost_counts, "series_id", "left")
        .fillna(0, ["n_train", "n_lost"])
        .selectExpr(
            "series_id", "n_train", n_forecast, "n_lost", "first_lost_day", status
        ),
    )
    short_series = design.too_short(coverage.select(lengths.columns))
    return {
        **tables,
        "coverage": coverage,
        "short_series": draft.add("short_series", short_series),
    }


def forecast_coverage(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: ForecastSettings = ForecastSettings(),
    horizon: int = FIVE_DAY_HOURS,
) -> DataFrame:
    """Report each series' forecastable hours and the reason for any gaps, without fitting models."""
    market = Market(spark, data_dir, settings.period)
    draft = ReleaseStore(
        spark, f"{resolve_output_folder(spark, out_dir)}/dry_run"
    ).draft()
    with Scratch(spark) as scratch:
        design = DesignMatrix.for_scoring(
            market, replace(settings, horizon=horizon), scratch
        )
        coverage = write_reports(market, design, draft, scratch)["coverage"]
    draft.publish()
    return coverage
