"""Descriptive statistics for prices and the daily rates used as model inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, expr, hour

from hourcast.config import FIVE_DAY_HOURS
from hourcast.functions.calendar import day_type, season
from hourcast.plans.features.frame import (
    RATE_COLUMNS,
    drop_warmup_rows,
    build_series_hours,
    with_daily_rates,
)
from hourcast.sources.market import Market


def seasonal_price_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each series' prices by season, day type and hour."""
    group_exprs = {"season": season("ts"), "day_type": day_type(), "hour": hour("ts")}
    return (
        build_series_hours(Market(spark, data_dir))
        .where("y IS NOT NULL")
        .withColumns(group_exprs)
        .groupBy("series_id", *group_exprs)
        .agg(
            count("*").alias("n_prices"),
            avg("y").alias("mean_y"),
            F.min("y").alias("min_y"),
            F.max("y").alias("max_y"),
        )
    )


def covariate_staleness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often the gas price and exchange rate are forward-filled, and their maximum age."""
    market = Market(spark, data_dir)
    quote_date_exprs = {
        rate: expr(f"if({rate} IS NULL, NULL, day_key)") for rate in RATE_COLUMNS
    }
    quote_dates_df = with_daily_rates(
        build_series_hours(market, FIVE_DAY_HOURS), market
    ).withColumns(quote_date_exprs)
    filled_df = drop_warmup_rows(
        market.series.filled(quote_dates_df, RATE_COLUMNS), market.period
    )
    ages_sql = ", ".join(
        f"'{rate}', datediff(day_key, {rate})" for rate in RATE_COLUMNS
    )
    return (
        filled_df.selectExpr(
            "series_id",
            "split",
            f"stack({len(RATE_COLUMNS)}, {ages_sql}) AS (covariate, age)",
        )
        .groupBy("series_id", "split", "covariate")
        .agg(
            expr("count_if(age = 0) AS n_fresh"),
            expr("count_if(age > 0) AS n_filled"),
            expr("count_if(age IS NULL) AS n_missing"),
            expr("max(age) AS max_age_days"),
        )
    )
