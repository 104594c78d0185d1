"""Data quality reports on the feeds, to review before relying on a forecast run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnotnull,
    isnull,
    kll_sketch_get_n_double,
    max_by,
    spark_partition_id,
    struct,
    to_date,
    when,
    xxhash64,
)

from hourcast.config import FIVE_DAY_HOURS, ForecastSettings
from hourcast.operators.grid import find_gaps, with_future_hours
from hourcast.operators.sets import union_with_label, union_all
from hourcast.sources.feeds import Feed
from hourcast.sources.market import FEEDS, Market, join_daily
from hourcast.sources.schemas import get_id_column

LARGE_FEEDS = ("price_ticks", "generation_records", "weather_obs")

# KLL sketches of this size have a rank error of about 0.02%. They are first merged into
# _MERGE_GROUPS groups so that no single task receives every partition's sketch.
_QUANTILE_SKETCH_SIZE = 16_384
_MERGE_GROUPS = 128

# HyperLogLog distinct counts use 2^14 buckets, for a standard error below 1%.
_SKETCH_BITS = 14


def count_feed_outcomes(feed: Feed) -> DataFrame:
    """Count a feed's raw rows by load outcome. The counts sum to the feed's total row count."""
    status_code = when(isnotnull("reason"), 0).when(~feed.in_period, 1).otherwise(2)
    is_complete = F.expr(" AND ".join(f"{name} IS NOT NULL" for name in feed.values))
    rows = feed.rows.withColumns({"fate": status_code, **feed.values})
    per_version = rows.groupBy(
        "fate", *feed.key, *feed.version, is_complete.alias("full")
    ).count()
    per_key = per_version.groupBy("fate", *feed.key).agg(
        F.expr("sum(count - 1) AS copies"),
        F.expr("count(*) AS versions"),
        max_by("full", struct(*feed.version)).alias("full"),
    )
    count_exprs = {
        "repeat": "copies",
        "rejected": "if(fate = 0, versions, 0)",
        "too_early": "if(fate = 1, versions, 0)",
        "superseded": "if(fate = 2, versions - 1, 0)",
        "incomplete": "int(fate = 2 AND NOT full)",
        "complete": "int(fate = 2 AND full)",
    }
    totals = [
        F.expr(f"coalesce(sum({expr}), 0) AS {name}")
        for name, expr in count_exprs.items()
    ]
    return per_key.agg(*totals).unpivot([], list(count_exprs), "outcome", "n_rows")


def feed_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report raw row counts by load outcome for the three large hourly feeds."""
    market = Market(spark, data_dir)
    return union_with_label(
        {table: count_feed_outcomes(market.feed(table)) for table in LARGE_FEEDS},
        "feed",
    )


def quarantine_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count quarantined rows per feed and reason, with the lowest row ID in each group."""
    market = Market(spark, data_dir)
    reason_counts = {
        table: market.rejected(table)
        .groupBy("reason")
        .agg(count("*").alias("n_rows"), F.min(get_id_column(table)).alias("first_id"))
        for table in FEEDS
    }
    return union_with_label(reason_counts, "feed")


def series_readiness(
    spark: SparkSession,
    data_dir: str,
    settings: ForecastSettings = ForecastSettings(horizon=FIVE_DAY_HOURS),
) -> DataFrame:
    """Report whether each series can be backtested and forecast, with the reason if not."""
    market = Market(spark, data_dir, settings.period)
    hours = with_future_hours(market.prices, market.series, settings.horizon)
    model_days = market.calendar.where(
        col("day_key") >= settings.period.first_model_day
    )
    flagged = join_daily(hours, model_days.selectExpr("day_key", "true AS counts"))
    counts = flagged.groupBy("series_id").agg(
        F.expr("max(if(step = 0, ts, NULL)) AS last_ts"),
        F.expr("count_if(counts AND step = 0) AS n_train"),
        F.expr("count_if(counts AND step = 0 AND y IS NULL) AS n_null_y"),
        F.expr("count_if(counts AND step > 0) AS n_pred"),
    )
    ids_per_table = [
        market.raw(table).select("series_id")
        for table in ("price_series", "price_ticks")
    ]
    status = (
        when(isnull("last_ts"), "no_prices")
        .when(col("n_train") <= settings.reserved_rows, "too_short")
        .when(col("n_pred") < settings.horizon, "calendar_gap")
        .otherwise("ready")
    )
    series_ids = union_all(ids_per_table).distinct()
    return (
        series_ids.join(counts, "series_id", "left")
        .fillna(0)
        .withColumn("status", status)
    )


def price_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ranges of missing prices within each series that need to be backfilled."""
    market = Market(spark, data_dir)
    return find_gaps(market.prices, market.series, "y")


def approx_feed_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct series and series-hours in the archive per delivery day, to detect outages.

    Only fixed-size HyperLogLog sketches are shuffled, not the ticks themselves.
    """
    ticks = Market(spark, data_dir).feed("price_ticks").versions()
    sketch_inputs = {
        "approx_series": col("series_id"),
        "approx_slots": xxhash64("series_id", "ts"),
    }
    estimates = [
        hll_sketch_estimate(hll_sketch_agg(column, _SKETCH_BITS)).alias(name)
        for name, column in sketch_inputs.items()
    ]
    by_day = ticks.groupBy(to_date("ts").alias("day_key"))
    return by_day.agg(count("*").alias("n_rows"), *estimates)


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles 1 to 99 of the price and every hourly covariate, to detect outliers."""
    market = Market(spark, data_dir)
    probabilities = ", ".join(f"{pct / 100}D" for pct in range(1, 100))

    def build_partial_sketches(feed: Feed) -> DataFrame:
        sketch_aggs = [
            F.expr(f"kll_sketch_agg_double({name}, {_QUANTILE_SKETCH_SIZE}) AS {name}")
            for name in feed.values
        ]
        sketches = (
            feed.current()
            .groupBy(spark_partition_id() % _MERGE_GROUPS)
            .agg(*sketch_aggs)
        )
        return sketches.unpivot([], list(feed.values), "feature", "sketch")

    tables = (*LARGE_FEEDS, "consumption_replies")
    quantiles_expr = f"kll_sketch_get_quantile_double(sketch, array({probabilities}))"
    return (
        union_all(build_partial_sketches(market.feed(table)) for table in tables)
        .groupBy("feature")
        .agg(F.expr(f"kll_merge_agg_double(sketch, {_QUANTILE_SKETCH_SIZE}) AS sketch"))
        .withColumn("n_values", kll_sketch_get_n_double("sketch"))
        .selectExpr(
            "*",
            f"posexplode(if(n_values > 0, {quantiles_expr}, NULL)) AS (nth, estimate)",
        )
        .selectExpr("feature", "nth + 1 AS pct", "n_values", "estimate")
    )
