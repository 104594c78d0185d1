"""Recursive forecasts and backtests for rule-based baselines on the model frame."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, expr, get, isnotnull, when

from hourcast.config import (
    DAY_AHEAD_HOURS,
    FIVE_DAY_HOURS,
    PRICE_LAGS,
    Folds,
    ForecastSettings,
)
from hourcast.functions.calendar import day_part, day_type
from hourcast.functions.numeric import error_metrics, mean_ignoring_nulls
from hourcast.operators.folds import (
    average_folds,
    first_training_fold,
    fold_scores,
    explode_folds,
    validation_rows,
)
from hourcast.operators.recursion import predict_recursively, make_rule_scorer
from hourcast.operators.windows import lag_name, lag_names, with_lags
from hourcast.plans.features.frame import with_row_positions, build_price_rows
from hourcast.sources.feeds import PRICE_KEY
from hourcast.sources.market import Market
from hourcast.workspace import resolve_output_folder, save

YESTERDAY_LAG_COLUMN = lag_name("y", DAY_AHEAD_HOURS)
WEEKEND_DISCOUNT = 20


def lag_mean_rule(lags: Sequence[int] = PRICE_LAGS) -> Column:
    """Return the mean of the non-null lags, minus ``WEEKEND_DISCOUNT`` on weekends."""
    return mean_ignoring_nulls(lag_names(["y"], lags)) - WEEKEND_DISCOUNT * col(
        "is_weekend"
    )


def backtest_rule(
    market: Market, rule: Column, lags: Sequence[int], folds: Folds
) -> DataFrame:
    """Score a rule per series and fold without leaking the fold's validation prices."""
    validation_df = validation_rows(
        with_row_positions(build_price_rows(market), market, lags), folds
    )
    predictions_df = predict_recursively(
        validation_df, ["series_id", "fold"], lags, folds.rows, make_rule_scorer(rule)
    )
    return fold_scores(predictions_df, ["series_id"])


def recursive_forecast(
    spark: SparkSession,
    data_dir: str,
    rule: Column | None = None,
    lags: Sequence[int] = PRICE_LAGS,
    horizon: int = FIVE_DAY_HOURS,
) -> DataFrame:
    """Forecast all series with a scoring rule, feeding its predictions back as lags.

    The rule can be any expression over ``lag_<n>_y``, ``ts`` and the holiday flags.
    """
    market = Market(spark, data_dir)
    scorer = make_rule_scorer(lag_mean_rule(lags) if rule is None else rule)
    future_df = with_lags(
        build_price_rows(market, horizon), market.series, ["y"], lags
    ).where("step > 0")
    predictions_df = predict_recursively(
        future_df, ["series_id"], lags, horizon, scorer
    )
    return predictions_df.select("series_id", "ts", "step", "prediction")


def backtest_naive(
    spark: SparkSession, data_dir: str, folds: Folds = Folds()
) -> DataFrame:
    """Backtest the naive previous-day baseline, the benchmark for all other models."""
    return backtest_rule(
        Market(spark, data_dir), col(YESTERDAY_LAG_COLUMN), [DAY_AHEAD_HOURS], folds
    )


def backtest_recursive(
    spark: SparkSession,
    data_dir: str,
    rule: Column | None = None,
    lags: Sequence[int] = PRICE_LAGS,
    folds: Folds = Folds(rows=FIVE_DAY_HOURS),
) -> DataFrame:
    """Backtest a scoring rule on five-day folds, where later steps use its own predictions."""
    rule = lag_mean_rule(lags) if rule is None else rule
    return backtest_rule(Market(spark, data_dir), rule, lags, folds)


def ensemble_forecast(
    spark: SparkSession,
    data_dir: str,
    settings: ForecastSettings = ForecastSettings(horizon=FIVE_DAY_HOURS),
) -> DataFrame:
    """Regress on the previous day's price per series and fold, and average the recursive forecasts.

    The linear fits are window aggregates, so fitting and forecasting share one shuffle.
    """
    market = Market(spark, data_dir, settings.period)
    folds = range(settings.folds.count)
    df = with_row_positions(
        build_price_rows(market, settings.horizon), market, [DAY_AHEAD_HOURS]
    )
    first_fold = when(isnotnull("y"), first_training_fold(settings.folds))
    fold_inputs = {
        f"x_{fold}": when(first_fold <= fold, col(YESTERDAY_LAG_COLUMN))
        for fold in folds
    }
    stat_templates = {
        "low": "min({x})",
        "high": "max({x})",
        "mean_x": "avg({x})",
        "mean_y": "avg(if({x} IS NULL, NULL, y))",
        "slope": "regr_slope(y, {x})",
    }
    aggregates = {
        f"{name}_{fold}": expr(template.format(x=f"x_{fold}"))
        for name, template in stat_templates.items()
        for fold in folds
    }
    fold_stats = {
        name: get(array([f"{name}_{f}" for f in folds]), "fold")
        for name in stat_templates
    }
    eligible_df = df.where(f"n_train > {settings.reserved_rows}").withColumns(
        fold_inputs
    )
    future_df = market.series.with_totals(eligible_df, aggregates).where("step > 0")
    fitted_df = (
        explode_folds(future_df, len(folds))
        .withColumns(fold_stats)
        .drop(*aggregates, *fold_inputs)
    )
    linear_rule = expr(
        f"mean_y + coalesce(if(low < high, slope * ({YESTERDAY_LAG_COLUMN} - mean_x), 0), 0)"
    )
    predictions_df = predict_recursively(
        fitted_df,
        ["series_id", "fold"],
        [DAY_AHEAD_HOURS],
        settings.horizon,
        make_rule_scorer(linear_rule),
    )
    return average_folds(predictions_df, PRICE_KEY, len(folds))


def error_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the naive baseline's errors by zone, day type and day part, with subtotals.

    Errors are pre-aggregated, so the zone join and grouping sets process only 12 rows per series.
    """
    market = Market(spark, data_dir)
    errors_df = (
        with_lags(build_price_rows(market), market.series, ["y"], [DAY_AHEAD_HOURS])
        .withColumn("error", expr(f"{YESTERDAY_LAG_COLUMN} - y"))
        .where("error IS NOT NULL")
    )
    series_errors_df = errors_df.groupBy(
        "series_id", day_type().alias("day_type"), day_part("ts").alias("day_part")
    ).agg(
        *map(
            expr,
            ["count(*) AS n", "sum(error) AS signed", "sum(abs(error)) AS absolute"],
        )
    )
    metric_exprs = [
        "sum(n) AS n_scored",
        "sum(signed) / sum(n) AS bias",
        "sum(absolute) / sum(n) AS mae",
    ]
    grouping_sets = [
        ["zone_id", *dims]
        for dims in (["day_type", "day_part"], ["day_type"], ["day_part"], [])
    ]
    return (
        series_errors_df.join(
            market.raw("price_series").where("zone_id IS NOT NULL"), "series_id"
        )
        .groupingSets(grouping_sets, "zone_id", "day_type", "day_part")
        .agg(*map(expr, metric_exprs))
        .fillna("all", ["day_type", "day_part"])
    )


def score_forecast(forecast_df: DataFrame, actuals_df: DataFrame) -> DataFrame:
    """Score forecast rows against actual prices, per series and ``lead_day``.

    Prices exploded from replies are much larger than their file size suggests, so a sort-merge
    join hint prevents a broadcast.
    """
    return (
        forecast_df.join(actuals_df.hint("merge"), list(PRICE_KEY), "left")
        .groupBy("series_id", expr("int(ceil(step / 24)) AS lead_day"))
        .agg(count("*").alias("n_forecast"), *error_metrics("n_scored", "mae", "mape"))
    )


def score_against_actuals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save the default rule's five-day forecast and score it against prices that arrived later."""
    output_dir = resolve_output_folder(spark, out_dir)
    forecast_df = save(
        recursive_forecast(spark, data_dir), f"{output_dir}/rule_forecast"
    )
    actuals_df = Market(spark, data_dir).feed("price_replies").current()
    return save(
        score_forecast(forecast_df, actuals_df), f"{output_dir}/forecast_scores"
    )
