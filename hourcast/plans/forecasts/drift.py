"""Feature drift between training and forecast inputs, since tree models cannot extrapolate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, expr, get, isnotnull, lit, posexplode

from hourcast.config import ForecastSettings
from hourcast.operators.folds import first_training_fold
from hourcast.operators.time_features import with_time_features
from hourcast.plans.forecasts.design import DesignMatrix, build_recipe
from hourcast.sources.market import Market

_TOLERANCE = "1e-9"


def forecast_input_drift(
    spark: SparkSession, data_dir: str, settings: ForecastSettings = ForecastSettings()
) -> DataFrame:
    """Count forecast inputs that are null or outside the training range, per series and feature.

    Training statistics come from the last fold's samples, and ``mean_shift`` is measured in their
    standard deviations. A series whose entire horizon is missing from the calendar has no forecast
    and is omitted.

    Training and forecast statistics are computed in a single pass. ``collect_list`` makes Spark sort
    its whole input, so the training samples (all at step 0) are pre-aggregated before the horizon
    values are collected.
    """
    feature_names = build_recipe(settings).inputs.names
    is_sample = isnotnull("y") & (
        first_training_fold(settings.folds) < settings.folds.count
    )
    rows = (
        DesignMatrix.lazy(Market(spark, data_dir, settings.period), settings)
        .rows.where(f"n_train > {settings.reserved_rows} AND row_idx > 0")
        .where(is_sample | (col("step") > 0))
    )
    feature_values = posexplode(
        array([col(name).cast("double") for name in feature_names])
    )
    step_aggs = [
        "count(value) AS n",
        "min(value) AS low",
        "max(value) AS high",
        "avg(value) AS mean",
        "stddev_pop(value) AS deviation",
    ]
    train_filter = "FILTER (WHERE step = 0)"
    forecast_filter = "FILTER (WHERE step > 0)"
    feature_aggs = [
        f"nvl(max(n) {train_filter}, 0) AS n_train",
        f"min(low) {train_filter} AS train_min",
        f"max(high) {train_filter} AS train_max",
        f"try_divide(avg(mean) {forecast_filter} - max(mean) {train_filter}, max(deviation) {train_filter}) AS shift",
        "count_if(step > 0) AS n_forecast",
        f"collect_list(mean) {forecast_filter} AS known",
    ]
    is_out_of_range = (
        f"x -> train_min - x > {_TOLERANCE} OR x - train_max > {_TOLERANCE}"
    )
    return (
        with_time_features(rows)
        .select("series_id", "step", feature_values.alias("nth", "value"))
        .groupBy("series_id", "nth", "step")
        .agg(*map(expr, step_aggs))
        .groupBy("series_id", "nth")
        .agg(*map(expr, feature_aggs))
        .where("n_forecast > 0")
        .withColumn("feature", get(lit(list(feature_names)), "nth"))
        .selectExpr(
            *(
                "series_id",
                "feature",
                "n_train",
                "train_min",
                "train_max",
                "n_forecast",
            ),
            "n_forecast - size(known) AS n_missing",
            f"bigint(size(filter(known, {is_out_of_range}))) AS n_outside",
            f"if(train_max - train_min > {_TOLERANCE}, shift, NULL) AS mean_shift",
        )
    )
