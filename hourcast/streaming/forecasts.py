"""Streaming jobs that refresh forecasts as replies, requests or new days of prices arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, hour, lit, to_date
from pyspark.sql.streaming import StreamingQuery

from hourcast.config import DAY_AHEAD_HOURS, ForecastSettings
from hourcast.functions.clock import day_start, add_hours
from hourcast.functions.numeric import error_metrics
from hourcast.models.ensemble import Ensemble
from hourcast.models.per_series import FOREST_SCHEMA, SeriesModels
from hourcast.operators.grid import explode_horizon
from hourcast.operators.sets import build_bitmap_filter, union_all
from hourcast.operators.timeline import build_timeline
from hourcast.operators.versions import get_latest_records
from hourcast.plans.baselines.persistence import AVERAGED_DAYS, forecast_same_hour_mean
from hourcast.plans.forecasts.design import DesignMatrix, build_recipe
from hourcast.sources import feeds
from hourcast.sources.feeds import PRICE_KEY, TICK_VERSION
from hourcast.sources.history import PRICE_SCHEMA, PriceHistory
from hourcast.sources.market import Market
from hourcast.sources.tables import Table
from hourcast.streaming.job import StreamJob, replay
from hourcast.streaming.prices import TickJob
from hourcast.workspace import Scratch

_ISSUED_SCHEMA = (
    "batch_id bigint, series_id bigint, ts timestamp_ntz, step int, prediction double, "
    "model_version bigint, n_models int, champion_mae double, challenger_mae double"
)
_CHAMPION_SCHEMA = (
    f"{FOREST_SCHEMA}, fold int, model_version bigint, last_day date, last_batch bigint"
)
_N_MODELS_EXPR = "int(count(*)) AS n_models"


class ForecastRefresh(StreamJob):
    """Refresh each series' same-hour mean baseline whenever a reply changes its history."""

    feeds = ("price_replies",)

    def __init__(self, market: Market, out_dir: str | None = None):
        super().__init__(market, out_dir)
        self.history = PriceHistory(self.spark, f"{self.out}/price_history")
        self.forecasts = Table.by_key(
            self.spark,
            f"{self.out}/forecasts",
            "series_id bigint, step int, origin timestamp_ntz, ts timestamp_ntz, prediction double",
            "series_id",
        )

    def start(self, *streams: DataFrame, **trigger: object) -> StreamingQuery:
        self.history.seed(self.market)
        with Scratch(self.spark) as scratch:
            self.forecasts.create(
                lambda: self._forecast(self.history.table.read(), scratch)
            )
        return super().start(*streams, **trigger)

    def events(self, replies: DataFrame) -> DataFrame:
        return feeds.price_replies(replies, self.market.period).versions()

    def apply(self, batch: DataFrame, batch_id: int, scratch: Scratch) -> None:
        """Merge the batch and reforecast its series, reading only their most recent weeks."""
        self.history.merge(batch)
        updated_series = batch.select("series_id").distinct()
        first_steps = self.forecasts.read(keys=updated_series).where("step = 1")
        origins = first_steps.selectExpr("series_id", "origin AS ts")
        timestamps = batch.select(*PRICE_KEY).union(
            origins.join(updated_series, "series_id", "semi")
        )
        self.forecasts.upsert(
            self._forecast(timestamps, scratch), ["series_id", "step"]
        )

    def result(self) -> DataFrame:
        return self.forecasts.read()

    def _forecast(self, timestamps: DataFrame, scratch: Scratch) -> DataFrame:
        """Forecast the series in ``timestamps``, which must include each series' latest hour.

        Series end in different weeks, so a bitmap filter drops most of those weeks' rows on read.
        """
        table = self.history.table
        series_ends = scratch.keep(
            timestamps.groupBy("series_id").agg(F.max("ts").alias("ts"))
        )
        lookback_exprs = ", ".join(
            f"ts - INTERVAL {lag} DAYS" for lag in range(AVERAGED_DAYS + 1)
        )
        lookup_keys = series_ends.selectExpr(
            "bigint(series_id) series_id", f"explode(array({lookback_exprs})) ts"
        )
        prices = table.read(table.partitions_of(lookup_keys), lookup_keys).select(
            *PRICE_KEY, "y"
        )
        recent_prices = scratch.keep(
            prices.where(build_bitmap_filter(lookup_keys, PRICE_KEY))
        )
        series_prices = recent_prices.join(series_ends, "series_id", "semi")
        timeline = build_timeline(recent_prices, "series_id")
        return forecast_same_hour_mean(
            series_prices, timeline, DAY_AHEAD_HOURS, AVERAGED_DAYS
        )


class RequestPublisher(StreamJob):
    """Publish the baseline forecast for each series' latest request.

    The latest request is a streaming aggregate with one state row per series, so a batch contains
    at most one request per series, however many were sent.
    """

    feeds = ("forecast_requests",)
    output_mode = "update"

    def __init__(self, market: Market, out_dir: str | None = None):
        super().__init__(market, out_dir)
        self.prices = Table.by_week(
            self.spark, f"{self.out}/prices", PRICE_SCHEMA, key="series_id"
        )
        self.published = Table.by_key(
            self.spark,
            f"{self.out}/published",
            "series_id bigint, step int, request_id bigint, origin timestamp_ntz, "
            "ts timestamp_ntz, prediction double",
            "series_id",
        )

    def start(self, *streams: DataFrame, **trigger: object) -> StreamingQuery:
        self.prices.create(lambda: self.market.prices)
        return super().start(*streams, **trigger)

    def events(self, raw_requests: DataFrame) -> DataFrame:
        valid_requests = feeds.forecast_requests(raw_requests).versions()
        return get_latest_records(
            valid_requests, ["series_id"], ["requested_at", "request_id"]
        )

    def apply(self, batch: DataFrame, batch_id: int, scratch: Scratch) -> None:
        weeks = self.prices.partitions_of(batch.selectExpr("origin AS ts"))
        prices = self.prices.read(weeks, keys=batch)
        price_lookup = prices.selectExpr("series_id", "ts AS source", "y AS prediction")
        forecasts = (
            explode_horizon(batch, col("horizon"))
            .withColumn("source", add_hours(day_start("origin"), hour("ts")))
            .join(price_lookup, ["series_id", "source"], "left")
        )
        self.published.replace_groups(forecasts, ["series_id"], batch)

    def result(self) -> DataFrame:
        return self.published.read()


class ModelRetraining(TickJob):
    """Forecast from each series' champion fold models, training challengers on each new day.

    Both are backtested on the series' latest folds, and the challenger is promoted only if it has
    a lower MAE or covers a fold that had no model. A model's version is the ID of the batch that
    trained it, and ``n_models`` counts the folds with a model. A batch processes only its own
    series. Champions are written last, so a retried batch starts from the same state.
    """

    def __init__(
        self,
        market: Market,
        out_dir: str | None = None,
        settings: ForecastSettings = ForecastSettings(),
    ):
        if build_recipe(settings).learner is not SeriesModels:
            raise ValueError(
                "a stream retrains series by series, with the built-in trees only"
            )
        super().__init__(market, out_dir)
        self.settings = settings
        self.recipe = build_recipe(settings)
        self.history = self.history_table()
        self.issued = Table(
            self.spark, f"{self.out}/forecasts", _ISSUED_SCHEMA, "batch_id"
        )
        self.models = Table.by_key(
            self.spark, f"{self.out}/models", _CHAMPION_SCHEMA, "series_id"
        )

    def apply(self, batch: DataFrame, batch_id: int, scratch: Scratch) -> None:
        self.history.upsert(batch, PRICE_KEY, TICK_VERSION)
        updated_series = scratch.keep(batch.select("series_id").distinct())
        champions = self.models.read(keys=updated_series).join(
            updated_series, "series_id", "semi"
        )
        if not champions.where(f"last_batch = {batch_id}").isEmpty():
            return
        prices = self.history.read(keys=updated_series).join(
            updated_series, "series_id", "semi"
        )
        design = DesignMatrix.build(
            self.market.with_history(prices), self.settings, scratch
        )
        if design.observed.isEmpty():
            return

        comparison, challengers = self._contest(champions, design.observed, scratch)
        selected_models = union_all(
            [
                champions.join(comparison.where("NOT is_won"), "series_id", "semi"),
                challengers.join(comparison.where("is_won"), "series_id", "semi"),
            ]
        )
        selected_models = scratch.keep(
            selected_models.drop("last_day")
            .join(comparison.select("series_id", "last_day"), "series_id")
            .fillna(batch_id, "model_version")
            .withColumn("last_batch", lit(batch_id).cast("long"))
        )
        versions = selected_models.groupBy("series_id", "model_version").agg(
            expr(_N_MODELS_EXPR)
        )
        self.issued.replace_partitions(
            self._ensemble(selected_models)
            .forecast(design.future, self.settings.horizon)
            .join(comparison, "series_id")
            .join(versions, "series_id", "left")
            .fillna(0, "n_models")
            .withColumn("batch_id", lit(batch_id))
        )
        self.models.replace_groups(selected_models, ["series_id"])

    def _contest(
        self, champions: DataFrame, observed: DataFrame, scratch: Scratch
    ) -> tuple[DataFrame, DataFrame]:
        """Train challengers and compare them with the champions.

        Return the per-series comparison (both MAEs, and ``is_won`` if the challenger is promoted)
        and the challenger models.
        """
        known_day = F.max("last_day").alias("known_day")
        champion_stats = champions.groupBy("series_id").agg(
            known_day, expr(_N_MODELS_EXPR)
        )
        latest_days = observed.groupBy("series_id").agg(
            to_date(F.max("ts")).alias("last_day")
        )
        # Materializing gives Spark size statistics, so the semi join below can avoid a shuffle.
        comparison = scratch.keep(
            latest_days.join(champion_stats, "series_id", "left").fillna(0, "n_models")
        )
        to_retrain = comparison.where(
            f"last_day > known_day OR n_models < {self.settings.folds.count}"
        )
        retrained = self.recipe.fit(
            observed.join(to_retrain, "series_id", "semi"), scratch
        )
        challengers = SeriesModels.all_folds(retrained.models)
        modelled_folds = expr("count(DISTINCT fold) FILTER (WHERE has_model)")
        for role, forests in (("champion", champions), ("challenger", challengers)):
            samples = observed.join(forests.select("series_id"), "series_id", "semi")
            by_series = self._ensemble(forests).backtest(samples).groupBy("series_id")
            scores = by_series.agg(*error_metrics("mae"), modelled_folds)
            role_scores = scores.toDF("series_id", f"{role}_mae", f"{role}_folds")
            comparison = comparison.join(role_scores, "series_id", "left")
        should_promote = "coalesce(challenger_folds > n_models OR challenger_mae < champion_mae, false)"
        output_exprs = (
            "series_id",
            "last_day",
            "champion_mae",
            "challenger_mae",
            f"{should_promote} AS is_won",
        )
        return scratch.keep(comparison.selectExpr(*output_exprs)), challengers

    def _ensemble(self, forests: DataFrame) -> Ensemble:
        folds = range(self.settings.folds.count)
        return Ensemble(self.recipe, tuple(SeriesModels.by_fold(forests, folds)))

    def result(self) -> DataFrame:
        return self.issued.read()


def stream_forecast_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream price replies into the history and refresh each series' baseline forecast."""
    return replay(ForecastRefresh(Market(spark, data_dir), out_dir))


def stream_forecast_requests(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream forecast requests; each series' latest request replaces its published forecast."""
    return replay(RequestPublisher(Market(spark, data_dir), out_dir))


def stream_model_retraining(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: ForecastSettings = ForecastSettings(),
) -> DataFrame:
    """Stream the tick archive and return each issued forecast with champion/challenger metrics."""
    return replay(
        ModelRetraining(Market(spark, data_dir, settings.period), out_dir, settings)
    )
