"""The main forecast pipeline and its variants: validate feeds, train, backtest and publish."""

from __future__ import annotations

from dataclasses import dataclass, fields, replace
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from hourcast.config import (
    ALL_FEATURES,
    DAY_AHEAD_HOURS,
    FIVE_DAY_HOURS,
    ForecastSettings,
)
from hourcast.models.estimators import AnyEstimator, describe_estimator
from hourcast.models.store import ModelStore
from hourcast.operators.bands import Band
from hourcast.operators.folds import fold_scores
from hourcast.plans.features.frame import RATE_COLUMNS, get_required_feeds
from hourcast.plans.forecasts.coverage import write_reports
from hourcast.plans.forecasts.design import DesignMatrix, build_recipe
from hourcast.plans.forecasts.gate import Gate
from hourcast.sources.history import PriceHistory
from hourcast.sources.market import Market
from hourcast.sources.releases import ReleaseStore, publish
from hourcast.workspace import Scratch, resolve_output_folder, save, run_concurrently

Tables = dict[str, DataFrame]

# Only some runs publish these. They are specific to that run's forecast and must expire with it.
_OPTIONAL_FOLDERS = ("models", "weights")


@dataclass(frozen=True)
class ForecastRun:
    """The tables published by a forecast run in a single release."""

    forecast: DataFrame
    backtest: DataFrame
    fold_scores: DataFrame
    missing_models: DataFrame
    coverage: DataFrame
    lost_hours: DataFrame
    short_series: DataFrame
    late_series: DataFrame

    @classmethod
    def load(
        cls, spark: SparkSession, out_dir: str, release_number: int | None = None
    ) -> ForecastRun:
        """Load a release's tables, defaulting to the current release. Later runs do not modify them."""
        releases = ReleaseStore(spark, out_dir)
        release = releases.get(release_number) if release_number else releases.current()
        return cls(
            *[spark.read.parquet(release.path(table.name)) for table in fields(cls)]
        )


class RunContext:
    """State shared by a run's estimators: validated feeds, the design matrix and a draft release."""

    def __init__(
        self,
        market: Market,
        out_dir: str | None,
        settings: ForecastSettings,
        scratch: Scratch,
    ):
        self.market = market.during(settings.period)
        self.settings = settings
        self.scratch = scratch
        output_dir = resolve_output_folder(market.spark, out_dir)
        self.draft = ReleaseStore(market.spark, output_dir).draft()
        build_design = partial(DesignMatrix.build, self.market, settings, scratch)
        self.design = self.market.validating(
            get_required_feeds(settings.features), output_dir, build_design
        )

    def reports(self) -> Tables:
        return write_reports(self.market, self.design, self.draft, self.scratch)

    def outcome(
        self,
        estimator: AnyEstimator,
        model_folder: str | None = None,
        is_sole: bool = False,
    ) -> Tables:
        """Fit, backtest and forecast. With ``model_folder``, save and reload the models before use.

        If this is the run's only estimator (``is_sole``), its backtest is final and is written
        directly to the draft release.
        """
        spark = self.market.spark
        design = self.design
        materialize = self.scratch.keep
        training_config = replace(build_recipe(self.settings), estimator=estimator)
        ensemble = training_config.fit(design.observed, self.scratch)
        if model_folder:
            ensemble = ModelStore(spark, f"{self.draft.path}/{model_folder}").kept(
                ensemble
            )
        write_backtest = partial(self.draft.add, "backtest") if is_sole else materialize
        forecast, backtest = run_concurrently(
            spark,
            [
                lambda: materialize(
                    ensemble.forecast(design.future, self.settings.horizon)
                ),
                lambda: write_backtest(ensemble.backtest(design.observed)),
            ],
        )
        scores = fold_scores(backtest, ["series_id"])
        series_stats = scores.where("fold = 0").select("series_id", "cv_mape")
        if self.settings.log_target:
            series_stats = series_stats.join(
                design.series.select("series_id", "n_nonpositive"), "series_id"
            )
        return {
            "forecast": forecast.join(series_stats, "series_id"),
            "backtest": backtest,
            "fold_scores": scores,
            "missing_models": ensemble.missing_models(design.future),
        }

    def publish(
        self,
        reports: Tables,
        results: Tables,
        gate: Gate | None = None,
        band: Band | None = None,
    ) -> ForecastRun:
        """Write ``results`` and publish the release, skipping the ``reports`` already in the draft."""
        if band:
            results = {
                **results,
                "forecast": band.around(results["forecast"], results["backtest"]),
            }
        if self.settings.period.origin:
            join_keys = ["series_id", "ts", "step"]
            future = self.design.future.join(
                reports["late_series"], "series_id", "left"
            )
            metadata = future.fillna(0, "hours_behind").select(
                *join_keys, "n_train", "hours_behind", *RATE_COLUMNS
            )
            results = {
                **results,
                "forecast": metadata.join(results["forecast"], join_keys),
            }
        written = self.draft.add_all(
            {name: results[name] for name in results if name not in reports}
        )
        if gate:
            gate.admit(self.draft, written["forecast"], reports["coverage"])
        self.draft.publish(outdated=_OPTIONAL_FOLDERS)
        return ForecastRun(**written, **reports)


def run_forecast(
    market: Market,
    out_dir: str | None = None,
    settings: ForecastSettings = ForecastSettings(),
    estimator: AnyEstimator | None = None,
    keep_models: bool = False,
    gate: Gate | None = None,
    band: Band | None = None,
) -> ForecastRun:
    """Validate the feeds, fit and score a model per fold, and publish their averaged forecast.

    ``estimator`` defaults to the one in the settings. Fold models are not refitted on the held-out
    rows, but use the full history to forecast. All tables, plus ``models`` if ``keep_models`` is
    set, replace the previous run's in a single release. ``coverage`` lists every series, and
    ``lost_hours`` every hour dropped because of a calendar gap. A run that fails the quality
    ``gate`` raises ``HeldBack`` and leaves the current release unchanged. A ``band`` adds the
    prediction interval columns ``lower`` and ``upper``.

    If the period specifies an origin, each forecast row also includes the series length, how many
    hours its prices are behind, and the rates forward-filled to that hour.
    """
    estimator = build_recipe(settings).estimator if estimator is None else estimator
    describe_estimator(estimator)
    with Scratch(market.spark) as scratch:
        context = RunContext(market, out_dir, settings, scratch)
        fit = partial(
            context.outcome, estimator, "models" if keep_models else None, is_sole=True
        )
        reports, results = run_concurrently(market.spark, [context.reports, fit])
        return context.publish(
            {**reports, "backtest": results["backtest"]}, results, gate, band
        )


def forecast_day_ahead(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: ForecastSettings = ForecastSettings(),
) -> DataFrame:
    """Forecast the next 24 hours for each series with enough history, including its backtest score."""
    day_ahead_settings = replace(settings, horizon=DAY_AHEAD_HOURS)
    return run_forecast(Market(spark, data_dir), out_dir, day_ahead_settings).forecast


def forecast_five_days(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: ForecastSettings = ForecastSettings(),
) -> DataFrame:
    """Forecast the next 120 hours recursively, with each fold model using its own predictions as lags."""
    five_day_settings = replace(settings, horizon=FIVE_DAY_HOURS)
    return run_forecast(Market(spark, data_dir), out_dir, five_day_settings).forecast


def forecast_with_bands(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: ForecastSettings = ForecastSettings(),
    band: Band = Band(90),
) -> DataFrame:
    """Forecast five days with hourly prediction intervals from backtest errors at the same lead day.

    The folds are also five days long, so the backtest captures how recursive errors accumulate.
    """
    five_day_settings = replace(
        settings,
        horizon=FIVE_DAY_HOURS,
        folds=replace(settings.folds, rows=FIVE_DAY_HOURS),
    )
    forecast = run_forecast(
        Market(spark, data_dir), out_dir, five_day_settings, band=band
    ).forecast
    return forecast.select(
        "series_id", "ts", "step", "prediction", "lower", "upper", "n_errors"
    )


def forecast_for_period(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: ForecastSettings = ForecastSettings(),
    start: date = date(2021, 1, 9),
    origin: datetime = datetime(2021, 3, 30, 23),
) -> DataFrame:
    """Forecast all series from the same origin and history range, even if their prices end earlier."""
    period = replace(settings.period, start=start, end=None, origin=origin)
    return run_forecast(
        Market(spark, data_dir), out_dir, replace(settings, period=period)
    ).forecast


def forecast_long_validation(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: ForecastSettings = ForecastSettings(),
) -> DataFrame:
    """Run the day-ahead forecast with five-day validation folds and no day-part flags."""
    long_folds = replace(settings.folds, rows=FIVE_DAY_HOURS)
    settings = replace(settings.with_features(day_parts=False), folds=long_folds)
    return forecast_day_ahead(spark, data_dir, out_dir, settings)


def forecast_all_covariates(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: ForecastSettings = ForecastSettings(),
) -> DataFrame:
    """Run the day-ahead forecast with generation, consumption, weather and the explicit price lag."""
    return forecast_day_ahead(
        spark, data_dir, out_dir, replace(settings, features=ALL_FEATURES)
    )


def forecast_shared_models(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: ForecastSettings = ForecastSettings(),
) -> DataFrame:
    """Run the day-ahead forecast with one global model per fold, which helps series with little history."""
    return forecast_day_ahead(
        spark, data_dir, out_dir, settings.with_boosting(shared=True)
    )


def forecast_merged_history(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: ForecastSettings = ForecastSettings(),
) -> DataFrame:
    """Run the daily job: upsert the price feed's responses into the stored history, then forecast."""
    market = Market(spark, data_dir, settings.period)
    output_dir = resolve_output_folder(spark, out_dir)
    history = PriceHistory(spark, f"{output_dir}/price_history")
    history.seed(market)
    history.merge(market.feed("price_replies").versions())
    return run_forecast(
        market.with_history(history.table.read()), output_dir, settings
    ).forecast


def forecast_log_target(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: ForecastSettings = ForecastSettings(),
) -> DataFrame:
    """Run the day-ahead forecast with models trained on log prices to reduce the effect of spikes.

    Non-positive prices cannot be used as labels; ``n_nonpositive`` counts them per series.
    """
    forecast = forecast_day_ahead(
        spark, data_dir, out_dir, replace(settings, log_target=True)
    )
    log_exprs = [
        f"ln(pred_fold_{fold}) AS log_fold_{fold}"
        for fold in range(settings.folds.count)
    ]
    return forecast.selectExpr(
        "series_id", "ts", "step", "n_nonpositive", *log_exprs, "prediction"
    )


def backtest_boosted_trees(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: ForecastSettings = ForecastSettings(),
) -> DataFrame:
    """Return each validation row with its fold model's prediction and the fold and series MAPE."""
    market = Market(spark, data_dir, settings.period)
    output_dir = resolve_output_folder(spark, out_dir)
    with Scratch(spark) as scratch:
        design = DesignMatrix.build(market, settings, scratch, with_future=False)
        ensemble = build_recipe(settings).fit(design.observed, scratch)
        tables = {
            "backtest": ensemble.backtest(design.observed),
            "short_series": design.short_series(market),
        }
        backtest = publish(spark, output_dir, tables)["backtest"]
    join_keys = ["series_id", "fold"]
    scores = fold_scores(backtest, ["series_id"]).selectExpr(
        *join_keys, "mape AS fold_mape", "cv_mape"
    )
    return backtest.drop("has_model").join(scores, join_keys)


def train_models(
    spark: SparkSession,
    data_dir: str,
    model_dir: str,
    settings: ForecastSettings = ForecastSettings(),
) -> DataFrame:
    """Fit and save the fold models, reusing any folds completed by an interrupted run.

    Their forecast is saved alongside them and returned, as a record of training-time behavior.
    """
    with Scratch(spark) as scratch:
        design = DesignMatrix.build(
            Market(spark, data_dir, settings.period), settings, scratch
        )
        store = ModelStore(spark, model_dir)
        ensemble = store.train(build_recipe(settings), design.observed, scratch)
        return save(
            ensemble.forecast(design.future, settings.horizon), f"{model_dir}/forecast"
        )


def score_with_models(
    spark: SparkSession,
    data_dir: str,
    model_dir: str,
    out_dir: str | None = None,
    settings: ForecastSettings = ForecastSettings(),
) -> DataFrame:
    """Forecast from the current feeds with saved models, whose inputs must match the configured features.

    A series with no model for a fold falls back to the mean of its lags. ``missing_models`` lists
    these series and folds, which need retraining. Gaps are reported as in ``run_forecast``.
    """
    ensemble = ModelStore(spark, model_dir).load(
        build_recipe(settings).inputs, settings.log_target
    )
    market = Market(spark, data_dir, settings.period)
    draft = ReleaseStore(spark, resolve_output_folder(spark, out_dir)).draft()
    with Scratch(spark) as scratch:
        design = DesignMatrix.for_scoring(market, settings, scratch)
        forecast, *_ = run_concurrently(
            spark,
            [
                lambda: draft.add(
                    "forecast", ensemble.forecast(design.future, settings.horizon)
                ),
                lambda: draft.add(
                    "missing_models", ensemble.missing_models(design.future)
                ),
                lambda: write_reports(market, design, draft, scratch),
            ],
        )
    draft.publish()
    return forecast


def forecast_from_saved_models(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: ForecastSettings = ForecastSettings(),
) -> DataFrame:
    """Train and save the fold models, then reload them and forecast in a separate inference run."""
    output_dir = resolve_output_folder(spark, out_dir)
    join_keys = ["series_id", "ts", "step"]
    original_forecast = train_models(spark, data_dir, f"{output_dir}/models", settings)
    reloaded_forecast = score_with_models(
        spark, data_dir, f"{output_dir}/models", output_dir, settings
    )
    before_save = original_forecast.selectExpr(
        *join_keys, "prediction AS prediction_before_save"
    )
    return reloaded_forecast.select(*join_keys, "prediction").join(
        before_save, join_keys
    )
