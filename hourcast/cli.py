"""Forecast hourly electricity prices, or run any other job on a folder of raw tables."""

from __future__ import annotations

import argparse
import inspect
import json
import pkgutil
from collections.abc import Sequence
from dataclasses import fields, replace
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from hourcast import catalog
from hourcast.config import (
    TRIAL_SETTINGS,
    Boosting,
    FeatureSwitches,
    Folds,
    ForecastSettings,
    Period,
)
from hourcast.models.estimators import AnyEstimator
from hourcast.operators.bands import Band
from hourcast.plans.forecasts.blends import run_blend
from hourcast.plans.forecasts.design import build_recipe
from hourcast.plans.forecasts.gate import Gate, HeldBack
from hourcast.plans.forecasts.runs import (
    ForecastRun,
    run_forecast,
    score_with_models,
    train_models,
)
from hourcast.plans.forecasts.track_record import read_issued_forecasts, track_record
from hourcast.session import get_local_session, get_submit_session
from hourcast.sources.files import read_csv
from hourcast.sources.market import Market
from hourcast.sources.releases import ReleaseStore
from hourcast.sources.retention import removable
from hourcast.sources.tables import read_table
from hourcast.workspace import save

# Aliases for --estimator. Any other value is resolved as a module:name path to a class or function.
_ESTIMATORS = {
    "linear": "hourcast:Ridge",
    "forest": "pyspark.ml.regression:RandomForestRegressor",
    "boosted": "pyspark.ml.regression:GBTRegressor",
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, job in catalog.discover_jobs().items():
            print(f"{name:28}{catalog.summary(job)}")
        return
    try:
        settings = _build_settings(args) if "horizon" in args else None
    except ValueError as error:
        parser.error(str(error))
    if spark is None:
        spark = get_local_session(args.cores) if args.cores else get_submit_session()
    if args.command in ("releases", "removable"):
        print(*_run_release_maintenance(spark, args), sep="\n")
        return
    if settings and args.estimator:
        settings = replace(
            settings, estimator=_build_estimator(args.estimator, args.estimator_options)
        )
    if args.command == "run":
        result = _run_job(spark, args)
    elif args.command == "train":
        result = train_models(spark, args.data, args.models, settings)
    elif args.command == "score":
        result = score_with_models(spark, args.data, args.models, args.out, settings)
    elif args.command == "track":
        result = _run_tracking(spark, args)
    else:
        try:
            run = _forecast(_build_market(spark, args), settings, args)
        except HeldBack as gate_error:
            parser.exit(1, f"{gate_error}\n")
        agg_exprs = [
            "count(*) AS n_series",
            "sum(n_lost) AS hours_lost",
            "min(first_lost_day) AS day",
        ]
        run.coverage.groupBy("status").agg(*map(expr, agg_exprs)).orderBy(
            "status"
        ).show()
        result = run.forecast
    result.show(args.show, truncate=False)


def _build_estimator(name: str, options: dict[str, object]) -> AnyEstimator:
    return pkgutil.resolve_name(_ESTIMATORS.get(name, name))(**options)


def _forecast(
    market: Market, settings: ForecastSettings, args: argparse.Namespace
) -> ForecastRun:
    options = {"gate": args.gate, "band": args.band}
    if not args.blend_with:
        return run_forecast(
            market, args.out, settings, keep_models=args.keep_models, **options
        )
    extra_estimators = {name: _build_estimator(name, {}) for name in args.blend_with}
    estimators = {"main": build_recipe(settings).estimator, **extra_estimators}
    return run_blend(market, estimators, args.out, settings, **options)


def _run_tracking(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    history = read_table(spark, args.history) if args.history else None
    prices = Market(spark, args.data, Period(args.history_start), history).prices
    metrics = track_record(read_issued_forecasts(spark, args.out, args.since), prices)
    return save(metrics, f"{args.out}/track_record")


def _run_release_maintenance(
    spark: SparkSession, args: argparse.Namespace
) -> list[str]:
    if args.command == "removable":
        return removable(spark, args.out, args.keep, timedelta(hours=args.grace_hours))
    store = ReleaseStore(spark, args.out)
    if args.roll_back:
        store.roll_back(args.roll_back)
    if args.paths:
        current = store.current()
        return [path for name in current.folders for path in current.paths(name)]
    return [
        f"{release.number}\t{release.published_at:%F %T} UTC\t{len(release.folders)} folders"
        for release in store.newest_first()
    ]


def _build_market(spark: SparkSession, args: argparse.Namespace) -> Market:
    csv_paths = {"fx_lines": args.fx_csv, "calendar_lines": args.calendar_csv}
    tables = {
        table: read_csv(spark, table, path) for table, path in csv_paths.items() if path
    }
    history = read_table(spark, args.history) if args.history else None
    return Market(spark, args.data, history=history, **tables)


def _run_job(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    job = catalog.discover_jobs()[args.job]
    parameters = inspect.signature(job).parameters
    options = {"out_dir": args.out} if "out_dir" in parameters else {}
    if args.trial and "settings" in parameters:
        options["settings"] = TRIAL_SETTINGS
    return save(job(spark, args.data, **options), f"{args.out}/results/{args.job}")


def _build_settings(args: argparse.Namespace) -> ForecastSettings:
    feature_flags = dict.fromkeys(args.switched_on, True) | dict.fromkeys(
        args.switched_off, False
    )
    return ForecastSettings(
        horizon=args.horizon,
        period=Period(args.history_start, args.history_end, origin=args.origin),
        features=FeatureSwitches(**feature_flags),
        lags=tuple(args.lags),
        folds=Folds(args.folds, args.validation_rows),
        boosting=Boosting(
            args.trees, args.depth, args.learning_rate, shared=args.shared
        ),
        log_target=args.log_target,
    )


def _parse_quality_gate(share: str) -> Gate:
    return Gate(**{rule.name: float(share) for rule in fields(Gate)})


def _parse_band(percent: str) -> Band:
    return Band(int(percent))


def _build_parser() -> argparse.ArgumentParser:
    session, out, models, training = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    session.add_argument(
        "--cores", type=int, help="run on this machine, without spark-submit"
    )
    source = argparse.ArgumentParser(add_help=False, parents=[session])
    source.add_argument(
        "--data", required=True, help="folder that holds <table>.parquet"
    )
    source.add_argument(
        "--show", type=int, default=10, help="rows of the result to print"
    )
    out.add_argument(
        "--out", required=True, help="folder for the tables that are written"
    )
    models.add_argument(
        "--models", required=True, help="folder of one training run's models"
    )

    defaults = ForecastSettings()
    feature_flags = [field.name for field in fields(FeatureSwitches)]
    add_option = training.add_argument
    add_option(
        "--horizon", type=int, default=defaults.horizon, help="hours to forecast"
    )
    add_option(
        "--history-start", type=date.fromisoformat, default=defaults.period.start
    )
    add_option(
        "--history-end", type=date.fromisoformat, help="last day to load; default: all"
    )
    add_option(
        "--origin",
        type=datetime.fromisoformat,
        help="one last known hour for all series",
    )
    add_option(
        "--with", dest="switched_on", nargs="+", choices=feature_flags, default=[]
    )
    add_option(
        "--without", dest="switched_off", nargs="+", choices=feature_flags, default=[]
    )
    add_option(
        "--lags", type=int, nargs="+", default=defaults.lags, help="price lags, in rows"
    )
    add_option("--folds", type=int, default=defaults.folds.count)
    add_option("--validation-rows", type=int, default=defaults.folds.rows)
    add_option("--trees", type=int, default=defaults.boosting.trees)
    add_option("--depth", type=int, default=defaults.boosting.depth)
    add_option("--learning-rate", type=float, default=defaults.boosting.learning_rate)
    add_option("--shared", action="store_true", help="one model for all series")
    add_option(
        "--estimator",
        help=f"in place of the trees: {', '.join(_ESTIMATORS)} or module:name",
    )
    add_option(
        "--estimator-options",
        type=json.loads,
        default={},
        help="its arguments, as JSON",
    )
    add_option(
        "--log-target", action="store_true", help="learn the logarithm of the price"
    )

    parser = argparse.ArgumentParser(prog="hourcast", description=__doc__)
    add_command = parser.add_subparsers(dest="command", required=True).add_parser
    add_command("list", help="list the jobs")
    forecast = add_command(
        "forecast", parents=[source, out, training], help="backtest and forecast"
    )
    forecast.add_argument(
        "--history", help="stored price table to use instead of price_ticks"
    )
    forecast.add_argument("--fx-csv", help="CSV export to use instead of fx_lines")
    forecast.add_argument(
        "--calendar-csv", help="CSV file to use instead of calendar_lines"
    )
    forecast.add_argument(
        "--keep-models", action="store_true", help="publish the fold models too"
    )
    forecast.add_argument(
        "--gate",
        type=_parse_quality_gate,
        metavar="SHARE",
        help="publish only if at most this share of series is dropped, rewound or incomplete",
    )
    forecast.add_argument(
        "--band", type=_parse_band, metavar="PERCENT", help="add bounds to each hour"
    )
    forecast.add_argument(
        "--blend-with",
        nargs="+",
        choices=list(_ESTIMATORS),
        help="weigh these estimators against the main one, series by series",
    )
    track = add_command(
        "track", parents=[source, out], help="score the forecasts published in --out"
    )
    track.add_argument(
        "--history", help="stored price table to use instead of price_ticks"
    )
    track.add_argument(
        "--history-start", type=date.fromisoformat, default=defaults.period.start
    )
    track.add_argument(
        "--since", type=int, default=1, metavar="N", help="first release to score"
    )
    add_command(
        "train", parents=[source, models, training], help="fit and save the fold models"
    )
    add_command(
        "score",
        parents=[source, models, out, training],
        help="forecast with saved models",
    )
    run = add_command(
        "run", parents=[source, out], help="run a job and store its result"
    )
    run.add_argument("job", choices=list(catalog.discover_jobs()), metavar="JOB")
    run.add_argument(
        "--trial", action="store_true", help="fit 10 trees instead of 1,000"
    )
    releases = add_command(
        "releases", parents=[session, out], help="list a result's releases"
    )
    releases.add_argument(
        "--roll-back", type=int, metavar="N", help="publish release N again"
    )
    releases.add_argument(
        "--paths", action="store_true", help="print the current one's folders"
    )
    retention = add_command(
        "removable", parents=[session, out], help="list what may be removed"
    )
    retention.add_argument(
        "--keep", type=int, default=2, help="releases to keep of each result"
    )
    retention.add_argument(
        "--grace-hours", type=float, default=24, help="time left to slow readers"
    )
    return parser
