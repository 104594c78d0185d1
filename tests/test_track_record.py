"""The track record scores each published forecast exactly once and excludes drafts."""

import pandas as pd
import pytest

from hourcast import cli
from hourcast.plans.forecasts.track_record import (
    read_issued_forecasts,
    replay_daily_releases,
    track_record,
)
from hourcast.sources.releases import ReleaseStore, publish
from hourcast.workspace import create_small_dataframe
from tests import markets
from tests.markets import at

FORECAST_SCHEMA = "series_id long, ts timestamp_ntz, step int, prediction double"
PRICE_SCHEMA = "series_id long, ts timestamp_ntz, y double"


@pytest.fixture(scope="module")
def out(spark, tmp_path_factory):
    """Create forecast releases 1, 3 and 4, another table in 2, a rollback in 5, and a draft."""
    release_dir = str(tmp_path_factory.mktemp("released"))
    forecast_df = create_small_dataframe(
        spark, [(1, at(30), 30, 10.0), (1, at(31), 31, 20.0)], FORECAST_SCHEMA
    )
    null_forecast_df = create_small_dataframe(
        spark, [(1, at(30), 7, None)], FORECAST_SCHEMA
    )
    rows = [(1, at(hour), hour - 24, 14.0, 11.0, 15.0) for hour in (30, 31, 32)]
    interval_df = create_small_dataframe(
        spark, rows, f"{FORECAST_SCHEMA}, lower double, upper double"
    )
    for tables in (
        {"forecast": forecast_df},
        {"other": forecast_df},
        {"forecast": null_forecast_df},
        {"forecast": interval_df},
    ):
        publish(spark, release_dir, tables)
    ReleaseStore(spark, release_dir).roll_back(1)
    ReleaseStore(spark, release_dir).draft().add("forecast", forecast_df)
    return release_dir


def test_each_release_is_scored_once(spark, out):
    prices_df = create_small_dataframe(
        spark, [(1, at(30), 15.0), (1, at(31), 17.0), (2, at(32), 9.0)], PRICE_SCHEMA
    )
    scores_df = track_record(read_issued_forecasts(spark, out), prices_df).drop(
        "estimator", "series_id"
    )
    assert list(map(tuple, scores_df.orderBy("release").collect())) == [
        (1, 2, 2, 2, -1.0, 4.0, None, None),
        (3, 1, 1, 0, None, None, None, None),
        (4, 1, 3, 2, -2.0, 2.0, 0.5, 5.0),
    ]


def test_since_filter_prunes_earlier_releases(spark, out):
    recent_df = read_issued_forecasts(spark, out, since=4)
    assert {row.release for row in recent_df.collect()} == {4}
    assert all("_version=0000000004" in path for path in recent_df.inputFiles())
    assert read_issued_forecasts(spark, out, since=5).dtypes == recent_df.dtypes


def test_deleted_version_is_skipped(spark, tmp_path):
    store = ReleaseStore(spark, tmp_path)
    store.switch(store.current(), {"forecast": ["_version=0000000001-gone"]}, {})
    publish(
        spark,
        tmp_path,
        {
            "forecast": create_small_dataframe(
                spark, [(1, at(1), 1, 2.0)], FORECAST_SCHEMA
            )
        },
    )
    assert [
        row.release for row in read_issued_forecasts(spark, tmp_path).collect()
    ] == [2]


def test_track_command_scores_against_archived_prices(spark, out, tmp_path):
    ticks = [(0, 1, markets.text(30), 12.0, at(0))]
    data_dir = markets.write(tmp_path, {"price_ticks": ticks})
    cli.main(["track", "--data", data_dir, "--out", out, "--since", "4"], spark)
    scores_pdf = pd.read_parquet(f"{out}/track_record")
    assert scores_pdf[["release", "n_scored", "mae", "in_band"]].values.tolist() == [
        [4, 1, 2, 1]
    ]


def test_track_record_is_empty_without_prices(spark, tmp_path):
    assert replay_daily_releases(spark, markets.write(tmp_path, {})).count() == 0
