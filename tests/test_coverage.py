"""Tests for forecast coverage reporting on a synthetic market whose calendar lacks 27 February.

Series 1 ends 24 hours before the gap, series 2 ten hours before it, and series 3 just before it.
"""

from dataclasses import replace
from datetime import date

import pytest

from hourcast import Market, Period
from hourcast.config import TRIAL_SETTINGS
from hourcast.plans.forecasts import coverage, drift, runs
from tests import markets
from tests.compare import assert_matches_sql
from tests.markets import at, make_ticks
from tests.test_worked_examples import calendar

HOLE, HOLE_DAY = 57 * 24, date(2021, 2, 27)
SERIES_END_HOURS = {1: HOLE - 24, 2: HOLE - 10, 3: HOLE}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    spans = {series: range(end) for series, end in SERIES_END_HOURS.items()} | {
        4: range(HOLE - 30, HOLE)
    }
    ticks = [
        make_ticks(series, {h: 50.0 + h % 24 for h in hours})
        for series, hours in spans.items()
    ]
    tables = {
        "price_ticks": [*sum(ticks, []), (1, 5, "unreadable", 1.0, at(0))],
        "calendar_lines": [line for line in calendar(70) if line[0] != 57],
    }
    return markets.write(tmp_path_factory.mktemp("holed"), tables)


def test_coverage_accounts_for_every_series_and_hour(spark, data_dir, tmp_path):
    runs.run_forecast(Market(spark, data_dir), tmp_path, TRIAL_SETTINGS)
    run = runs.ForecastRun.load(spark, tmp_path)
    assert sorted(run.coverage.collect()) == [
        (1, 1296, 24, 0, None, "complete"),
        (2, 1310, 10, 14, HOLE_DAY, "partial"),
        (3, 1320, 0, 24, HOLE_DAY, "lost"),
        (4, 30, 0, 0, None, "too_short"),
        (5, 0, 0, 0, None, "too_short"),
    ]
    key_columns = ["series_id", "step", "ts"]
    lost_rows, forecast_rows = (
        df.select(key_columns).collect() for df in (run.lost_hours, run.forecast)
    )
    assert {row.ts.date() for row in lost_rows} == {HOLE_DAY}
    expected = [
        (s, step, at(end + step - 1))
        for s, end in SERIES_END_HOURS.items()
        for step in range(1, 25)
    ]
    assert sorted(lost_rows + forecast_rows) == expected


@pytest.mark.parametrize(
    "settings, n_lost",
    [
        (TRIAL_SETTINGS.with_features(holidays=False), [0, 0, 0]),
        (replace(TRIAL_SETTINGS, period=Period(origin=at(HOLE - 20))), [5, 5, 5]),
    ],
)
def test_lost_hours_depend_on_origin_and_holiday_features(
    spark, data_dir, settings, n_lost
):
    coverage_df = coverage.forecast_coverage(
        spark, data_dir, settings=settings, horizon=24
    )
    assert [row.n_lost for row in sorted(coverage_df.collect())] == [*n_lost, 0, 0]


def test_drift_report_covers_exactly_the_forecast_series(spark, data_dir):
    report_df = drift.forecast_input_drift(spark, data_dir)
    counts_df = report_df.groupBy("series_id", "n_forecast").count()
    assert sorted(counts_df.collect()) == [(1, 24, 46), (2, 10, 46)]
    assert_matches_sql(report_df, "forecast_input_drift", data_dir)
