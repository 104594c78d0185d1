"""Every job with a reference SQL statement returns the same result as that statement."""

import pytest

from hourcast import catalog
from hourcast.sql_checks import has_statement, build_statement
from tests import markets
from tests.compare import assert_matches_sql

JOBS = {
    name: job for name, job in catalog.discover_jobs().items() if has_statement(name)
}


@pytest.mark.parametrize("name", JOBS)
def test_matches_sql_on_dirty_data(spark, odd_dir, name):
    result_df = JOBS[name](spark, odd_dir)
    assert assert_matches_sql(result_df, name, odd_dir) > 0


@pytest.mark.parametrize(
    "name",
    ["model_frame", "weather_features", "merge_price_replies", "score_against_actuals"],
)
def test_matches_sql_on_sample_data(spark, sample_dir, name):
    assert_matches_sql(JOBS[name](spark, sample_dir), name, sample_dir)


def test_deduplication_matches_sql_with_hot_key(spark, odd_dir, limit_groups):
    limit_groups(2500)
    assert_matches_sql(JOBS["dedup_by_key"](spark, odd_dir), "dedup_by_key", odd_dir)


def test_weather_wide_salts_skewed_location_and_matches_sql(spark, tmp_path, capsys):
    weather = [
        (n, 41.0 + n % 2, 29.0, markets.at(n), 5.0, None, markets.at(n))
        for n in range(40)
    ]
    cities = [(zone, 1 + zone % 3, "Başkent", 41.0, 29.0) for zone in range(300)]
    cities += [(zone, 2, "Kıyı", 42.0, 29.0) for zone in (0, 2)]
    data_dir = markets.write(tmp_path, {"weather_obs": weather, "zone_cities": cities})
    wide_df = JOBS["weather_wide"](spark, data_dir)
    wide_df.explain()
    assert "_salt" in capsys.readouterr().out
    assert_matches_sql(wide_df, "weather_wide", data_dir)


def test_price_revisions_match_sql_when_hour_exceeds_group_limit(
    spark, odd_dir, limit_groups
):
    limit_groups(4)
    assert_matches_sql(
        JOBS["price_revisions"](spark, odd_dir), "price_revisions", odd_dir
    )


@pytest.mark.parametrize(
    "name",
    [
        "load_calendar",
        "model_frame",
        "corr_matrix",
        "feed_validation_report",
        "publish_forecasts",
    ],
)
def test_matches_sql_on_empty_input(spark, tmp_path, name):
    empty_dir = markets.write(tmp_path, {})
    assert_matches_sql(JOBS[name](spark, empty_dir), name, empty_dir)


def test_unknown_statement_raises_key_error():
    with pytest.raises(KeyError, match="no SQL statement"):
        build_statement("forecast_day_ahead")
