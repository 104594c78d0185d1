"""Tests for ingestion side effects: validation, quarantine, file formats and reruns."""

from collections import Counter
from datetime import date

import pyarrow.parquet as pq
import pytest

from hourcast import FeatureSwitches, Market
from hourcast.plans.features import frame
from hourcast.plans.ingest import loads, quality
from hourcast.sources import feeds, files
from tests import markets
from tests.compare import assert_matches_sql, run_named_statement


def test_price_load_quarantines_invalid_ticks_and_is_idempotent(
    spark, odd_dir, tmp_path
):
    loads.load_prices(spark, odd_dir, tmp_path)
    assert_matches_sql(
        loads.load_prices(spark, odd_dir, tmp_path), "load_prices", odd_dir
    )
    rejected = pq.read_table(tmp_path / "quarantine/price_ticks").to_pydict()
    assert Counter(rejected["time_text"]) == Counter(markets.MALFORMED_TIMESTAMPS)
    assert Counter(rejected["reason"]) == {
        "missing time_text": 1,
        "unreadable time_text": 13,
    }


def test_quarantine_report_counts_rows_by_feed_and_reason(spark, odd_dir):
    report = quality.quarantine_report(spark, odd_dir).collect()
    assert {(row.feed, row.reason): row.n_rows for row in report} == {
        ("price_ticks", "missing time_text"): 1,
        ("price_ticks", "unreadable time_text"): 13,
        ("price_replies", "missing time_text"): 2,
        ("price_replies", "unreadable time_text"): 13,
        ("consumption_replies", "unreadable time_text"): 1,
        ("generation_records", "missing time_text"): 1,
        ("generation_records", "unreadable time_text"): 13,
        ("weather_obs", "missing time_utc"): 1,
        ("weather_obs", "unusable latitude"): 2,
        ("weather_obs", "unusable longitude"): 1,
        ("gas_replies", "unreadable time_text"): 1,
        ("fx_lines", "unreadable date_text"): 8,
        ("calendar_lines", "unreadable calendar_date"): 3,
        ("calendar_lines", "unknown weekend_flag"): 4,
        ("forecast_requests", "missing series_id"): 1,
        ("forecast_requests", "missing option_code"): 1,
    }


def test_strict_calendar_load_reports_invalid_line(spark, odd_dir):
    with pytest.raises(
        files.FeedError, match="line 1: weekend_flag is 'y', expected 'Y' or 'N'"
    ):
        loads.load_calendar(spark, odd_dir, strict=True)


def test_daily_tables_are_written_in_date_order(spark, odd_dir, tmp_path):
    loads.load_calendar(spark, odd_dir, tmp_path)
    loads.load_fx_rates(spark, odd_dir, tmp_path)
    for table in ("calendar", "fx_rates"):
        days = pq.read_table(tmp_path / table)["day_key"].to_pylist()
        assert days == sorted(days)


def test_generation_load_fails_on_missing_fuel_columns(spark, tmp_path):
    records = markets.to_arrow_table("generation_records", []).drop_columns(
        ["wind", "sun"]
    )
    pq.write_table(records, tmp_path / "generation_records.parquet")
    with pytest.raises(
        files.FeedError, match=r"records lacks the column\(s\) wind, sun"
    ):
        loads.load_generation(spark, str(tmp_path))


@pytest.mark.parametrize(
    "table, land, read",
    [
        ("price_replies", files.land_json, files.read_json),
        ("fx_lines", files.land_csv, files.read_csv),
        ("calendar_lines", files.land_csv, files.read_csv),
    ],
)
def test_landed_files_round_trip(spark, odd_dir, tmp_path, table, land, read):
    raw_df = Market(spark, odd_dir).raw(table)
    land(raw_df, str(tmp_path))
    expected_df = raw_df.replace("", None)
    actual_df = read(spark, table, str(tmp_path))
    assert sorted(map(repr, actual_df.collect())) == sorted(
        map(repr, expected_df.collect())
    )


def test_plain_csv_export_is_read_by_header_and_line_order(spark, tmp_path):
    csv_path = tmp_path / "rates.csv"
    # Synthetic export with a byte order mark, a dash for a price and a duplicate date.
    csv_path.write_text(
        '\ufeff"Date","Open","Price"\n"01/05/2021","1,0","7.5"\n'
        '"01/04/2021","1,0","-"\n"01/05/2021","1,0","9.9"\n',
        encoding="utf-8",
    )
    lines_df = files.read_csv(spark, "fx_lines", str(csv_path))
    rates = Market(spark, fx_lines=lines_df).fx_rates.collect()
    assert dict(rates) == {date(2021, 1, 4): None, date(2021, 1, 5): 7.5}
    day_first_rates = feeds.fx_lines(lines_df, "dd/MM/yyyy").current().collect()
    assert dict(day_first_rates)[date(2021, 5, 1)] == 7.5


def test_disabled_features_omit_columns_and_skip_calendar_join(spark, odd_dir):
    switches = FeatureSwitches(holidays=False, cyclical=False, splines=False)
    features_df = frame.history_features(spark, odd_dir, switches)
    assert (
        features_df.columns[5:]
        == "month hour year dayofweek quarter day weekofyear".split()
    )
    assert features_df.count() == len(run_named_statement("load_prices", odd_dir))


def test_future_features_report_horizons_not_covered_by_calendar(
    spark, odd_dir, tmp_path
):
    frame.future_features(spark, odd_dir, tmp_path)
    report_df = spark.read.parquet(str(tmp_path / "uncovered_horizons"))
    assert assert_matches_sql(report_df, "uncovered_horizons", odd_dir) > 0


def test_lagged_actuals_populate_forecast_horizon(spark, odd_dir):
    switches = FeatureSwitches(consumption=True, price_lag=True)
    features_df = frame.build_frame(Market(spark, odd_dir), 24, switches).where(
        "series_id = 1"
    )
    last_two_days = features_df.toArrow().sort_by("ts").to_pandas().tail(48)
    consumption = (
        run_named_statement("load_consumption", odd_dir)
        .query("zone_id == 1")
        .sort_values("ts")
    )
    future = last_two_days.tail(24).fillna(-1)
    assert list(future.lag_24_consumption) == list(
        consumption.consumption.tail(24).fillna(-1)
    )
    assert list(future[frame.EXPLICIT_PRICE_LAG]) == list(
        last_two_days.y.head(24).fillna(-1)
    )
