"""Jobs match hand-computed results on small synthetic markets.

Hour 0 is midnight on Friday, 1 January 2021, and the warm-up ends at hour 48, on Sunday.
"""

from datetime import date

import pytest

from hourcast import Market, catalog
from hourcast.config import ALL_FEATURES, FUELS, FeatureSwitches, Period
from hourcast.plans.features.frame import write_frame_splits
from tests import markets
from tests.markets import at, text, make_ticks


def calendar(n_days, holidays=()):
    return [
        (
            day,
            f"{at(24 * day):%F}",
            "NY"[at(24 * day).weekday() >= 5],
            "N",
            100,
            200,
            "NY"[day in holidays],
        )
        for day in range(n_days)
    ]


def weather(latitude, temps_by_hour):
    """Build weather observations from temperatures keyed by local hour (UTC+3)."""
    return [
        (hour, latitude, 29.0, at(hour - 3), temps_by_hour[hour], None, at(0))
        for hour in temps_by_hour
    ]


@pytest.fixture
def run(spark, tmp_path):
    def run_job(job_name, tables, columns="*", **options):
        result_df = catalog.discover_jobs()[job_name](
            spark, markets.write(tmp_path, tables), **options
        )
        return sorted(result_df.select(*columns.split()).collect())

    return run_job


def test_each_fold_linear_model_forecasts_recursively(run):
    # Prices rise by 2 a day, so every fold fits y = x + 2. The last hour's price is null.
    prices = {48 + n: 2.0 * (n // 24) for n in range(1199)} | {1247: None}
    tables = {"price_ticks": make_ticks(1, prices), "calendar_lines": calendar(60)}
    rows = run(
        "ensemble_forecast", tables, "ts pred_fold_0 pred_fold_1 pred_fold_2 prediction"
    )
    assert [row.ts for row in rows] == [at(1248 + n) for n in range(120)]
    assert rows[0][1:] == pytest.approx([100] * 4) and rows[96][1:] == pytest.approx(
        [108] * 4
    )
    # When x is null, each fold falls back to its mean label, over days 1-46, 1-47 and 1-48.
    assert rows[23][1:] == pytest.approx([47, 48, 49, 48])
    assert rows[47][1:] == pytest.approx([49, 50, 51, 50])


def test_errors_are_grouped_by_day_type_and_time_of_day(run):
    # Spikes on Monday at 7:00 and Friday at 23:00 each cause two errors. Saturday is a holiday.
    prices = dict.fromkeys(range(48, 216), 100.0) | {79: 108.0, 191: 84.0}
    tables = {
        "price_ticks": make_ticks(1, prices) + make_ticks(2, prices),
        "price_series": [(1, 5), (2, None)],
        "calendar_lines": calendar(9, holidays=[8]),
    }
    metrics_by_group = {row[:3]: row[3:] for row in run("error_breakdown", tables)}
    assert len(metrics_by_group) == 3 * 5
    assert metrics_by_group[5, "workday", "morning"] == pytest.approx((20, 0, 16 / 20))
    assert metrics_by_group[5, "workday", "night"] == pytest.approx(
        (40, 16 / 40, 16 / 40)
    )
    assert metrics_by_group[5, "holiday", "night"] == pytest.approx((8, -2, 2))
    assert metrics_by_group[5, "all", "all"] == pytest.approx((144, 0, 48 / 144))


def test_replay_ignores_corrections_fetched_after_the_request(run):
    ticks = [(1, 1, text(5), 10.0, at(0)), (2, 1, text(5), 11.0, at(12))]
    ticks += [(3, 1, text(5), 12.0, at(12.5)), (4, 1, text(29), 20.0, at(40))]
    ticks += [(5, 1, text(6), 30.0, at(1)), (6, 1, text(6), markets.NAN, at(1))]
    tables = {"price_ticks": ticks, "forecast_requests": [(9, 1, "1", at(12))]}
    rows = run("replay_requests_as_of", tables, "step source_tick_id prediction actual")
    assert len(rows) == 24
    assert rows[4:7] == [(5, None, None, None), (6, 2, 11.0, 20.0), (7, 6, None, None)]


def test_screening_joins_prices_to_lagged_zone_covariates(run):
    consumption = [1.0, 2.0, 3.0, 9.0] + [0.0] * 24
    prices = {24: 1.0, 25: 3.0, 26: 2.0, 27: None}
    tables = {
        "price_ticks": make_ticks(1, prices) + make_ticks(2, prices),
        "price_series": [(1, 5), (2, None)],
        "consumption_replies": [
            (1, 5, [text(hour) for hour in range(28)], consumption, at(30))
        ],
        "zone_cities": [(5, 2, "Köy", 41.0, 29.0)],
        "weather_obs": weather(41.0, {24: 7.0, 25: 7.0, 26: 1.0}),
    }
    assert run("covariate_screening", tables) == [
        (1, "city2_temp", 3, pytest.approx(0)),
        (1, "lag_1_city2_temp", 2, None),
        (1, "lag_24_consumption", 3, pytest.approx(0.5)),
    ]


def test_staleness_counts_days_since_last_quote_including_warmup_quotes(run):
    tables = {
        "price_ticks": make_ticks(1, dict.fromkeys(range(120), 1.0)),
        "calendar_lines": calendar(7),
        "gas_replies": [(1, [text(32), text(104)], [5.0, 6.0], at(200))],
        "fx_lines": [(1, "01/04/2021", 7.0)],
    }
    assert run("covariate_staleness", tables) == [
        (1, "pred", "fx_rate", 0, 48, 0, 3),
        (1, "pred", "gas_price", 0, 48, 0, 2),
        (1, "train", "fx_rate", 24, 24, 24, 1),
        (1, "train", "gas_price", 24, 48, 0, 2),
    ]


def test_off_grid_row_and_gap_misalign_lags(run):
    # Four of the seven lag pairs are misaligned: the first spans the half-hour row, the second
    # starts on it, and the last two span the gap.
    hours = [48, 48.5, *range(49, 76), 78, 79]
    tables = {
        "price_ticks": make_ticks(1, dict.fromkeys(hours)),
        "calendar_lines": calendar(4),
    }
    assert run("lag_alignment_audit", tables) == [(1, 24, 7, 4, -3600, 7200)]


def test_weather_wide_uses_timestamps_of_first_city_with_observations(run):
    tables = {
        "zone_cities": [
            (1, city_idx, "Köy", 40.0 + city_idx, 29.0) for city_idx in (1, 2, 4)
        ],
        "weather_obs": weather(42.0, {10: None, 11: 2.0})
        + weather(44.0, {11: 4.0, 12: 5.0}),
    }
    rows = run("weather_wide", tables, "ts city1_temp city2_temp city3_temp city4_temp")
    assert rows == [(at(10), None, None, None, None), (at(11), None, 2.0, None, 4.0)]


@pytest.fixture
def four_days():
    """Return feeds valued at the hour plus a fixed offset. Only weather extends into the future."""
    hours = range(96)
    return {
        "price_ticks": make_ticks(1, {hour: 1000.0 + hour for hour in hours}),
        "price_series": [(1, 5)],
        "calendar_lines": calendar(9),
        "consumption_replies": [
            (1, 5, list(map(text, hours)), [2e3 + h for h in hours], at(99))
        ],
        "generation_records": [
            (h, 5, text(h), *[3e3 + h] * len(FUELS), at(99)) for h in hours
        ],
        "zone_cities": [(5, 1, "Köy", 41.0, 29.0)],
        "weather_obs": weather(41.0, {hour: float(hour) for hour in range(130)}),
    }


OPTIONAL_COLUMNS = (
    "ts price_24_rows_back lag_24_consumption lag_24_wind city1_temp lag_11_city1_temp"
)


def test_optional_feeds_are_joined_to_history_and_future_rows(run, four_days):
    history = run(
        "history_features", four_days, OPTIONAL_COLUMNS, switches=ALL_FEATURES
    )
    assert history[23:25] == [
        (at(23), None, None, None, 23, 12),
        (at(24), 1e3, 2e3, 3e3, 24, 13),
    ]
    future = run("future_features", four_days, OPTIONAL_COLUMNS, switches=ALL_FEATURES)
    assert len(future) == 120 and future[0] == (at(96), 1072, 2072, 3072, 96, 85)
    assert future[23] == (at(119), 1095, 2095, 3095, 119, 108)
    assert future[24] == (at(120), None, None, None, 120, 109)
    frame_rows = run("model_frame_all_covariates", four_days)
    assert len(frame_rows[0]) == 41 + 70
    projected_rows = [
        tuple(row[name] for name in OPTIONAL_COLUMNS.split()) for row in frame_rows
    ]
    assert projected_rows == history[48:] + future[:24]


def test_feature_jobs_respect_history_range_and_forecast_origin(run, four_days):
    period = Period(date(2021, 1, 2), warmup_days=1, origin=at(100))
    assert run("history_features", four_days, "ts", period=period)[0].ts == at(24)
    frame_rows = run("model_frame", four_days, "ts split", period=period, horizon=2)
    assert frame_rows[0] == (at(48), "train")
    assert frame_rows[-3:] == [(at(95), "train"), (at(101), "pred"), (at(102), "pred")]

    ticks = make_ticks(1, dict.fromkeys(range(1200), 1.0))
    long_history_tables = {"price_ticks": ticks, "calendar_lines": calendar(50)}
    period = Period(date(2021, 1, 2), origin=at(1097))
    samples = run("lagged_design_matrix", long_history_tables, "ts", period=period)
    assert samples == [(at(1096),), (at(1097),)]


def test_history_and_future_splits_are_disjoint_and_cover_model_frame(
    spark, run, tmp_path
):
    # Series 1 ends with a null price, and series 2 ends on a half-hour timestamp.
    ticks = make_ticks(1, {47: 1.0, 48: 2.0, 49: None}) + make_ticks(2, {69.5: 3.0})
    tables = {"price_ticks": ticks, "calendar_lines": calendar(3)}
    assert run(
        "split_history_future", tables, "series_id ts split y hour", horizon=3
    ) == [
        (1, at(48), "train", 2.0, 0),
        (1, at(49), "train", None, 1),
        (1, at(50), "pred", None, 2),
        (1, at(51), "pred", None, 3),
        (1, at(52), "pred", None, 4),
        (2, at(69.5), "train", 3.0, 21),
        (2, at(70), "pred", None, 22),
        (2, at(71), "pred", None, 23),
    ]
    market = Market(spark, str(tmp_path))
    splits = write_frame_splits(market, f"{tmp_path}/sides", 3, FeatureSwitches())
    history_keys, future_keys = (
        set(split_df.select("series_id", "ts").collect()) for split_df in splits
    )
    assert sorted([*history_keys, *future_keys]) == run(
        "model_frame", tables, "series_id ts", horizon=3
    )
    assert (
        len(history_keys),
        len(splits.history.columns),
        len(splits.future.columns),
    ) == (3, 38, 37)
    assert "y" not in splits.future.columns


def test_correlations_rank_by_signed_value_then_name_with_nulls_last(run):
    # Prices rise linearly at midnight from Sunday to Tuesday, so only daily features vary. Gas
    # falls linearly. The weekdays are 6, 0 and 1. The exchange rate is available from Monday.
    tables = {
        "price_ticks": make_ticks(1, {48: 1.0, 72: 2.0, 96: 3.0})
        + make_ticks(2, {48: 5.0, 72: 5.0}),
        "calendar_lines": calendar(5, holidays=[3]),
        "gas_replies": [
            (1, [text(56), text(80), text(104)], [30.0, 20.0, 10.0], at(200))
        ],
        "fx_lines": [(1, "01/04/2021", 8.0), (2, "01/05/2021", 2.0)],
    }
    rows = run(
        "target_corr_ranking", tables, "series_id corr_rank feature n_pairs corr"
    )
    assert [row.corr_rank for row in rows] == [*range(1, 37)] * 2
    assert [row[2:] for row in rows[:9]] == [
        ("day", 3, pytest.approx(1)),
        ("gas_fx_ratio", 2, pytest.approx(1)),
        ("y", 3, pytest.approx(1)),
        ("is_public_holiday", 3, pytest.approx(0)),
        ("dayofweek", 3, pytest.approx(-5 / (2 * 62 / 3) ** 0.5)),
        ("is_weekend", 3, pytest.approx(-(0.75**0.5))),
        ("weekofyear", 3, pytest.approx(-(0.75**0.5))),
        ("fx_rate", 2, pytest.approx(-1)),
        ("gas_price", 3, pytest.approx(-1)),
    ]
    for null_corr_rows in (rows[9:36], rows[36:]):
        assert {row.corr for row in null_corr_rows} == {None}
        assert [row.feature for row in null_corr_rows] == sorted(
            row.feature for row in null_corr_rows
        )


@pytest.fixture
def sparse_quotes():
    """Return gas quotes for days 0, 1, 4 (null), 5 and 6, and exchange rates for three days."""
    gas_by_day = {0: 10.0, 1: 11.0, 4: None, 5: 15.0, 6: 16.0}
    return {
        "gas_replies": [
            (
                1,
                [text(24 * day + 8) for day in gas_by_day],
                list(gas_by_day.values()),
                at(999),
            )
        ],
        "fx_lines": [
            (1, "01/05/2021", 7.4),
            (2, "01/03/2021", 7.2),
            (3, "12/30/2020", 6.9),
        ],
    }


def test_daily_lags_offset_by_quotes_and_are_null_on_days_without_quotes(
    run, sparse_quotes
):
    ticks = make_ticks(1, dict.fromkeys([0, 47, 48, 96, 120, 144]))
    lag_columns = (
        "lag_1_gas_price lag_2_gas_price lag_4_gas_price lag_1_fx_rate lag_2_fx_rate"
    )
    assert run(
        "daily_covariate_lags",
        sparse_quotes | {"price_ticks": ticks},
        f"ts {lag_columns}",
    ) == [
        (at(0), None, None, None, None, None),
        (at(47), 10.0, None, None, None, None),
        (at(48), None, None, None, 6.9, None),
        (at(96), 11.0, 10.0, None, 7.2, 6.9),
        (at(120), None, 11.0, None, None, None),
        (at(144), 15.0, None, 10.0, None, None),
    ]


def test_backward_fill_stays_within_series_and_leaves_trailing_nulls(
    run, sparse_quotes
):
    # The lagged gas price is 10 on day 1, 11 on day 4, 15 on day 6, and null on all other days.
    ticks = make_ticks(1, dict.fromkeys([0, 24, 25, 48, 100, 120, 150, 168, 192]))
    ticks += make_ticks(2, dict.fromkeys([48, 160])) + make_ticks(
        3, dict.fromkeys([0, 48])
    )
    assert run("backward_fill_gas_lag", sparse_quotes | {"price_ticks": ticks}) == [
        (1, at(0), 10.0, at(24)),
        (1, at(24), 10.0, at(24)),
        (1, at(25), 10.0, at(25)),
        (1, at(48), 11.0, at(100)),
        (1, at(100), 11.0, at(100)),
        (1, at(120), 15.0, at(150)),
        (1, at(150), 15.0, at(150)),
        (1, at(168), None, None),
        (1, at(192), None, None),
        (2, at(48), 15.0, at(160)),
        (2, at(160), 15.0, at(160)),
        (3, at(0), None, None),
        (3, at(48), None, None),
    ]


def test_city_weather_joins_on_coordinates_only(run):
    cities = [
        (1, 1, " Köy ", 41.0, 29.0),
        (1, 2, "Köy", 42.0, 29.0),
        (1, 3, "KÖY", 41.0, 29.0),
    ]
    cities += [(2, 1, "Shared", 41.0, 29.0), (2, 2, "Nowhere", None, 29.0)]
    cities += [(3, 1, "Nearby", 41.0, 29.0001), (3, 2, "Swapped", 29.0, 41.0)]
    matched_obs = weather(41.0, {10: 1.0, 11: None}) + weather(42.0, {12: 2.0})
    unmatched_obs = weather(None, {13: 8.0}) + weather(43.0, {14: 9.0})
    assert run(
        "city_weather",
        {"zone_cities": cities, "weather_obs": matched_obs + unmatched_obs},
    ) == [
        (1, 1, at(10), " Köy ", 1.0, None),
        (1, 1, at(11), " Köy ", None, None),
        (1, 2, at(12), "Köy", 2.0, None),
        (1, 3, at(10), "KÖY", 1.0, None),
        (1, 3, at(11), "KÖY", None, None),
        (2, 1, at(10), "Shared", 1.0, None),
        (2, 1, at(11), "Shared", None, None),
    ]
