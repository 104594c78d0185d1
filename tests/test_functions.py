"""Tests for column expressions against hand-computed values."""

from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql.functions import array, col

from hourcast.functions import calendar, clock, numeric
from hourcast.functions.splines import periodic_spline_basis
from hourcast.operators.time_features import hour_spline_table
from hourcast.workspace import create_small_dataframe
from tests.markets import INF, NAN, MALFORMED_TIMESTAMPS

DST_GAP_TIME = datetime(2021, 3, 14, 2, 30)


@pytest.fixture
def apply(spark):
    """Return a helper that evaluates an expression over the given values of column ``x``."""

    def evaluate(expression, values, data_type="timestamp_ntz"):
        df = create_small_dataframe(
            spark, [(value,) for value in values], f"x {data_type}"
        )
        return [row[0] for row in df.select(expression).collect()]

    return evaluate


def test_parse_wall_clock_ignores_offsets_and_fractional_seconds(apply):
    texts = [
        f"2021-03-14T02:30:00{suffix}"
        for suffix in ("", ".500+03:00", ".000Z", "-0800", "junk")
    ]
    assert apply(clock.parse_wall_clock("x"), texts, "string") == [DST_GAP_TIME] * 5


def test_malformed_timestamps_parse_to_null(apply):
    assert set(apply(clock.parse_wall_clock("x"), MALFORMED_TIMESTAMPS, "string")) == {
        None
    }


def test_timestamp_in_session_time_zone_dst_gap_is_not_shifted(apply):
    midnight = clock.timestamp_ntz_literal(datetime(2021, 3, 14))
    assert apply(clock.hour_start("x"), [DST_GAP_TIME]) == [datetime(2021, 3, 14, 2)]
    assert apply(clock.format_wall_clock(col("x")), [DST_GAP_TIME]) == [
        "2021-03-14T02:30:00"
    ]
    assert apply(clock.seconds_between(midnight, "x"), [DST_GAP_TIME]) == [9000]
    assert apply(clock.week_start("x"), [DST_GAP_TIME]) == [date(2021, 3, 8)]


def test_utc_to_local_uses_historical_time_zone_rules(apply):
    utc = [datetime(2021, 1, 1, 21), datetime(2015, 1, 1, 21)]
    expected = [datetime(2021, 1, 2), datetime(2015, 1, 1, 23)]
    assert apply(clock.utc_to_local("x", "Europe/Istanbul"), utc) == expected


def test_parse_date_requires_exact_format_match(apply):
    texts = ["29.02.2020", "29.02.2021", "9.2.2020", "29x02x2020", "29.02.2020 "]
    parsed = apply(clock.parse_date("x", "dd.MM.yyyy"), texts, "string")
    assert parsed == [date(2020, 2, 29), None, None, None, None]
    with pytest.raises(ValueError, match="layout"):
        clock.parse_date("x", "yy-MM-dd")


def test_first_sunday_of_2021_is_in_iso_week_53(apply):
    parts = calendar.calendar_parts("x")
    (values,) = apply(array(*parts.values()), [datetime(2021, 1, 3, 7)])
    expected = dict(
        month=1, hour=7, year=2021, dayofweek=6, quarter=1, day=3, weekofyear=53
    )
    assert dict(zip(parts, values)) == expected


def test_business_time_is_weekdays_from_nine_to_six(apply):
    times = [datetime(2021, 1, 8, hour) for hour in (8, 9, 17, 18)] + [
        datetime(2021, 1, 9, 12)
    ]
    assert apply(calendar.business_time_flag("x"), times) == [0, 1, 1, 0, 0]


def test_every_hour_has_exactly_one_day_part(apply):
    hours = [datetime(2021, 1, 1, hour) for hour in range(24)]
    names = (
        ["night"] * 6 + ["morning"] * 4 + ["noon"] * 5 + ["evening"] * 7 + ["night"] * 2
    )
    assert apply(calendar.day_part("x"), hours) == names
    flags = apply(array(*calendar.day_part_flags("x").values()), hours)
    assert flags == [
        [int(part == name) for part in calendar.DAY_PARTS] for name in names
    ]


def test_seasons_start_in_december(apply):
    months = [datetime(2021, month, 1) for month in range(1, 13)]
    assert apply(calendar.season("x"), months) == [1, 1, 2, 2, 2, 3, 3, 3, 4, 4, 4, 1]


def test_converts_yes_no_values_and_codes_to_flags(apply):
    assert apply(calendar.yes_no_flag("x"), ["Y", "N", "y", None], "string") == [
        1,
        0,
        None,
        None,
    ]
    assert apply(calendar.code_flag("x", 100), [100, 101, None], "int") == [0, 1, 1]


def test_non_finite_values_become_null(apply):
    values = [0.0, -1.5, NAN, INF, -INF, None]
    assert apply(numeric.finite_or_null("x"), values, "double") == [
        0.0,
        -1.5,
        None,
        None,
        None,
        None,
    ]
    assert apply(numeric.log_or_null("x"), [1.0, 0.0, -1.0], "double") == [
        0.0,
        None,
        None,
    ]


@pytest.mark.parametrize(
    "pairs, mape",
    [
        ([(100.0, 110.0), (200.0, 150.0), (None, 1.0), (5.0, None)], 0.175),
        ([(0.0, 1.0)], 2.0**52),
    ],
)
def test_mape_matches_hand_computed_values(spark, pairs, mape):
    df = create_small_dataframe(spark, pairs, "y double, prediction double")
    assert df.agg(*numeric.error_metrics("mape")).first().mape == pytest.approx(mape)


def b_spline(x, degree):
    """Evaluate a B-spline on the knots 0, 1, 2, ... using the Cox-de Boor recursion."""
    if degree == 0:
        return float(0 <= x < 1)
    return (
        x * b_spline(x, degree - 1) + (degree + 1 - x) * b_spline(x - 1, degree - 1)
    ) / degree


@pytest.mark.parametrize(
    "period, count, degree", [(24, 12, 3), (7, 7, 1), (168, 3, 2), (1, 9, 5)]
)
def test_spline_basis_matches_cox_de_boor_and_sums_to_one(apply, period, count, degree):
    xs = np.linspace(-period, 2 * period, 41).tolist()
    basis = apply(
        array(*periodic_spline_basis("x", period, count, degree)), xs, "double"
    )
    expected = [
        [
            b_spline((x * count / period - j + degree) % count, degree)
            for j in range(count)
        ]
        for x in xs
    ]
    np.testing.assert_allclose(basis, expected, atol=1e-12)
    np.testing.assert_allclose(np.sum(basis, axis=1), 1)


def test_spline_basis_propagates_nulls_and_rejects_invalid_degree(apply):
    assert apply(array(*periodic_spline_basis("x", 4)), [None], "double") == [
        [None] * 4
    ]
    with pytest.raises(ValueError, match="degree"):
        periodic_spline_basis("x", 24, n_splines=3, degree=3)


def test_first_and_last_hour_have_equal_spline_values(spark):
    basis_by_hour = {row[0]: row[1:] for row in hour_spline_table(spark).collect()}
    assert (
        basis_by_hour[0]
        == basis_by_hour[23]
        == pytest.approx([1 / 6, 2 / 3, 1 / 6] + [0] * 9)
    )
    assert basis_by_hour[12][6:10] == pytest.approx(
        [0.067300, 0.607490, 0.322251, 0.002959], abs=1e-6
    )
