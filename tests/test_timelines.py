"""Time series operators match pandas and hand-computed results on whole and sliced series."""

import numpy as np
import pandas as pd
import pytest
from hypothesis import HealthCheck, example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from hourcast.config import Folds
from hourcast.operators import grid
from hourcast.operators.folds import assign_folds, first_training_fold
from hourcast.operators.recursion import (
    build_origin_lags,
    predict_recursively,
    make_rule_scorer,
)
from hourcast.operators.skew import hot_keys
from hourcast.operators.timeline import (
    MixedTimeline,
    SlicedTimeline,
    Timeline,
    build_timeline,
)
from hourcast.operators.versions import as_of_join
from hourcast.operators.windows import with_lags, with_rolling, with_upcoming_counts
from hourcast.workspace import create_small_dataframe
from tests.compare import local
from tests.markets import at

TIMELINE = Timeline(("k",))
SCHEMA = "k bigint, ts timestamp_ntz, y double"

observations = st.dictionaries(
    st.tuples(st.integers(0, 2), st.integers(0, 40)),
    st.none() | st.integers(-9, 9).map(float),
    min_size=10,
    max_size=60,
)


def make_single_series(spark, values):
    return create_small_dataframe(
        spark, [(0, at(n), y) for n, y in enumerate(values)], SCHEMA
    )


def column(df, name):
    return [row[name] for row in df.orderBy("ts").collect()]


@pytest.mark.parametrize(
    "timeline", [TIMELINE, SlicedTimeline(("k",))], ids=["whole", "sliced"]
)
@settings(
    max_examples=3,
    deadline=None,
    derandomize=True,
    suppress_health_check=[HealthCheck.function_scoped_fixture],
)
@given(observed=observations)
@example(observed={(0, i): 1.0 if i == 17 else None for i in range(40)})
def test_window_operators_match_pandas(spark, limit_groups, timeline, observed):
    limit_groups(8)
    df = create_small_dataframe(
        spark, [(k, at(7 * i), y) for (k, i), y in observed.items()], SCHEMA
    )
    df = timeline.with_totals(timeline.numbered(df), {"total": count("y")})
    df = with_rolling(
        with_lags(df, timeline, ["y"], [1, 7]), timeline, ["y"], [3], ["std"], 2
    )
    df = timeline.filled(
        df.withColumns({"ahead": col("y"), "back": col("y")}), ["ahead"]
    )
    df = timeline.reversed().filled(df, ["back"])

    actual = local(df, "k", "ts")
    series = actual.groupby("k").y
    expected = actual[["k", "ts", "y"]].assign(
        row_idx=series.cumcount(),
        total=series.transform("count"),
        lag_1_y=series.shift(1),
        lag_7_y=series.shift(7),
        rolling_shift_2_std_3_y=series.transform(
            lambda y: y.shift(2).rolling(3, 1).std()
        ),
        ahead=series.ffill(),
        back=series.bfill(),
    )
    assert len(actual) == len(observed)
    pd.testing.assert_frame_equal(actual, expected, atol=1e-6)


def test_series_slicing_depends_on_distinct_timestamps_not_duplicates(
    spark, limit_groups
):
    limit_groups(100)
    duplicates_df = spark.range(1000).selectExpr("0 AS k", "id % 10 AS ts")
    long_series_df = spark.range(1000).selectExpr("0 AS k", "id AS ts")
    assert type(build_timeline(duplicates_df, "k")) is Timeline
    assert build_timeline(long_series_df, "k") == MixedTimeline(("k",), long_keys=(0,))


def test_detects_hot_key_with_a_third_of_the_rows(spark):
    df = spark.range(600_000)
    assert hot_keys(df.selectExpr("if(id % 3 = 0, -1, id % 999) AS k"), "k") == [-1]
    assert hot_keys(df.selectExpr("id % 999 AS k"), "k") == []


def test_rolling_windows_are_shifted_by_24_rows(spark):
    df = with_rolling(
        make_single_series(spark, range(41)), TIMELINE, ["y"], [10], ["mean"], 24
    )
    means = column(df, "rolling_shift_24_mean_10_y")
    assert [means[n] for n in (23, 24, 25, 40)] == [None, 0, 0.5, 11.5]


@pytest.mark.parametrize("width", [1, 20, 720])
def test_rolling_statistics_match_pandas_across_window_sizes(spark, width):
    values = [None if n % 7 == 0 else float(n * n % 31) for n in range(800)]
    statistics = ["mean", "std", "max", "min"]
    df = with_rolling(
        make_single_series(spark, values), TIMELINE, ["y"], [width], statistics, 24
    )
    expected = pd.Series(values).shift(24).rolling(width, min_periods=1).agg(statistics)
    np.testing.assert_allclose(local(df, "ts").filter(like="rolling"), expected)


def test_upcoming_counts_are_null_for_incomplete_windows(spark):
    days_df = make_single_series(spark, [0, 1, 0, 1, 1, 0]).withColumnRenamed(
        "y", "is_feast"
    )
    counts_df = with_upcoming_counts(days_df, TIMELINE, ["feast"], [3])
    assert column(counts_df, "feast_in_next_3_days") == [2, 2, 2, None, None, None]


def test_resample_hourly_forward_fills_multi_year_gap(spark):
    df = create_small_dataframe(spark, [(0, at(0), 1.0), (0, at(30_000), 2.0)], SCHEMA)
    resampled = grid.resample_hourly(df, TIMELINE, "y").toArrow().sort_by("ts")
    assert resampled["ts"].to_pylist() == [at(hour) for hour in range(30_001)]
    assert resampled["y"].to_pylist() == [1.0] * 30_000 + [2.0]


def test_fold_boundaries_for_100_rows(spark):
    df = spark.range(100).selectExpr("id AS row_idx", "100 AS n_train")
    fold_groups = assign_folds(df, Folds()).groupBy("fold_role", "fold")
    fold_bounds = sorted(
        map(tuple, fold_groups.agg(F.min("row_idx"), F.max("row_idx")).collect())
    )
    assert [bounds[2:] for bounds in fold_bounds] == [
        (0, 27),
        (0, 51),
        (0, 75),
        (28, 51),
        (52, 75),
        (76, 99),
    ]
    first_folds = [row[0] for row in df.select(first_training_fold(Folds())).collect()]
    assert first_folds == [0] * 28 + [1] * 24 + [2] * 24 + [3] * 24


@pytest.mark.parametrize(
    "lags, horizon", [((24,), 120), ((3, 5, 30), 11), ((1, 2), 12), ((9,), 9)]
)
def test_recursive_forecast_matches_row_by_row_reference(spark, lags, horizon):
    values = [float(n * n % 17) for n in range(30)]
    future_sentinels = [1e6] * horizon
    future_df = with_lags(
        make_single_series(spark, values + future_sentinels), TIMELINE, ["y"], lags
    ).where("y = 1e6")
    prediction_expr = expr(" + ".join(f"lag_{lag}_y / 2" for lag in lags) + " + 1")
    for _ in range(horizon):
        values.append(sum(values[-lag] / 2 for lag in lags) + 1)
    predictions_df = predict_recursively(
        future_df, ["k"], lags, horizon, make_rule_scorer(prediction_expr)
    )
    assert column(predictions_df, "prediction") == pytest.approx(values[30:])


def test_origin_lags_do_not_leak_future_values(spark):
    values = [None if n == 12 else float(n) for n in range(25)]
    history_df = TIMELINE.numbered(make_single_series(spark, values))
    lagged_rows = build_origin_lags(
        history_df.select("k", "row_idx"), history_df, ["k"], [2, 7], 4
    ).collect()
    assert len(lagged_rows) == 25 * 4
    for row in lagged_rows:
        for lag in (2, 7):
            source_idx = row.row_idx + row.nth - lag
            assert row[f"lag_{lag}_y"] == (
                values[source_idx] if 0 <= source_idx <= row.row_idx else None
            )


def test_as_of_join_uses_latest_version_even_if_null(spark):
    versions_df = create_small_dataframe(
        spark, [(0, at(1), 5.0), (0, at(3), None), (1, at(0), 9.0)], SCHEMA
    )
    requests_df = make_single_series(spark, range(5)).drop("y")
    joined_df = as_of_join(
        requests_df, versions_df.withColumnRenamed("ts", "known"), ["k"], "ts", "known"
    )
    assert column(joined_df, "y") == [None, 5.0, 5.0, None, None]
