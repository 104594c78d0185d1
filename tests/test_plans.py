"""Scalability checks on physical plans: shuffles, broadcasts, pushdown and skew handling."""

import re

import pytest
from pyspark.sql import functions as F

from hourcast import Market, catalog
from hourcast.operators.timeline import Timeline, build_timeline
from hourcast.sources import market
from tests import markets
from tests.compare import assert_matches_sql


@pytest.fixture
def plan_of(spark, sample_dir, capsys, configure):
    """Return a function that explains a job, with auto-broadcast off to simulate large inputs."""

    def explain(name):
        catalog.discover_jobs()[name](spark, sample_dir).explain("formatted")
        return capsys.readouterr().out

    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    return explain


@pytest.fixture
def hot_first_series(monkeypatch):
    """Simulate an archive of many files in which frequent reloads make series 1 a hot key."""
    monkeypatch.setattr(market, "hot_keys", lambda *_: [1])
    monkeypatch.setattr(market, "leaves_cores_idle", lambda _: False)


@pytest.mark.parametrize(
    "name",
    [
        "lagged_design_matrix",
        "recursive_forecast",
        "backtest_recursive",
        "ensemble_forecast",
        "target_corr_ranking",
        "rolling_origin_errors",
    ],
)
def test_per_series_jobs_shuffle_prices_once_and_stay_in_the_jvm(plan_of, name):
    plan = plan_of(name)
    assert len(re.findall(r"hashpartitioning\(series_id", plan)) == 1
    assert not re.search("Python|InArrow|Cartesian|NestedLoop|SinglePartition", plan)


def test_unbounded_tables_have_no_broadcast_hint(plan_of):
    for name in ("weather_features", "lagged_generation", "replay_requests_as_of"):
        assert "Broadcast" not in plan_of(name)


def test_time_filters_are_pushed_down(plan_of):
    (pushed_filters,) = re.findall(r"PushedFilters: (.*)", plan_of("prices_as_of"))
    assert "GreaterThanOrEqual(time_text,2021-01-01)" in pushed_filters
    assert "LessThan(time_text,2021-03-16)" in pushed_filters
    assert "LessThanOrEqual(fetched_at" in pushed_filters


def test_time_filters_are_pushed_down_to_both_scans_with_hot_key(
    plan_of, hot_first_series
):
    pushed_filters = re.findall(r"PushedFilters: (.*)", plan_of("filter_time_range"))
    assert len(pushed_filters) == 2 and all(
        "EqualTo(series_id,1)" in filters for filters in pushed_filters
    )
    for filters in pushed_filters:
        assert (
            "GreaterThanOrEqual(time_text" in filters
            and "LessThan(time_text" in filters
        )


@pytest.mark.parametrize("name", ["lagged_design_matrix", "forecast_input_drift"])
def test_hot_key_adds_only_one_preaggregation_shuffle(plan_of, hot_first_series, name):
    partition_keys = re.findall(r"hashpartitioning\((.*), \d+\)", plan_of(name))
    shuffles = sorted(
        re.sub(r"#\w+", "", key) for key in partition_keys if "series_id" in key
    )
    assert shuffles == ["series_id", "series_id, time_text"]


def test_only_oversized_series_is_sliced(spark, limit_groups, capsys, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    limit_groups(300)
    df = spark.range(2000).selectExpr(
        "if(id < 1000, -1, id % 20) AS series_id",
        "timestampadd(HOUR, id, timestamp_ntz'2021-01-01') AS ts",
        "if(id % 7 = 0, NULL, id) AS y",
    )
    skew_aware_df, baseline_df = (
        timeline.numbered(timeline.filled(df, ["y"]))
        for timeline in (build_timeline(df, "series_id"), Timeline(("series_id",)))
    )
    skew_aware_df.explain("formatted")
    assert (
        len(re.findall(r"hashpartitioning\(series_id#\w+, \d", capsys.readouterr().out))
        == 1
    )
    assert sorted(skew_aware_df.collect()) == sorted(baseline_df.collect())
    materialized_df = spark.read.schema("series_id long").parquet(
        *skew_aware_df.inputFiles()
    )
    assert materialized_df.distinct().collect() == [(-1,)]


def test_skewed_zone_is_salted(spark, tmp_path, capsys, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    prices = [
        {hour: float(hour * series % 17) for hour in range(20, 90)}
        for series in range(100)
    ]
    tables = markets.make_faulty_market() | {
        "price_series": [(series, 1) for series in range(100)],
        "price_ticks": [
            tick for pair in enumerate(prices) for tick in markets.make_ticks(*pair)
        ],
    }
    data_dir = markets.write(tmp_path, tables)
    scores_df = catalog.discover_jobs()["covariate_screening"](spark, data_dir)
    scores_df.explain("formatted")
    assert (
        len(
            re.findall(
                r"hashpartitioning\(zone_id.*week.*salt", capsys.readouterr().out
            )
        )
        == 2
    )
    assert_matches_sql(scores_df, "covariate_screening", data_dir)


def test_timestamps_are_parsed_once_and_unused_columns_are_pruned(plan_of):
    plan = plan_of("lagged_generation")
    assert len(re.findall(r"try_cast\(substring", plan)) == 2
    assert not re.search("naphta|series_name", plan)


def test_skewed_series_is_preaggregated_before_shuffle(spark, capsys):
    ticks_df = spark.range(0, 600_000, 1, 16).selectExpr(
        "id AS tick_id",
        "if(id % 3 = 0, -1, id DIV 600) AS series_id",
        "printf('2021-01-%02dT%02d:00:00', 1 + id % 25, id DIV 25 % 24) AS time_text",
        "double(id) AS price",
        "timestamp_ntz'2021-01-01' AS fetched_at",
    )
    prices_df = Market(spark, price_ticks=ticks_df).prices
    prices_df.explain("formatted")
    plan = capsys.readouterr().out
    assert re.search(r"partial_max_by", plan)
    assert re.search(r"hashpartitioning\(series_id#\w+, time_text", plan)
    assert (
        prices_df.count()
        == ticks_df.select("series_id", "time_text").distinct().count()
    )
    assert prices_df.where("series_id = -1").agg(F.min("y")).first()[0] >= 599_400
