"""Tests that the drift report aggregates each series' samples before collecting any lists."""

from hourcast.plans.forecasts.drift import forecast_input_drift
from tests.plans import get_plan_text


def test_samples_are_hash_aggregated_without_sorting(spark, odd_dir):
    plan_above_explode = get_plan_text(forecast_input_drift(spark, odd_dir)).split(
        "posexplode"
    )[0]
    first_aggregate = [
        line for line in plan_above_explode.splitlines() if "Aggregate" in line
    ][-1]
    assert "- HashAggregate" in first_aggregate
