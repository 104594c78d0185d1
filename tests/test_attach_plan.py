"""Test that forecasts are joined to future rows before time features widen them."""

from hourcast.config import TRIAL_SETTINGS
from hourcast.plans.forecasts import skill
from tests.plans import get_shuffle_columns


def test_forecast_join_does_not_shuffle_time_features(
    spark, odd_dir, configure, monkeypatch
):
    def fake_publish(spark, path, tables):
        return {name: get_shuffle_columns(df) for name, df in tables.items()}

    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(skill, "publish", fake_publish)
    shuffles = skill.attach_forecast(
        spark, odd_dir, settings=TRIAL_SETTINGS.with_boosting(trees=1)
    )
    assert shuffles and not any("spline_" in columns for columns in shuffles)
