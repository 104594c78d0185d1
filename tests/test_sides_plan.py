"""The history and future splits are written without sorting the feature rows."""

from pyspark.sql import DataFrameWriter

from hourcast.config import FeatureSwitches
from hourcast.plans.features.frame import build_frame, write_frame_splits
from hourcast.sources.market import Market
from tests.plans import get_plan_text


def test_feature_splits_are_written_without_sort(spark, odd_dir, tmp_path, monkeypatch):
    market = Market(spark, odd_dir)
    original_parquet = DataFrameWriter.parquet
    plans = []

    def spy_parquet(writer, path):
        if "spline_0" in writer._df.columns:
            plans.append(get_plan_text(writer._df))
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    monkeypatch.setattr(DataFrameWriter, "partitionBy", None)
    history_df, future_df = write_frame_splits(
        market, str(tmp_path), 24, FeatureSwitches()
    )
    assert ["Sort" in plan for plan in plans] == [False, False]
    split_counts = dict(build_frame(market, 24).groupBy("split").count().collect())
    assert split_counts == {"train": history_df.count(), "pred": future_df.count()}
