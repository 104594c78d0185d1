"""Test batch scoring of multiple series with per-series models."""

from dataclasses import replace

from hourcast.models.ensemble import Ensemble, TrainingConfig
from hourcast.models.per_series import SeriesModels
from hourcast.workspace import Scratch
from tests.plans import get_plan_text, get_shuffle_columns
from tests.samples import FOLDS, INPUTS, BOOSTING, make_observations


def test_each_series_uses_its_own_models_for_any_batch_size(spark, configure):
    observations_df = make_observations(spark, 30)
    config = TrainingConfig(INPUTS, FOLDS, BOOSTING)
    with Scratch(spark) as scratch:
        subset_dfs = [
            observations_df.where(f"series_id % 3 = {remainder}")
            for remainder in (0, 1)
        ]
        configs = [config, replace(config, estimator=replace(BOOSTING, trees=5))]
        ensembles = [
            subset_config.fit(df, scratch)
            for subset_config, df in zip(configs, subset_dfs)
        ]
        expected = [
            row
            for ensemble, df in zip(ensembles, subset_dfs)
            for row in ensemble.backtest(df).collect()
        ]
        model_pairs = zip(*(ensemble.models for ensemble in ensembles))
        combined = Ensemble(
            config,
            tuple(SeriesModels(a.forests.union(b.forests)) for a, b in model_pairs),
        )
        for batch_size in (10_000, 7, 2):
            configure("spark.sql.execution.arrow.maxRecordsPerBatch", batch_size)
            rows = combined.backtest(observations_df).collect()
            assert sorted(row for row in rows if row.has_model) == sorted(expected)
            assert len(rows) == 30 * FOLDS.held_out
            assert all(abs(row.prediction - row.y) < 3 for row in rows)
        backtest_df = combined.backtest(observations_df)
        assert [
            "covariates" in columns for columns in get_shuffle_columns(backtest_df)
        ] == [False]
        assert get_plan_text(backtest_df).count("Sort [") == 1


def test_all_folds_of_a_series_are_scored_in_one_partition(spark):
    observations_df = make_observations(spark, 12)
    with Scratch(spark) as scratch:
        backtest_df = (
            TrainingConfig(INPUTS, FOLDS, BOOSTING)
            .fit(observations_df, scratch)
            .backtest(observations_df)
        )
        assert (
            len(
                set(
                    backtest_df.selectExpr(
                        "series_id", "spark_partition_id()"
                    ).collect()
                )
            )
            == 12
        )
