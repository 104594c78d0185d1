"""Model tests on small datasets: tree correctness, persistence and training metrics."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark import SparkContext
from pyspark.sql.functions import col, expr, lit

from hourcast.config import Boosting, FeatureSwitches, Folds, ForecastSettings
from hourcast.models.ensemble import Ensemble, TrainingConfig
from hourcast.models.inputs import MISSING_SENTINEL, Inputs
from hourcast.models.per_series import SAMPLE_LIMIT_SETTING
from hourcast.models.shared import SharedModel
from hourcast.models.store import ModelError, ModelStore
from hourcast.models.trees import fit_forest, predict
from hourcast.workspace import Scratch
from tests.compare import local

INPUTS = Inputs((1,), ("x",))
SMALL_BOOSTING = Boosting(
    trees=3, depth=3, learning_rate=0.5, bins=500, min_leaf_rows=4
)
ONE_FOLD = Folds(count=1, rows=1)


def brute_force_tree(x, y, depth, min_leaf_rows):
    """Return the fitted values of a greedy least-squares tree using exhaustive split search."""
    splits = [
        x[:, j] <= value for j in range(x.shape[1]) for value in np.unique(x[:, j])
    ]
    valid_splits = [
        left for left in splits if min(left.sum(), (~left).sum()) >= min_leaf_rows
    ]
    fitted = np.full(len(y), y.mean())
    if depth and valid_splits:
        left = min(
            valid_splits, key=lambda s: y[s].var() * s.sum() + y[~s].var() * (~s).sum()
        )
        for mask in (left, ~left):
            fitted[mask] = brute_force_tree(x[mask], y[mask], depth - 1, min_leaf_rows)
    return fitted


def brute_force_boosting(x, y, boosting):
    fitted = np.full(len(y), y.mean())
    for _ in range(boosting.trees):
        tree_output = brute_force_tree(
            x, y - fitted, boosting.depth, boosting.min_leaf_rows
        )
        fitted += boosting.learning_rate * tree_output
    return fitted


@pytest.fixture
def scratch(spark):
    with Scratch(spark) as folder:
        yield folder


@pytest.fixture(scope="module")
def observed(spark):
    """Build three 80-row series with some null covariates. Series 2 has no labels."""
    return spark.range(240).selectExpr(
        "id DIV 80 AS series_id",
        "id % 80 AS row_idx",
        "80 AS n_train",
        "timestampadd(HOUR, id % 80, timestamp_ntz'2021-01-01') AS ts",
        "sin(id * id) AS lag_1_y",
        "if(id % 9 = 0, NULL, id % 5) AS x",
        "if(id < 160, 9 * sin(id * id) + if(id % 9 = 0, 20, id % 5) + cos(id), NULL) AS y",
    )


def in_sample(ensemble, observed):
    """Return an independent one-step prediction for each training row."""
    train_df = observed.where("row_idx BETWEEN 1 AND 78").withColumn("step", lit(1))
    predictions_df = ensemble.forecast(train_df, 1, ["series_id", "row_idx"])
    join_keys = ["series_id", "row_idx"]
    return local(
        predictions_df.select(*join_keys, "prediction").join(train_df, join_keys),
        *join_keys,
    )


def test_per_series_trees_match_brute_force(observed, scratch):
    scored = in_sample(
        TrainingConfig(INPUTS, ONE_FOLD, SMALL_BOOSTING).fit(observed, scratch),
        observed,
    )
    for _, series in scored.query("series_id < 2").groupby("series_id"):
        x = series[["lag_1_y", "x"]].fillna(-1).to_numpy()
        np.testing.assert_allclose(
            series.prediction,
            brute_force_boosting(x, series.y.to_numpy(), SMALL_BOOSTING),
        )
    unlabelled = scored.query("series_id == 2")
    np.testing.assert_array_equal(unlabelled.prediction, unlabelled.lag_1_y)


def test_per_series_model_is_independent_of_other_series(observed, scratch):
    replicated_df = observed.withColumn(
        "series_id", expr("explode(sequence(series_id, 59, 3))")
    )
    config = TrainingConfig(INPUTS, Folds(3, 10), SMALL_BOOSTING)
    single_series_result, multi_series_result = (
        in_sample(config.fit(train_df, scratch), observed.where("series_id = 1"))
        for train_df in (observed.where("series_id = 1"), replicated_df)
    )
    assert single_series_result.equals(multi_series_result)


def test_predictions_are_independent_of_task_size(observed, scratch, limit_groups):
    def predict_with_limit(limit):
        limit_groups(limit)
        return in_sample(
            TrainingConfig(INPUTS, ONE_FOLD, SMALL_BOOSTING).fit(observed, scratch),
            observed,
        )

    assert predict_with_limit(200).equals(predict_with_limit(10**9))


def test_rejects_series_exceeding_sample_limit(observed, scratch, configure):
    configure(SAMPLE_LIMIT_SETTING, 50)
    with pytest.raises(ValueError, match="has 78 samples"):
        TrainingConfig(INPUTS, ONE_FOLD, SMALL_BOOSTING).fit(observed, scratch)


def test_shared_model_is_independent_of_parallelism(spark, monkeypatch):
    samples_df = spark.range(120_000).selectExpr(
        "id % 7 AS series_id",
        "id AS row_idx",
        "timestamp_ntz'2021-01-01' AS ts",
        "sin(id) AS lag_1_y",
        "cos(id * id) AS x",
        "sin(id) + cos(id * id) AS y",
    )

    def fit_and_dump_trees(cores):
        monkeypatch.setattr(SparkContext, "defaultParallelism", cores)
        model = SharedModel.fit_one(
            samples_df.repartition(cores), INPUTS, Boosting(trees=1, depth=2)
        )
        return model.trees.toDebugString.splitlines()[1:]

    assert fit_and_dump_trees(1) == fit_and_dump_trees(6)


def test_block_scoring_matches_row_by_row_scoring(observed, scratch):
    lagged_df = observed.selectExpr(
        "*", "lag_1_y AS lag_2_y", "if(x = 1, NULL, y / 2) AS lag_3_y"
    )
    ensemble = TrainingConfig(Inputs((2, 3), ("x",)), ONE_FOLD, SMALL_BOOSTING).fit(
        lagged_df, scratch
    )
    horizon_df = lagged_df.where("series_id = 1 AND row_idx < 9").withColumn(
        "step", col("row_idx") + 1
    )
    forest_row = ensemble.models[0].forests.where("series_id = 1").first()
    forest = {name: np.array(value) for name, value in forest_row.asDict().items()}
    expected = []
    for row in local(horizon_df, "ts").fillna({"x": MISSING_SENTINEL}).itertuples():
        lags = [
            getattr(row, f"lag_{n}_y") if row.step <= n else expected[-n]
            for n in (2, 3)
        ]
        features = [*np.nan_to_num(lags, nan=np.nanmean(lags)), row.x]
        expected.extend(predict(forest, np.array([features])))
    np.testing.assert_allclose(
        local(ensemble.forecast(horizon_df, 9), "ts").prediction, expected
    )


def test_per_series_training_curve_matches_brute_force(observed, scratch):
    (model,) = (
        TrainingConfig(INPUTS, ONE_FOLD, SMALL_BOOSTING).fit(observed, scratch).models
    )
    samples = local(
        observed.where("series_id = 0 AND row_idx BETWEEN 1 AND 78"), "row_idx"
    )
    x = samples[["lag_1_y", "x"]].fillna(-1).to_numpy()
    y = samples.y.to_numpy()
    for point in model.training_curves().where("series_id = 0").collect():
        abs_errors = np.abs(
            y
            - brute_force_boosting(x, y, replace(SMALL_BOOSTING, trees=point.iter + 1))
        )
        assert point.mape == pytest.approx(np.mean(abs_errors / np.abs(y).clip(min=1)))
        assert (point.n_samples, point.rmse) == (
            78,
            pytest.approx(np.sqrt(np.mean(abs_errors**2))),
        )


@pytest.mark.parametrize(
    "x, y", [([[1.0, 2.0]], [5.0]), ([[1.0]] * 9, [4.0, 5.0, 6.0] * 3)]
)
def test_forest_outputs_mean_when_no_split_is_possible(x, y):
    forest = fit_forest(np.array(x), np.array(y), 2, 3, 0.5, 8, 1)
    assert list(forest["roots"]) == list(forest["lefts"]) == [0, 1]
    assert forest["outputs"].sum() == pytest.approx(5)


def test_final_staged_errors_match_full_model_errors(observed):
    samples_df = observed.where("y IS NOT NULL AND row_idx BETWEEN 1 AND 78")
    model = SharedModel.fit_one(samples_df, INPUTS, SMALL_BOOSTING)
    ensemble = Ensemble(
        TrainingConfig(INPUTS, ONE_FOLD, Boosting(shared=True)), (model,)
    )
    scored = in_sample(ensemble, observed).dropna(subset="y")
    abs_errors = (scored.y - scored.prediction).abs()
    staged_errors = model.staged_errors(samples_df, INPUTS)
    assert len(staged_errors) == 3
    expected = (abs_errors / scored.y.abs().clip(lower=1)).mean(), np.sqrt(
        (abs_errors**2).mean()
    )
    assert staged_errors[-1] == pytest.approx(expected)


@pytest.mark.parametrize("shared", [False, True], ids=["per_series", "shared"])
def test_training_resumes_and_saved_models_round_trip(
    spark, observed, scratch, tmp_path, monkeypatch, shared
):
    config = TrainingConfig(
        INPUTS, Folds(2, 1), Boosting(trees=2, depth=2, shared=shared)
    )
    store = ModelStore(spark, str(tmp_path))
    original_fit_folds = TrainingConfig.fit_folds
    attempted_folds = []

    def fail_once_on_fold_1(self, df, folds, scratch):
        attempted_folds.extend(folds)
        if 1 in folds and attempted_folds.count(1) == 1:
            raise InterruptedError
        return original_fit_folds(self, df, folds, scratch)

    monkeypatch.setattr(TrainingConfig, "fit_folds", fail_once_on_fold_1)
    with pytest.raises(InterruptedError):
        store.train(config, observed, scratch)
    with pytest.raises(ModelError, match="no finished model"):
        store.load(INPUTS)
    ensemble = store.train(config, observed, scratch)
    assert sorted(attempted_folds) == [0, 1, 1]
    assert in_sample(store.load(INPUTS), observed).equals(in_sample(ensemble, observed))

    with pytest.raises(ModelError, match="other inputs: hour"):
        store.load(Inputs((1,), ("x", "hour")))
    with pytest.raises(ModelError, match="log_target"):
        store.load(INPUTS, log_target=True)
    with pytest.raises(ModelError, match="other settings"):
        store.train(
            TrainingConfig(INPUTS, Folds(2, 1), SMALL_BOOSTING), observed, scratch
        )


@pytest.mark.parametrize("switch", ["generation", "consumption", "price_lag"])
def test_rejects_horizon_exceeding_feature_lag(switch):
    features = FeatureSwitches(**{switch: True})
    with pytest.raises(ValueError, match=f"cannot predict 25 hours with {switch}"):
        ForecastSettings(horizon=25, features=features)
    with pytest.raises(ValueError, match="cannot predict 120 hours"):
        ForecastSettings(folds=Folds(rows=120), features=features)
