"""Tests for pluggable estimators: fitting, backtesting, reloading and recursive forecasting."""

import json
from dataclasses import asdict, replace

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.feature import SQLTransformer, VectorSlicer
from pyspark.ml.regression import DecisionTreeRegressor, LinearRegression

from hourcast import Market, Ridge
from hourcast.config import PRICE_LAGS, TRIAL_SETTINGS, Boosting, Folds
from hourcast.models.ensemble import TrainingConfig
from hourcast.models.estimators import describe_estimator
from hourcast.models.inputs import Inputs
from hourcast.models.pipelines import SharedPipeline
from hourcast.models.store import ModelError, ModelStore
from hourcast.plans.features.frame import covariate_columns, lagged_design_matrix
from hourcast.plans.forecasts import runs
from hourcast.sources.releases import ReleaseStore
from hourcast.streaming.forecasts import ModelRetraining
from hourcast.workspace import Scratch, register_pickle_by_value
from tests import markets
from tests.compare import local, published, run_named_statement

register_pickle_by_value(__name__)

KEY_COLUMNS = ["series_id", "ts"]
INPUTS = Inputs((1,), ("x", "blank"))


class RidgeRegressor:
    """A scikit-learn-style regressor with an L2 ``penalty`` on the weights."""

    def __init__(self, penalty=1.0):
        self.penalty = penalty

    def fit(self, x, y):
        self.centre, self.level = x.mean(axis=0), y.mean()
        augmented_x = np.vstack(
            [x - self.centre, np.sqrt(self.penalty * len(y)) * np.eye(x.shape[1])]
        )
        self.weights = np.linalg.lstsq(
            augmented_x, np.pad(y - self.level, (0, x.shape[1]))
        )[0]
        return self

    def predict(self, x):
        return self.level + (x - self.centre) @ self.weights


class NonFiniteRegressor(RidgeRegressor):
    def predict(self, x):
        return np.full(len(x), np.inf)


def reference_linear_forecast(data_dir):
    """Compute the shared linear forecast row by row from the ``model_frame`` SQL statement."""
    frame = run_named_statement("model_frame", data_dir).sort_values(KEY_COLUMNS)
    series = [
        rows
        for _, rows in frame.groupby("series_id")
        if sum(rows.split == "train") > 1096
    ]
    covariate_names = list(covariate_columns())
    series_data = [
        (s.y.to_numpy(), s[covariate_names].to_numpy(float), sum(s.split == "train"))
        for s in series
    ]

    def build_features(y, covariates, idx):
        return np.append(y[idx - np.array(PRICE_LAGS)], covariates[idx])

    forecasts, scores = [], []
    for held_out in (72, 48, 24):
        samples = [
            (build_features(y, covariates, idx), y[idx])
            for y, covariates, n in series_data
            for idx in range(1024, n - held_out)
            if not np.isnan(y[idx])
        ]
        x, labels = map(np.array, zip(*samples))
        means = pd.DataFrame(x).mean().fillna(0).to_numpy()
        model = RidgeRegressor().fit(np.where(np.isnan(x), means, x), labels)

        def predict_recursively(y, covariates, start, end):
            y = y.copy()
            for idx in range(start, end):
                row = build_features(y, covariates, idx)
                y[idx] = model.predict(np.where(np.isnan(row), means, row))
            return y[start:end]

        forecasts.append(
            np.concatenate(
                [predict_recursively(y, c, n, len(y)) for y, c, n in series_data]
            )
        )
        scores.append([])
        for y, covariates, n in series_data:
            actual = y[n - held_out :][:24]
            abs_error = np.abs(
                actual
                - predict_recursively(y, covariates, n - held_out, n - held_out + 24)
            )
            scores[-1] += [
                pd.Series(abs_error / np.abs(actual).clip(min=2.0**-52)).mean()
            ] * (len(y) - n)
    future = pd.concat(series).query("split == 'pred'")[KEY_COLUMNS]
    return future.assign(
        pred=np.mean(forecasts, axis=0), cv=pd.DataFrame(scores).mean().to_numpy()
    )


@pytest.fixture
def scratch(spark):
    with Scratch(spark) as folder:
        yield folder


@pytest.fixture(scope="module")
def observed(spark):
    """Two 60-row series. ``x`` is often null and jumps near the end; ``blank`` is always null."""
    return spark.range(120).selectExpr(
        "id DIV 60 AS series_id",
        "id % 60 AS row_idx",
        "60 AS n_train",
        "timestampadd(HOUR, id % 60, timestamp_ntz'2021-01-01') AS ts",
        "100 + 9 * sin(id * id) AS lag_1_y",
        "if(id % 4 = 0, NULL, id % 7 + if(id % 60 < 50, 0, 99)) AS x",
        "double(NULL) AS blank",
        "5 * sin(id * id) + id % 7 + 10 * (id DIV 60) AS y",
        "y AS price",
    )


@pytest.mark.parametrize(
    "kind, options",
    [
        (DecisionTreeRegressor, dict(maxDepth=8, labelCol="z")),
        (RidgeRegressor, dict(penalty=0.01)),
    ],
    ids=["mllib", "regressor"],
)
def test_run_forecast_accepts_custom_estimator(spark, odd_dir, tmp_path, kind, options):
    settings = replace(TRIAL_SETTINGS, horizon=48, folds=Folds(2, 24))
    estimator = kind(**options)
    run = runs.run_forecast(
        Market(spark, odd_dir), tmp_path, settings, estimator, keep_models=True
    )
    forecast = local(run.forecast, *KEY_COLUMNS)
    true_prices = [markets.true_price(1, markets.HOURS + hour) for hour in range(48)]
    assert np.abs(forecast.query("series_id == 1").prediction - true_prices).mean() < 15
    assert run.fold_scores.where("series_id = 1 AND mape < 0.1").count() == 2

    models_path = ReleaseStore(spark, tmp_path).current().path("models")
    rescored_df = runs.score_with_models(
        spark, odd_dir, models_path, tmp_path / "later", settings
    )
    np.testing.assert_array_equal(
        local(rescored_df, *KEY_COLUMNS).prediction, forecast.prediction
    )


@pytest.mark.parametrize(
    "estimator", [Ridge(0.5), RidgeRegressor(0.5)], ids=["shared", "per_series"]
)
def test_each_fold_imputes_and_fits_on_its_own_samples(observed, scratch, estimator):
    config = TrainingConfig(INPUTS, Folds(2, 8), estimator)
    in_sample_df = (
        config.fit(observed, scratch)
        .in_sample(observed)
        .drop("y")
        .join(observed, KEY_COLUMNS)
    )
    groups = local(in_sample_df).groupby(
        ["fold"] if config.learner.is_shared else ["fold", "series_id"]
    )
    for (fold, *_), rows in groups:
        assert set(rows.row_idx) == set(range(1, 44 + 8 * fold))
        x = rows[list(INPUTS.names)]
        x = x.fillna(x.mean()).fillna(0).to_numpy()
        expected = RidgeRegressor(0.5).fit(x, rows.y.to_numpy()).predict(x)
        np.testing.assert_allclose(rows.prediction, expected, atol=1e-9)
    assert not hasattr(estimator, "weights")


def test_reloaded_pipeline_forecasts_recursively(spark, observed, scratch, tmp_path):
    lag_slicer = VectorSlicer(inputCol="features", outputCol="lag", indices=[0])
    pipeline = Pipeline(stages=[lag_slicer, LinearRegression(featuresCol="lag")])
    half_lag_df = observed.withColumn("y", observed.lag_1_y / 2)
    fitted = TrainingConfig(INPUTS, Folds(1, 1), pipeline).fit(half_lag_df, scratch)
    loaded = ModelStore(spark, str(tmp_path)).kept(fitted)
    assert loaded.models[0].pipeline is not fitted.models[0].pipeline
    horizon_df = observed.where("series_id = 0 AND row_idx < 3").selectExpr(
        "*", "row_idx + 1 AS step"
    )
    assert list(
        local(loaded.forecast(horizon_df, 3), "ts").prediction
    ) == pytest.approx([50, 25, 12.5])


def test_falls_back_to_lags_for_missing_model_or_non_finite_prediction(
    observed, scratch
):
    nan_predictor = SQLTransformer(
        statement="SELECT *, double('nan') AS prediction FROM __THIS__"
    )
    unlabelled_df = observed.withColumn("y", observed.blank)
    cases = [
        (Ridge(), unlabelled_df),
        (Pipeline(stages=[nan_predictor]), observed),
        (NonFiniteRegressor(), observed),
    ]
    for estimator, df in cases:
        ensemble = TrainingConfig(INPUTS, Folds(1, 1), estimator).fit(df, scratch)
        scored = local(
            ensemble.backtest(df).join(df.select(*KEY_COLUMNS, "lag_1_y"), KEY_COLUMNS)
        )
        assert len(scored) == 2 and scored.prediction.equals(scored.lag_1_y)
        assert ensemble.missing_models(df).count() == (2 if df is unlabelled_df else 0)


def test_constant_price_yields_constant_forecast(observed, scratch):
    constant_df = observed.withColumn("y", observed.y * 0 + 123.45)
    ensemble = TrainingConfig(INPUTS, Folds(1, 1), Ridge()).fit(constant_df, scratch)
    np.testing.assert_allclose(local(ensemble.backtest(constant_df)).prediction, 123.45)


def test_resumed_training_reuses_folds_only_for_same_estimator(
    spark, observed, scratch, tmp_path, monkeypatch
):
    store = ModelStore(spark, str(tmp_path))
    store.train(TrainingConfig(INPUTS, Folds(1, 1), Ridge(2)), observed, scratch)
    monkeypatch.setattr(SharedPipeline, "fit", lambda *_: pytest.fail("fitted again"))
    store.train(TrainingConfig(INPUTS, Folds(1, 1), Ridge(2)), observed, scratch)
    for other_estimator in (Ridge(3), LinearRegression(), RidgeRegressor(2)):
        with pytest.raises(ModelError, match="other settings"):
            store.train(
                TrainingConfig(INPUTS, Folds(1, 1), other_estimator), observed, scratch
            )


def test_loads_models_with_legacy_manifest(spark, observed, scratch, tmp_path):
    store = ModelStore(spark, str(tmp_path))
    config = TrainingConfig(INPUTS, Folds(1, 1), Boosting(trees=1))
    store.train(config, observed, scratch)
    legacy_manifest = json.dumps(asdict(config)).replace('"estimator"', '"boosting"')
    store._folder(0).write_text("manifest.json", legacy_manifest)
    assert store.load(INPUTS).recipe.estimator == describe_estimator(config.estimator)
