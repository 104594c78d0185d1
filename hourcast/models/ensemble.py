"""The fold ensemble: one model per backtest fold, with their independent forecasts averaged."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import exp

from hourcast.config import Boosting, Folds
from hourcast.models.estimators import AnyEstimator, Model, describe_estimator
from hourcast.models.inputs import Inputs
from hourcast.models.shared import SharedModel
from hourcast.operators.folds import (
    average_folds,
    first_training_fold,
    explode_folds,
    validation_rows,
)
from hourcast.workspace import Scratch

_SCORED_COLUMNS = ("series_id", "fold", "ts", "price AS y", "prediction", "has_model")


@dataclass(frozen=True)
class TrainingConfig:
    """Configuration for training the fold models."""

    inputs: Inputs
    folds: Folds
    estimator: AnyEstimator
    log_target: bool = False

    @property
    def learner(self) -> type[Model]:
        return describe_estimator(self.estimator).learner

    def samples(self, observed: DataFrame, last_fold: int) -> DataFrame:
        """Select labelled training rows up to ``last_fold`` with enough history for every lag."""
        return (
            observed.where(f"y IS NOT NULL AND row_idx >= {max(self.inputs.lags)}")
            .withColumn("first_fold", first_training_fold(self.folds))
            .where(f"first_fold <= {last_fold}")
        )

    def fit_folds(
        self, observed: DataFrame, folds: Sequence[int], scratch: Scratch
    ) -> list[Model]:
        samples = self.samples(observed, max(folds))
        return self.learner.fit(samples, self.inputs, folds, self.estimator, scratch)

    def fit(self, observed: DataFrame, scratch: Scratch) -> Ensemble:
        return Ensemble(
            self, tuple(self.fit_folds(observed, range(self.folds.count), scratch))
        )

    def fit_shared_grid(
        self, observed: DataFrame, grid: Sequence[Boosting]
    ) -> list[Ensemble]:
        """Fit an ensemble of shared models per grid point, assembling the samples only once."""
        folds, grid = range(self.folds.count), [
            replace(params, shared=True) for params in grid
        ]
        fitted = SharedModel.fit_grid(
            self.samples(observed, max(folds)), self.inputs, folds, grid
        )
        configs = [replace(self, estimator=params) for params in grid]
        return [
            Ensemble(config, tuple(models)) for config, models in zip(configs, fitted)
        ]


@dataclass(frozen=True)
class Ensemble:
    """Fitted fold models. Input rows contain the target ``y`` and the actual ``price``."""

    recipe: TrainingConfig
    models: tuple[Model, ...]

    def backtest(self, observed: DataFrame) -> DataFrame:
        """Return each fold model's predictions for its validation rows, with the actual price."""
        folds = self.recipe.folds
        scored = self._predict(
            validation_rows(observed, folds), ["series_id"], folds.rows, "price"
        )
        return scored.selectExpr(*_SCORED_COLUMNS)

    def in_sample(self, observed: DataFrame) -> DataFrame:
        """Return each fold model's predictions for its training rows, using the observed lags."""
        n_folds = len(self.models)
        samples = explode_folds(self.recipe.samples(observed, n_folds - 1), n_folds)
        train_df = samples.where("first_fold <= fold")
        return self.row_by_row(train_df, ["series_id", "row_idx"]).selectExpr(
            *_SCORED_COLUMNS
        )

    def row_by_row(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Predict each row from its existing features. ``keys`` must be unique within a fold."""
        return self._predict(df, keys, 1, "price")

    def forecast(
        self, future: DataFrame, horizon: int, keys: Sequence[str] = ("series_id",)
    ) -> DataFrame:
        """Forecast each group of future rows with every model, adding the mean as ``prediction``."""
        n_folds = len(self.models)
        predictions = self._predict(
            explode_folds(future, n_folds), keys, horizon, "step"
        )
        return average_folds(predictions, [*keys, "ts", "step"], n_folds)

    def missing_models(self, df: DataFrame) -> DataFrame:
        """Return the (``series_id``, ``fold``) pairs that have no model and use the fallback."""
        series_folds = explode_folds(
            df.select("series_id").distinct(), len(self.models)
        )
        return self.recipe.learner.lacking(self.models, series_folds)

    def _predict(
        self, df: DataFrame, keys: Sequence[str], horizon: int, keep_col: str
    ) -> DataFrame:
        """Add ``prediction`` and ``has_model``.

        Falls back to the mean of the lags where a fold had no labels to train on.
        """
        learner = self.recipe.learner
        inputs = self.recipe.inputs
        columns = [*keys, "fold", "ts", keep_col]
        predictions = learner.predict_runs(
            self.models, df, keys, columns, inputs, horizon
        )
        if self.recipe.log_target:
            return predictions.withColumn("prediction", exp("prediction"))
        return predictions
