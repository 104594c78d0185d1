"""Save and load fold models, each with a manifest of its inputs and training settings."""

from __future__ import annotations

import json
from dataclasses import asdict, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from hourcast.config import Boosting, Folds
from hourcast.models.ensemble import Ensemble, TrainingConfig
from hourcast.models.estimators import Description, Model, describe_estimator
from hourcast.models.inputs import Inputs
from hourcast.workspace import Folder, Scratch, run_concurrently

_MANIFEST = "manifest.json"
_FINISHED = "_FINISHED"


class ModelError(ValueError):
    """Raised when saved models are missing or incompatible with the current run."""


class ModelStore:
    """The model directory of one training run. Use a new directory to train on newer data."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def train(
        self, config: TrainingConfig, observed_df: DataFrame, scratch: Scratch
    ) -> Ensemble:
        """Fit and save the folds that are not finished yet, and load the others."""

        def load_or_fit_fold(fold: int) -> Model:
            if self._folder(fold).holds(_FINISHED):
                return self._load_fold(config, fold)
            (model,) = config.fit_folds(observed_df, [fold], scratch)
            self._save_fold(config, fold, model)
            return model

        fold_jobs = [
            partial(load_or_fit_fold, fold) for fold in range(config.folds.count)
        ]
        return Ensemble(config, tuple(run_concurrently(self.spark, fold_jobs)))

    def kept(self, ensemble: Ensemble) -> Ensemble:
        """Save and reload the fitted models, so that predictions use the persisted versions."""
        config = ensemble.recipe
        save_jobs = [
            partial(self._save_fold, config, *fold_and_model)
            for fold_and_model in enumerate(ensemble.models)
        ]
        run_concurrently(self.spark, save_jobs)
        return self.load(config.inputs, config.log_target)

    def load(self, inputs: Inputs, log_target: bool = False) -> Ensemble:
        """Load all folds, checking that they were trained with the same inputs and ``log_target``."""
        config = self._recipe(0)
        if config.inputs != inputs:
            mismatches = sorted(set(config.inputs.names) ^ set(inputs.names)) or [
                "their order"
            ]
            raise ModelError(
                f"models in {self.path} have other inputs: {', '.join(mismatches)}"
            )
        if config.log_target != log_target:
            raise ModelError(
                f"models in {self.path} have log_target={config.log_target}"
            )
        load_jobs = [
            partial(self._load_fold, config, fold) for fold in range(config.folds.count)
        ]
        return Ensemble(config, tuple(run_concurrently(self.spark, load_jobs)))

    def _folder(self, fold: int) -> Folder:
        return Folder(self.spark, f"{self.path}/fold-{fold}")

    def _recipe(self, fold: int) -> TrainingConfig:
        folder = self._folder(fold)
        if not folder.holds(_FINISHED):
            raise ModelError(f"no finished model in {folder.path}")
        manifest = json.loads(folder.read_text(_MANIFEST))
        # Manifests written before version 0.3 only support the built-in trees.
        legacy_params = manifest.get("boosting")
        return TrainingConfig(
            Inputs(
                **{name: tuple(values) for name, values in manifest["inputs"].items()}
            ),
            Folds(**manifest["folds"]),
            (
                describe_estimator(Boosting(**legacy_params))
                if legacy_params
                else Description(**manifest["estimator"])
            ),
            manifest["log_target"],
        )

    def _save_fold(self, config: TrainingConfig, fold: int, model: Model) -> None:
        folder = self._folder(fold)
        model.save(f"{folder.path}/model")
        folder.write_text(
            _MANIFEST, json.dumps(asdict(_describe_recipe(config)), indent=2)
        )
        folder.write_text(_FINISHED)

    def _load_fold(self, config: TrainingConfig, fold: int) -> Model:
        if self._recipe(fold) != _describe_recipe(config):
            raise ModelError(
                f"fold {fold} in {self.path} was learned with other settings"
            )
        return config.learner.load(self.spark, f"{self._folder(fold).path}/model")


def _describe_recipe(config: TrainingConfig) -> TrainingConfig:
    return replace(config, estimator=describe_estimator(config.estimator))
