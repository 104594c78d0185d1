"""The estimators that a forecast can learn with, and which kind of fold model each one makes.

- ``Boosting``: the built-in trees, for each series or shared by all.
- An MLlib ``Estimator`` or ``Pipeline``: one model per fold, fitted across the cluster.
- A ``Regressor`` in the style of scikit-learn: one copy per series and fold, fitted in the tasks.
"""

from __future__ import annotations

from collections.abc import Mapping
from copy import deepcopy
from dataclasses import dataclass, is_dataclass, replace
from typing import Any

from pyspark.ml import Estimator, Pipeline
from pyspark.ml.param import Param, Params

from hourcast.config import Boosting, Regressor
from hourcast.models.per_series import SeriesModels, SeriesRegressors
from hourcast.models.pipelines import SharedPipeline
from hourcast.models.shared import SharedModel

Model = SeriesModels | SharedModel | SharedPipeline

_MODEL_CLASSES: dict[str, type[Model]] = {
    "series_trees": SeriesModels,
    "shared_trees": SharedModel,
    "shared_pipeline": SharedPipeline,
    "series_regressor": SeriesRegressors,
}


@dataclass(frozen=True)
class Description:
    """What is saved of an estimator: enough to load its models and to tell it from another."""

    kind: str
    settings: Any

    @property
    def learner(self) -> type[Model]:
        return _MODEL_CLASSES[self.kind]


AnyEstimator = Boosting | Estimator | Regressor | Description


def describe_estimator(estimator: AnyEstimator) -> Description:
    if isinstance(estimator, Description):
        return estimator
    if isinstance(estimator, Boosting):
        kind = "shared_trees" if estimator.shared else "series_trees"
    elif isinstance(estimator, Estimator):
        kind = "shared_pipeline"
    elif isinstance(estimator, Regressor) and not isinstance(estimator, type):
        kind = "series_regressor"
    else:
        raise TypeError(
            f"{estimator!r} is no MLlib estimator, nor an object with fit and predict"
        )
    return Description(kind, _plain(estimator))


def with_parameters(estimator: AnyEstimator, values: Mapping[str, Any]) -> AnyEstimator:
    """A copy with other values. In a pipeline, a name means the last stage that has it."""
    known = (
        _collect_params(estimator)
        if isinstance(estimator, Params)
        else _extract_settings(estimator)
    )
    if unknown := sorted(set(values) - set(known)):
        raise ValueError(
            f"{type(estimator).__name__} has no parameter {', '.join(unknown)}"
        )
    if isinstance(estimator, Params):
        return estimator.copy({known[name]: value for name, value in values.items()})
    if is_dataclass(estimator):
        return replace(estimator, **values)
    changed = deepcopy(estimator)
    getattr(changed, "set_params", vars(changed).update)(**values)
    return changed


def _collect_params(stage: Params) -> dict[str, Param]:
    if not isinstance(stage, Pipeline):
        return {param.name: param for param in stage.params}
    return dict(
        item for inner in stage.getStages() for item in _collect_params(inner).items()
    )


def _plain(value: Any) -> Any:
    """Settings as JSON values, without the ids and addresses that differ from run to run."""
    if value is None or isinstance(value, int | str):
        return value
    if isinstance(value, float):
        return repr(float(value))
    if isinstance(value, Mapping):
        return {str(name): _plain(item) for name, item in value.items()}
    if isinstance(value, list | tuple):
        return list(map(_plain, value))
    if hasattr(value, "tolist"):
        return _plain(value.tolist())
    if hasattr(value, "__qualname__"):
        return value.__qualname__
    return {type(value).__qualname__: _plain(_extract_settings(value))}


def _extract_settings(value: Any) -> Mapping[str, Any]:
    if isinstance(value, Params):
        return {
            name.name: value.getOrDefault(name)
            for name in value.params
            if value.isSet(name)
        }
    if hasattr(value, "get_params"):
        return value.get_params()
    fields = getattr(value, "__dict__", {})
    return {name: item for name, item in fields.items() if not name.startswith("_")}
