"""Use any MLlib regressor as the shared model for all series, stored as a plain ``PipelineModel``.

The pipeline imputes missing features, assembles them and predicts. It therefore reads the named
columns of the design matrix directly, and only needs Spark to be loaded and applied.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.ml.feature import (
    SQLTransformer,
    StandardScaler,
    VectorAssembler,
    VectorSlicer,
)
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.regression import GBTRegressor, LinearRegression
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, coalesce, col, get, lit, stddev_pop

from hourcast.functions.numeric import mean_ignoring_nulls
from hourcast.models.histograms import BinnedSamples, supports_block_training
from hourcast.models.inputs import Inputs
from hourcast.models.shared import (
    fit_each_fold,
    count_samples_by_fold,
    needs_block_training,
)
from hourcast.operators.moments import compute_imputed_covariances
from hourcast.operators.recursion import predict_recursively
from hourcast.operators.sets import union_all
from hourcast.operators.skew import get_compute_partition_count
from hourcast.workspace import Folder, Scratch, replace_folder, run_concurrently

# MLlib's default column names. A user-supplied pipeline must use them for its inputs and output.
_DEFAULT_COLUMN_PARAMS = {
    "featuresCol": "features",
    "labelCol": "label",
    "predictionCol": "prediction",
}

# A second fit uses the idle time between the first one's tree levels. Each caches its own blocks.
_MAX_CONCURRENT_BINNED_FITS = 2


class MeanImputer(Estimator):
    """Adds copies of columns with nulls replaced by the column mean, or by 0 if all are null."""

    def __init__(self, input_cols: Sequence[str]):
        super().__init__()
        self.outputs = {name: f"{name}_filled" for name in input_cols}

    def _fit(self, dataset: DataFrame) -> SQLTransformer:
        return self.with_means(dataset.agg(*map(avg, self.outputs)).first())

    def with_means(self, means: Sequence[float | None]) -> SQLTransformer:
        impute_exprs = [
            f"coalesce(double(`{input_col}`), {mean or 0.0!r}D) AS `{output_col}`"
            for (input_col, output_col), mean in zip(self.outputs.items(), means)
        ]
        return SQLTransformer(
            statement=f"SELECT *, {', '.join(impute_exprs)} FROM __THIS__"
        )


class Ridge(Estimator):
    """Minimises the mean squared error plus ``penalty`` times the sum of the squared weights.

    Features are not standardised and the intercept is not penalised. Rows are aggregated into the
    normal equations in one pass, so the solution is exact and its cost barely depends on row count.
    """

    penalty = Param(
        Params._dummy(), "penalty", "cost of squared weights", TypeConverters.toFloat
    )

    def __init__(self, penalty: float = 1.0):
        super().__init__()
        if not penalty > 0:
            raise ValueError(
                "the penalty must be positive, as some inputs are collinear"
            )
        self._set(penalty=penalty)

    def _fit(self, dataset: DataFrame) -> PipelineModel:
        """Fit with MLlib's normal equation solver, centring the features for numerical stability.

        The penalty is multiplied by the label's standard deviation because MLlib divides by it.
        Constant features are dropped: their weight is 0, but they would make MLlib fall back from
        the exact solver to an iterative one.
        """
        min_max = Summarizer.metrics("min", "max").summary(col("features"))
        label_stddev, (mins, maxs) = dataset.agg(stddev_pop("label"), min_max).first()
        non_constant_indices = [i for i in range(len(mins)) if mins[i] < maxs[i]] or [0]
        slicer = VectorSlicer(
            inputCol="features", outputCol="varying", indices=non_constant_indices
        )
        scaler = StandardScaler(inputCol="varying", outputCol="centred", withMean=True)
        regressor = LinearRegression(
            featuresCol="centred",
            regParam=self.getOrDefault(self.penalty) * label_stddev,
            standardization=False,
            solver="normal",
        )
        return Pipeline(stages=[slicer, scaler.setWithStd(False), regressor]).fit(
            dataset
        )

    def fit_folds(
        self, samples: DataFrame, inputs: Inputs, folds: Sequence[int]
    ) -> list[PipelineModel | None]:
        """Fit every fold's imputation values and weights in a single pass, without caching rows."""
        df = inputs.named(samples, "first_fold", "y")
        columns = [*inputs.names, "y"]
        fold_moments = compute_imputed_covariances(df, columns, "first_fold", folds)
        return [
            moments and self._solved(MeanImputer(inputs.names), *moments)
            for moments in fold_moments
        ]

    def _solved(
        self, imputer: MeanImputer, means: np.ndarray, covariance: np.ndarray
    ) -> PipelineModel:
        """Solve the normal equations. The label must be last in ``means`` and ``covariance``.

        The resulting model is a plain SQL expression, so rows are never converted to vectors.
        """
        *feature_means, label_mean = means.tolist()
        penalty_matrix = self.getOrDefault(self.penalty) * np.eye(len(feature_means))
        weights = np.linalg.solve(
            covariance[:-1, :-1] + penalty_matrix, covariance[:-1, -1]
        )
        terms = [
            f"{weight!r}D * (`{name}` - {mean!r}D)"
            for name, mean, weight in zip(
                imputer.outputs.values(), feature_means, weights.tolist()
            )
        ]
        statement = f"SELECT *, {' + '.join(terms)} + {label_mean!r}D AS prediction FROM __THIS__"
        return PipelineModel(
            [imputer.with_means(feature_means), SQLTransformer(statement=statement)]
        )


@dataclass(frozen=True)
class _ImputedInputs(Inputs):
    """Model inputs whose ``features`` are the ``columns`` output by a pipeline's imputation stage."""

    fill: Transformer
    columns: tuple[str, ...]

    def labelled(self, samples: DataFrame, *keep_cols: str) -> DataFrame:
        imputed_df = self.fill.transform(self.named(samples, *keep_cols, "y"))
        return imputed_df.select(
            *keep_cols, "y", array(*self.columns).alias("features")
        )


@dataclass(frozen=True)
class SharedPipeline:
    """The fitted ``pipeline`` of one fold, which is ``None`` if the fold had no training samples."""

    pipeline: PipelineModel | None

    is_shared = True

    @classmethod
    def fit(
        cls,
        samples: DataFrame,
        inputs: Inputs,
        folds: Sequence[int],
        estimator: Estimator,
        scratch: Scratch,
    ) -> list[SharedPipeline]:
        """For each fold, fit the imputer and a copy of the estimator on that fold's samples.

        On very large datasets, plain least-squares boosting is trained from binned blocks.
        """
        if type(estimator) is Ridge:
            return list(map(cls, estimator.fit_folds(samples, inputs, folds)))

        def select_training_columns(df: DataFrame) -> DataFrame:
            return inputs.named(df, "first_fold", "y AS label")

        def build_stages() -> tuple[MeanImputer, VectorAssembler, Estimator]:
            imputer = MeanImputer(inputs.names)
            assembler = VectorAssembler(
                inputCols=list(imputer.outputs.values()), outputCol="features"
            )
            return imputer, assembler, _with_default_columns(estimator)

        def fit_pipeline(df: DataFrame) -> PipelineModel:
            return PipelineModel(
                list(_flatten_stages(Pipeline(stages=list(build_stages())).fit(df)))
            )

        def fit_from_blocks(fold: int) -> PipelineModel | None:
            if not (
                n_rows := sum(
                    count
                    for first_fold, count in sample_counts.items()
                    if first_fold <= fold
                )
            ):
                return None
            fold_df, (imputer, assembler, regressor) = (
                samples.where(f"first_fold <= {fold}"),
                build_stages(),
            )
            imputer_model = imputer.fit(select_training_columns(fold_df))
            columns = tuple(assembler.getInputCols())
            imputed_inputs = _ImputedInputs(
                inputs.lags, inputs.covariates, imputer_model, columns
            )
            bin_params = regressor.getMaxBins(), regressor.getSeed()
            with BinnedSamples(
                fold_df, imputed_inputs, [fold], n_rows, *bin_params
            ) as binned:
                return PipelineModel(
                    [imputer_model, assembler, binned.fit(regressor)[fold]]
                )

        spark = samples.sparkSession
        sample_counts = count_samples_by_fold(samples)
        if supports_block_training(estimator) and needs_block_training(
            spark, sample_counts, [estimator.getMaxDepth()]
        ):
            fit_jobs = [partial(fit_from_blocks, fold) for fold in folds]
            return list(
                map(cls, run_concurrently(spark, fit_jobs, _MAX_CONCURRENT_BINNED_FITS))
            )
        return list(
            map(
                cls,
                fit_each_fold(
                    samples,
                    select_training_columns,
                    folds,
                    [fit_pipeline],
                    sample_counts,
                )[0],
            )
        )

    @staticmethod
    def lacking(models: Sequence[SharedPipeline], required_df: DataFrame) -> DataFrame:
        """Return the (``series_id``, ``fold``) pairs in ``required_df`` whose fold has no model."""
        unfitted_folds = [
            fold for fold, model in enumerate(models) if not model.pipeline
        ]
        return required_df.where(col("fold").isin(unfitted_folds))

    @staticmethod
    def predict_runs(
        models: Sequence[SharedPipeline],
        df: DataFrame,
        keys: Sequence[str],
        keep_cols: Sequence[str],
        inputs: Inputs,
        horizon: int,
    ) -> DataFrame:
        """Return ``keep_cols``, ``prediction`` and ``has_model``, using only each row's fold model.

        Single-row runs, such as when predicting all samples, are scored without a shuffle.
        """
        fold_results = []
        for fold, model in enumerate(models):
            fold_df = df.where(f"fold = {fold}")
            if horizon > 1:
                fold_df = fold_df.repartition(
                    get_compute_partition_count(df.sparkSession), *keys
                )
            features_df = inputs.named(fold_df, *keep_cols)
            predictions_df = predict_recursively(
                features_df, keys, inputs.lags, horizon, partial(model.scored, inputs)
            )
            fold_results.append(
                predictions_df.withColumn("has_model", lit(model.pipeline is not None))
            )
        return union_all(
            result.select(*keep_cols, "prediction", "has_model")
            for result in fold_results
        )

    def scored(self, inputs: Inputs, df: DataFrame) -> DataFrame:
        """Add a finite ``prediction``, falling back to the lag mean where the model gives none.

        The lambda prevents Spark from generating a single method for the whole pipeline. With a few
        dozen features, that method exceeds the JVM's 8,000-byte JIT limit and runs several times
        slower.
        """
        fallback = coalesce(mean_ignoring_nulls(inputs.lag_columns), lit(0.0))
        if not self.pipeline:
            return df.withColumn("prediction", fallback)
        finite_values = F.filter(
            array("prediction"), lambda value: F.abs(value) < float("inf")
        )
        prediction = coalesce(get(finite_values, 0), fallback).alias("prediction")
        return self.pipeline.transform(df).select(*df.columns, prediction)

    def save(self, path: str) -> None:
        if self.pipeline:
            replace_folder(SparkSession.active(), path, self.pipeline.save)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> SharedPipeline:
        return cls(PipelineModel.load(path) if Folder(spark, path).names() else None)


def _with_default_columns(estimator: Estimator) -> Estimator:
    column_params = {
        name: column
        for name, column in _DEFAULT_COLUMN_PARAMS.items()
        if estimator.hasParam(name)
    }
    return estimator.copy(
        {estimator.getParam(name): column for name, column in column_params.items()}
    )


def _flatten_stages(stage: Transformer) -> Iterator[Transformer]:
    """Flatten nested pipelines so that built-in stages are saved in a Scala-compatible format."""
    if isinstance(stage, PipelineModel):
        for child in stage.stages:
            yield from _flatten_stages(child)
    else:
        yield stage
