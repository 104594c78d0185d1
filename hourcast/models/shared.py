"""A gradient-boosted model shared by all series, trained on the cluster and stored as an MLlib model."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cache, partial
from math import ceil
from typing import TypeVar

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit

from hourcast.config import Boosting
from hourcast.models.curves import errors_by_tree
from hourcast.models.fit_cache import fit_once
from hourcast.models.histograms import BinnedSamples
from hourcast.models.inputs import Inputs
from hourcast.operators.recursion import predict_recursively
from hourcast.operators.skew import get_compute_partition_count
from hourcast.workspace import Folder, Scratch, replace_folder, run_concurrently

# Every tree level is a Spark job, so tasks must be large enough to justify the scheduling overhead.
_MIN_TASK_ROWS = 50_000
_MAX_TASK_ROWS = 1_000_000
_TARGET_PARTITIONS = 64
_ROWS_PER_CORE = 500_000

# Number of cached residuals that use about as much memory as one sample stored as an object.
_RESIDUALS_PER_ROW = 30

# Above this sample count, trees are trained from binned blocks instead of one object per sample.
UNPACKED_LIMIT_SETTING = "spark.hourcast.maxUnpackedSamples"
_DEFAULT_UNPACKED_LIMIT = 2_000_000

# Block training builds a whole tree level's histograms at once, so deeper trees use too much memory.
_MAX_PACKED_DEPTH = 12

T = TypeVar("T")


def get_sample_partition_count(n_rows: int) -> int:
    """Return the partition count for the training samples.

    MLlib samples its bin edges per partition, so the count must depend only on the data.
    """
    return ceil(
        n_rows / min(max(n_rows / _TARGET_PARTITIONS, _MIN_TASK_ROWS), _MAX_TASK_ROWS)
    )


def get_fit_parallelism(spark: SparkSession, n_rows: int) -> int:
    """Return the number of fits to run concurrently.

    Small fits mostly wait on the scheduler, while large ones would only compete for cache memory.
    """
    return max(
        spark.sparkContext.defaultParallelism * _ROWS_PER_CORE // max(n_rows, 1), 1
    )


def count_samples_by_fold(samples: DataFrame) -> dict[int, int]:
    return dict(samples.groupBy("first_fold").count().collect())


def needs_block_training(
    spark: SparkSession, sample_counts: dict[int, int], depths: Sequence[int]
) -> bool:
    """Return whether to train from binned blocks, given the folds' sample counts and tree depths."""
    limit = int(spark.conf.get(UNPACKED_LIMIT_SETTING, str(_DEFAULT_UNPACKED_LIMIT)))
    return sum(sample_counts.values()) > limit and all(
        0 < depth <= _MAX_PACKED_DEPTH for depth in depths
    )


def _repartition_samples(samples: DataFrame, n_rows: int) -> DataFrame:
    keys = ("series_id", "row_idx")
    return samples.repartition(
        max(get_sample_partition_count(n_rows), 1), *keys
    ).sortWithinPartitions(*keys)


def fit_each_fold(
    samples: DataFrame,
    prepare: Callable[[DataFrame], DataFrame],
    folds: Sequence[int],
    fit_fns: Sequence[Callable[[DataFrame], T]],
    sample_counts: dict[int, int] | None = None,
) -> list[list[T | None]]:
    """Return one model per fit function and fold, or ``None`` for a fold without samples.

    All fits read one cached copy of the prepared samples. It is partitioned and sorted by key, so an
    estimator that subsamples sees the same partitions on any cluster and after executor loss.
    """
    spark, sample_counts = samples.sparkSession, sample_counts or count_samples_by_fold(
        samples
    )
    n_rows = sum(sample_counts.values())
    prepared_df = prepare(_repartition_samples(samples, n_rows))

    def fit_fold(fit_fn: Callable[[DataFrame], T], fold: int) -> T | None:
        if not any(first_fold <= fold for first_fold in sample_counts):
            return None
        return fit_fn(prepared_df.where(f"first_fold <= {fold}"))

    fit_jobs = [partial(fit_fold, fit_fn, fold) for fit_fn in fit_fns for fold in folds]
    try:
        prepared_df.persist().count()
        models = run_concurrently(spark, fit_jobs, get_fit_parallelism(spark, n_rows))
    finally:
        prepared_df.unpersist()
    return [
        models[start : start + len(folds)]
        for start in range(0, len(models), len(folds))
    ]


@dataclass(frozen=True)
class SharedModel:
    """An MLlib gradient-boosted model. ``trees`` is ``None`` if there were no training samples."""

    trees: GBTRegressionModel | None

    is_shared = True

    @classmethod
    def fit(
        cls,
        samples: DataFrame,
        inputs: Inputs,
        folds: Sequence[int],
        boosting: Boosting,
        scratch: Scratch,
    ) -> list[SharedModel]:
        """For each fold, fit a model that predicts ``y`` from the samples with ``first_fold <= fold``."""
        return cls.fit_grid(samples, inputs, folds, [boosting])[0]

    @classmethod
    def fit_one(
        cls, samples: DataFrame, inputs: Inputs, boosting: Boosting
    ) -> SharedModel:
        """Fit a single model that predicts ``y``, using all samples."""
        single_fold_df = samples.withColumn("first_fold", lit(0))
        return cls.fit_grid(single_fold_df, inputs, [0], [boosting])[0][0]

    @classmethod
    def fit_grid(
        cls,
        samples: DataFrame,
        inputs: Inputs,
        folds: Sequence[int],
        grid: Sequence[Boosting],
    ) -> list[list[SharedModel]]:
        """Fit the fold models for each parameter set, reusing the feature vectors or binned blocks."""
        sample_counts = count_samples_by_fold(samples)
        if needs_block_training(
            samples.sparkSession, sample_counts, [params.depth for params in grid]
        ):
            grid_models = _fit_from_blocks(samples, inputs, folds, grid, sample_counts)
        else:
            fit_fns = [
                partial(fit_once, build_gbt_regressor(params)) for params in grid
            ]
            grid_models = fit_each_fold(
                samples,
                partial(_to_labeled_vectors, inputs),
                folds,
                fit_fns,
                sample_counts,
            )
        return [list(map(cls, fold_models)) for fold_models in grid_models]

    @staticmethod
    def lacking(models: Sequence[SharedModel], required_df: DataFrame) -> DataFrame:
        """Return the (``series_id``, ``fold``) pairs in ``required_df`` whose fold has no model."""
        unfitted_folds = [fold for fold, model in enumerate(models) if not model.trees]
        return required_df.where(col("fold").isin(unfitted_folds))

    @staticmethod
    def predict_runs(
        models: Sequence[SharedModel],
        df: DataFrame,
        keys: Sequence[str],
        keep_cols: Sequence[str],
        inputs: Inputs,
        horizon: int,
    ) -> DataFrame:
        """Add ``prediction`` and ``has_model``, using the model for each row's ``fold``."""
        models_by_fold = {
            fold: model.trees for fold, model in enumerate(models) if model.trees
        }

        def score(block_df: DataFrame) -> DataFrame:
            scored_df = _vectorize_features(inputs.assembled(block_df))
            scored_df = scored_df.withColumn("_chosen", coalesce("lag_mean", lit(0.0)))
            for fold, gbt_model in models_by_fold.items():
                fold_prediction = expr(f"if(fold = {fold}, prediction, _chosen)")
                scored_df = (
                    gbt_model.transform(scored_df)
                    .withColumn("_chosen", fold_prediction)
                    .drop("prediction")
                )
            return scored_df.drop("features", "lag_mean").withColumnRenamed(
                "_chosen", "prediction"
            )

        partitioned_df = df.repartition(
            get_compute_partition_count(df.sparkSession), "series_id", "fold"
        )
        packed_df = inputs.packed(partitioned_df, *keep_cols)
        predictions_df = predict_recursively(
            packed_df, [*keys, "fold"], inputs.lags, horizon, score
        )
        return predictions_df.withColumn(
            "has_model", col("fold").isin(list(models_by_fold))
        )

    def staged_errors(
        self, samples: DataFrame, inputs: Inputs
    ) -> list[tuple[float, float]]:
        """Return the MAPE and RMSE on ``samples`` after each tree, computed in a single pass."""
        return (
            errors_by_tree(self.trees, inputs.labelled(samples)) if self.trees else []
        )

    def importances(self, n_features: int) -> list[float]:
        """Return each feature's share of the reduction in squared error."""
        return (
            self.trees.featureImportances.toArray().tolist()
            if self.trees
            else [0.0] * n_features
        )

    def save(self, path: str) -> None:
        if self.trees:
            replace_folder(SparkSession.active(), path, self.trees.save)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> SharedModel:
        return cls(
            GBTRegressionModel.load(path) if Folder(spark, path).names() else None
        )


def build_gbt_regressor(boosting: Boosting) -> GBTRegressor:
    """Build the estimator, halving the step size as MLlib fits each tree to twice the residual."""
    return GBTRegressor(
        labelCol="y",
        lossType="squared",
        maxIter=boosting.trees,
        maxDepth=boosting.depth,
        stepSize=boosting.learning_rate / 2,
        maxBins=boosting.bins,
        minInstancesPerNode=boosting.min_leaf_rows,
        seed=boosting.seed,
    )


def _fit_from_blocks(
    samples: DataFrame,
    inputs: Inputs,
    folds: Sequence[int],
    grid: Sequence[Boosting],
    sample_counts: dict[int, int],
) -> list[list[GBTRegressionModel | None]]:
    """Fit the grid from binned blocks. A fit cache miss trains all folds of that parameter set.

    Parameter sets run concurrently as long as their residuals fit in memory, so that cores are not
    idle between tree levels.
    """
    n_rows = sum(sample_counts.values())
    trainable_folds = [fold for fold in folds if fold >= min(sample_counts)]
    spark = samples.sparkSession
    vectors_df = _to_labeled_vectors(inputs, _repartition_samples(samples, n_rows))
    models = {}
    parallelism = get_fit_parallelism(
        spark, n_rows * len(trainable_folds) // _RESIDUALS_PER_ROW
    )

    def fit_param_set(binned: BinnedSamples, params: Boosting) -> None:
        regressor = build_gbt_regressor(params)
        fit_all_folds = cache(partial(binned.fit, regressor))
        for fold in trainable_folds:
            fold_df = vectors_df.where(f"first_fold <= {fold}")
            models[params, fold] = fit_once(
                regressor, fold_df, lambda: fit_all_folds()[fold]
            )

    for bin_params in dict.fromkeys((params.bins, params.seed) for params in grid):
        subgrid = [
            params
            for params in dict.fromkeys(grid)
            if (params.bins, params.seed) == bin_params
        ]
        with BinnedSamples(
            samples, inputs, trainable_folds, n_rows, *bin_params
        ) as binned:
            run_concurrently(
                spark,
                [partial(fit_param_set, binned, params) for params in subgrid],
                parallelism,
            )
    return [[models.get((params, fold)) for fold in folds] for params in grid]


def _to_labeled_vectors(inputs: Inputs, samples: DataFrame) -> DataFrame:
    return _vectorize_features(inputs.labelled(samples, "first_fold"))


def _vectorize_features(df: DataFrame) -> DataFrame:
    return df.withColumn("features", array_to_vector("features"))
