"""Per-series models: one model per series and fold, trained and scored in parallel.

After a single shuffle the fits are independent, so each tree is built locally within a task instead
of requiring a distributed pass. Models are stored in a DataFrame that is never collected. For
prediction, each forest is co-located with its series' rows once, and a task scores many series per
batch.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator, Mapping, Sequence
from copy import deepcopy
from dataclasses import dataclass
from functools import partial
from itertools import islice
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, get, lit, posexplode

from hourcast.config import Boosting, Regressor
from hourcast.models import trees
from hourcast.models.inputs import MISSING_SENTINEL, Inputs
from hourcast.operators.sets import union_with_label
from hourcast.operators.skew import (
    get_block_size,
    get_compute_partition_count,
    get_partition_count_for_rows,
)
from hourcast.workspace import Scratch, save, register_pickle_by_value

register_pickle_by_value(__name__, trees.__name__)

# One million hourly samples cover 114 years of a series and need about 1.2 GB of task memory to fit.
SAMPLE_LIMIT_SETTING = "spark.hourcast.maxSamplesPerModel"
_DEFAULT_SAMPLE_LIMIT = 1_000_000

_MODELS_PER_BATCH = 16

_FOREST_COLUMNS = ("roots", "lefts", "inputs", "thresholds", "outputs")
FOREST_SCHEMA = (
    "series_id bigint, n_samples bigint, roots array<int>, lefts array<int>, inputs array<int>, "
    "thresholds array<double>, outputs array<double>, mape array<double>, rmse array<double>"
)

# Maps features and labels to the column values of a model row.
Trainer = Callable[[np.ndarray, np.ndarray], Mapping[str, Any]]
# Maps features and each row's model index (sorted ascending) to predictions.
Scorer = Callable[[np.ndarray, np.ndarray], np.ndarray]
Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class SeriesModels:
    """The forests of one fold, keyed by ``series_id``. Series without samples have no forest."""

    forests: DataFrame

    is_shared = False
    _schema, _parts = FOREST_SCHEMA, _FOREST_COLUMNS

    @staticmethod
    def _trainer(boosting: Boosting) -> Trainer:
        param_names = ("trees", "depth", "learning_rate", "bins", "min_leaf_rows")
        return partial(
            trees.fit_forest, **{name: getattr(boosting, name) for name in param_names}
        )

    @staticmethod
    def _scorer(model_table: pa.Table) -> Scorer:
        """Build a scorer that concatenates all forests' nodes and starts each row at its own roots."""
        arrays = {name: model_table[name].combine_chunks() for name in _FOREST_COLUMNS}
        nodes = {name: array.flatten().to_numpy() for name, array in arrays.items()}
        n_trees, n_nodes = (
            arrays[name].value_lengths().to_numpy() for name in ("roots", "lefts")
        )
        tree_offsets = n_trees.cumsum() - n_trees
        node_offsets = n_nodes.cumsum() - n_nodes
        nodes["lefts"] = nodes["lefts"] + node_offsets.repeat(n_nodes)
        roots = nodes["roots"] + node_offsets.repeat(n_trees)

        def score(x: np.ndarray, model_ids: np.ndarray) -> np.ndarray:
            scores = np.empty(len(x))
            for tree_count in np.unique(n_trees):
                matches = np.flatnonzero(n_trees[model_ids] == tree_count)
                for rows in (
                    matches[batch]
                    for batch in trees.get_traversal_batches(len(matches), tree_count)
                ):
                    row_roots = roots.take(
                        tree_offsets[model_ids[rows], None] + np.arange(tree_count)
                    )
                    scores[rows] = trees.predict({**nodes, "roots": row_roots}, x[rows])
            return scores

        return score

    @classmethod
    def fit(
        cls,
        samples: DataFrame,
        inputs: Inputs,
        folds: Sequence[int],
        estimator: Boosting | Regressor,
        scratch: Scratch,
    ) -> list[SeriesModels]:
        """For each fold, fit models that predict ``y`` from the samples with ``first_fold <= fold``.

        All folds of a series are fitted in one task, unless there are too few series to keep the
        cores busy. Raises ``ValueError`` if a series has too many samples for one task.
        """
        spark = scratch.spark
        counts_df = samples.groupBy("series_id").count()
        n_rows, n_series, max_samples, largest_series_id = counts_df.selectExpr(
            "nvl(sum(count), 0)",
            "count(*)",
            "nvl(max(count), 0)",
            "max_by(series_id, count)",
        ).first()
        if max_samples > int(
            spark.conf.get(SAMPLE_LIMIT_SETTING, str(_DEFAULT_SAMPLE_LIMIT))
        ):
            raise ValueError(
                f"series {largest_series_id} has {max_samples:,} samples, too many for one task: start the "
                f"history later, fit a shared model, or raise {SAMPLE_LIMIT_SETTING}"
            )
        n_cores = spark.sparkContext.defaultParallelism
        fold_sets = (
            [list(folds)] if n_series >= 4 * n_cores else [[fold] for fold in folds]
        )
        n_partitions = max(
            3 * n_cores,
            get_partition_count_for_rows(
                spark, n_rows * len(folds), get_block_size(spark)
            ),
        )

        group_keys = ["series_id", "fold_set"]
        fold_set_cols = posexplode(lit(list(map(max, fold_sets)))).alias(
            "fold_set", "last_fold"
        )
        exploded_df = samples.select("*", fold_set_cols).where(
            "first_fold <= last_fold"
        )
        partitioned_df = exploded_df.repartition(n_partitions, *group_keys)
        # The window sorts the rows while they are still narrow, so Spark skips the sort below.
        window = Window.partitionBy(group_keys).orderBy("row_idx")
        numbered_df = partitioned_df.withColumn("nth", F.row_number().over(window))
        labelled_df = inputs.labelled(
            numbered_df, *group_keys, "row_idx", "nth", "first_fold"
        )
        sorted_df = labelled_df.sortWithinPartitions(*group_keys, "row_idx")

        fit_fn = _make_fit_fn(cls._trainer(estimator), fold_sets)
        schema = f"{cls._schema}, fold bigint"
        models_df = scratch.keep(sorted_df.mapInArrow(fit_fn, schema))
        return cls.by_fold(models_df, folds)

    @classmethod
    def by_fold(cls, forests: DataFrame, folds: Sequence[int]) -> list[SeriesModels]:
        return [cls(forests.where(f"fold = {fold}").drop("fold")) for fold in folds]

    @staticmethod
    def all_folds(models: Sequence[SeriesModels]) -> DataFrame:
        return union_with_label(
            {fold: model.forests for fold, model in enumerate(models)}, "fold"
        )

    @classmethod
    def lacking(
        cls, models: Sequence[SeriesModels], required_df: DataFrame
    ) -> DataFrame:
        """Return the (``series_id``, ``fold``) pairs in ``required_df`` that have no forest."""
        return required_df.join(cls.all_folds(models), ["series_id", "fold"], "anti")

    @classmethod
    def predict_runs(
        cls,
        models: Sequence[SeriesModels],
        df: DataFrame,
        keys: Sequence[str],
        keep_cols: Sequence[str],
        inputs: Inputs,
        horizon: int,
    ) -> DataFrame:
        """Return ``keep_cols``, ``prediction`` and ``has_model``, using one shuffle for any horizon.

        Rows are shuffled and sorted before the time features are added. Adding them preserves the
        ordering, so Spark skips the final sort.
        """
        n_partitions = get_compute_partition_count(df.sparkSession)
        model_keys = ["series_id", "fold"]
        run_keys = list(dict.fromkeys([*model_keys, "is_model", *keys]))
        forests = cls.all_folds(models).select(*model_keys, *cls._parts)
        # With one run per fold, co-locate each series so its folds are averaged before a shuffle.
        partition_keys = ["series_id"] if list(keys) == ["series_id"] else model_keys
        combined_df = union_with_label(
            {False: df, True: forests}, "is_model"
        ).repartition(n_partitions, *partition_keys)
        position = F.row_number().over(Window.partitionBy(*run_keys).orderBy("ts")) - 1
        numbered_df = combined_df.withColumn("place", position)
        packed_df = inputs.packed(
            numbered_df, *keep_cols, "is_model", "place", *cls._parts
        )
        template_df = combined_df.selectExpr(
            *keep_cols, "double(NULL) AS prediction", "boolean(NULL) AS has_model"
        )
        predict_fn = _make_predict_fn(
            cls._scorer, inputs.lags, inputs.lag_columns, list(keep_cols)
        )
        sorted_df = packed_df.sortWithinPartitions(*run_keys, "ts")
        return sorted_df.mapInArrow(predict_fn, template_df.schema.toNullable())

    def split_counts(self, inputs: Inputs) -> DataFrame:
        """Count the tree nodes that split on each ``feature``, per series. Omit unused features.

        A forest with no splits yields one row with a null feature and a count of 0.
        """
        split_inputs = (
            "filter(inputs, (input, node) -> thresholds[node] < double('inf'))"
        )
        feature = get(lit(list(inputs.names)), "input").alias("feature")
        splits_df = self.forests.selectExpr(
            "series_id", f"explode_outer({split_inputs}) AS input"
        )
        return splits_df.groupBy("series_id", feature).agg(
            count("input").alias("n_splits")
        )

    def training_curves(self) -> DataFrame:
        """Return each series' training errors after every boosting iteration (``iter``)."""
        explode_expr = "posexplode(arrays_zip(mape, rmse)) AS (iter, errors)"
        curves_df = self.forests.selectExpr("series_id", "n_samples", explode_expr)
        return curves_df.select("series_id", "iter", "n_samples", "errors.*")

    def save(self, path: str) -> None:
        save(self.forests, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> SeriesModels:
        return cls(spark.read.schema(cls._schema).parquet(path))


class SeriesRegressors(SeriesModels):
    """Per-series models using a custom regressor, stored as one fitted, pickled copy per series.

    The regressor's library must be installed on the executors. Unpickling can execute code, so only
    load trusted tables. Missing features are imputed before they reach the regressor: lags with the
    mean of the row's other lags, and anything else with its training mean, or 0.
    """

    _schema, _parts = "series_id bigint, n_samples bigint, pickled binary", ("pickled",)

    @staticmethod
    def _trainer(regressor: Regressor) -> Trainer:
        def train(x: np.ndarray, y: np.ndarray) -> dict[str, bytes]:
            is_present = x != MISSING_SENTINEL
            model = deepcopy(regressor)
            means = x.sum(axis=0, where=is_present) / np.maximum(
                is_present.sum(axis=0), 1
            )
            model.fit(np.where(is_present, x, means), y.copy())
            return {"pickled": cloudpickle.dumps((model, means))}

        return train

    @staticmethod
    def _scorer(model_table: pa.Table) -> Scorer:
        models = list(map(pickle.loads, model_table["pickled"].to_pylist()))

        def score(x: np.ndarray, model_ids: np.ndarray) -> np.ndarray:
            (unique_ids, starts), scores = np.unique(
                model_ids, return_index=True
            ), np.empty(len(x))
            for model_id, rows in zip(
                unique_ids, map(slice, starts, [*starts[1:], None])
            ):
                model, means = models[model_id]
                scores[rows] = np.ravel(
                    model.predict(np.where(x[rows] != MISSING_SENTINEL, x[rows], means))
                )
            return scores

        return score


def _assign_group_ids(
    table: pa.Table | pa.RecordBatch, keys: Sequence[str]
) -> np.ndarray:
    """Assign a zero-based ID to each group of consecutive rows with equal keys."""
    columns = [table[key].to_numpy() for key in keys]
    return np.append(
        0, np.any([column[1:] != column[:-1] for column in columns], axis=0).cumsum()
    )


def _rebatch_by_group(batches: Batches, keys: Sequence[str]) -> Iterator[pa.Table]:
    """Rebatch input that is sorted by ``keys`` so that no group spans two output tables."""
    buffered = []
    for batch in filter(len, batches):
        if last_group_start := _assign_group_ids(batch, keys).argmax():
            yield pa.Table.from_batches([*buffered, batch[:last_group_start]])
            buffered = []
        elif buffered and any(buffered[0][key][0] != batch[key][0] for key in keys):
            yield pa.Table.from_batches(buffered)
            buffered = []
        buffered.append(batch[last_group_start:])
    if buffered:
        yield pa.Table.from_batches(buffered)


def _to_matrix(list_column: pa.ChunkedArray) -> np.ndarray:
    return (
        list_column.combine_chunks().flatten().to_numpy().reshape(len(list_column), -1)
    )


def _make_fit_fn(
    train: Trainer, fold_sets: list[list[int]]
) -> Callable[[Batches], Batches]:
    def fit_groups(samples: pa.Table) -> Iterator[dict[str, Any]]:
        col_names = ("series_id", "fold_set", "nth", "first_fold", "y")
        series_id, fold_set, row_number, first_fold, y = (
            samples[name].to_numpy() for name in col_names
        )
        x = _to_matrix(samples["features"])
        starts = np.flatnonzero(row_number == 1)
        for start, end in zip(starts, [*starts[1:], None]):
            folds = fold_sets[fold_set[start]]
            for fold, n_samples in zip(
                folds, first_fold[start:end].searchsorted(folds, side="right")
            ):
                if n_samples:
                    model = train(
                        x[start : start + n_samples], y[start : start + n_samples]
                    )
                    metadata = {
                        "series_id": int(series_id[start]),
                        "n_samples": int(n_samples),
                    }
                    yield {**metadata, **model, "fold": fold}

    def fit_partition(batches: Batches) -> Batches:
        tables = _rebatch_by_group(batches, ("series_id", "fold_set"))
        models = (model for samples in tables for model in fit_groups(samples))
        while model_batch := list(islice(models, _MODELS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(model_batch)

    return fit_partition


def _make_predict_fn(
    make_scorer: Callable[[pa.Table], Scorer],
    lags: Sequence[int],
    lag_columns: Sequence[str],
    keep_cols: Sequence[str],
) -> Callable[[Batches], Batches]:
    """Build a ``mapInArrow`` function that forecasts recursively.

    Rows are scored in blocks the size of the shortest lag, and each block's predictions become lag
    features for later blocks.
    """
    model_keys = ("series_id", "fold")

    def predict(table: pa.Table) -> pa.Table:
        is_model = table["is_model"].to_numpy()
        group_ids = _assign_group_ids(table, model_keys)
        model_id_by_group = np.full(group_ids[-1] + 1, -1)
        model_id_by_group[group_ids[is_model]] = np.arange(np.count_nonzero(is_model))
        rows = table.filter(~is_model)
        model_ids = model_id_by_group[group_ids[~is_model]]
        if not len(rows):
            return pa.table({})
        score = make_scorer(table.filter(is_model)) if is_model.any() else None
        position = rows["place"].to_numpy()
        prediction = np.zeros(len(rows))
        observed_lags = np.column_stack([rows[name].to_numpy() for name in lag_columns])
        covariates = _to_matrix(rows["covariates"])
        has_model = model_ids >= 0
        for block in np.unique(position // min(lags)):
            indices = np.flatnonzero(position // min(lags) == block)
            predicted_lags = prediction.take(indices[:, None] - lags, mode="clip")
            lag_values = np.where(
                position[indices, None] >= lags, predicted_lags, observed_lags[indices]
            )
            n_present = np.count_nonzero(~np.isnan(lag_values), axis=1)
            prediction[indices] = lag_mean = np.nansum(lag_values, axis=1) / np.maximum(
                n_present, 1
            )
            fill_values = np.where(n_present, lag_mean, MISSING_SENTINEL)
            lag_values = np.where(
                np.isnan(lag_values), fill_values[:, None], lag_values
            )[has_model[indices]]
            if len(indices := indices[has_model[indices]]):
                scores = score(
                    np.column_stack([lag_values, covariates[indices]]),
                    model_ids[indices],
                )
                prediction[indices] = np.where(
                    np.isfinite(scores), scores, prediction[indices]
                )
        scored = rows.select(keep_cols).append_column(
            "prediction", pa.array(prediction)
        )
        return scored.append_column("has_model", pa.array(has_model))

    def predict_partition(batches: Batches) -> Batches:
        for table in _rebatch_by_group(batches, model_keys):
            yield from predict(table).to_batches()

    return predict_partition
