"""Learning curves: a shared model's error metrics after each boosting iteration.

MLlib needs one pass per metric and allocates an object per row. Here each task aggregates all
metrics over Arrow batches, and only one row per tree is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from hourcast.functions.numeric import TRAINING_FLOOR
from hourcast.models import trees
from hourcast.workspace import Scratch, register_pickle_by_value

register_pickle_by_value(__name__, trees.__name__)


def errors_by_tree(
    model: GBTRegressionModel, samples: DataFrame
) -> list[tuple[float, float]]:
    """Return the MAPE and RMSE of predicting ``y`` from ``features`` after each added tree."""
    sum_errors = partial(_error_totals, _load_tree_arrays(samples.sparkSession, model))
    sums_df = samples.mapInArrow(
        sum_errors, "tree bigint, n bigint, relative double, squared double"
    )
    metrics = map(expr, ("sum(relative) / sum(n)", "sqrt(sum(squared) / sum(n))"))
    return [row[1:] for row in sorted(sums_df.groupBy("tree").agg(*metrics).collect())]


def _load_tree_arrays(
    spark: SparkSession, model: GBTRegressionModel
) -> dict[str, np.ndarray]:
    """Load the tree nodes as parallel arrays. MLlib exposes them only in a saved model."""
    with Scratch(spark) as folder:
        model.save(f"{folder.path}/model")
        nodes_df = spark.read.parquet(f"{folder.path}/model/data").select(
            "treeID", "nodeData.*"
        )
        nodes = nodes_df.selectExpr(
            "treeID",
            "id",
            "if(leftChild < 0, id, leftChild)",
            "if(leftChild < 0, id, rightChild)",
            "greatest(split.featureIndex, 0)",
            "if(leftChild < 0, double('inf'), split.leftCategoriesOrThreshold[0])",
            "prediction",
        ).toArrow()
    nodes = nodes.sort_by([("treeID", "ascending"), ("id", "ascending")])
    tree_ids, node_ids, left, right, features, thresholds, values = map(
        np.array, nodes.columns
    )
    roots = np.flatnonzero(node_ids == 0)
    children = np.column_stack([left, right]) + roots[tree_ids, None]
    order = np.append(roots, children[left != node_ids])
    return {
        "roots": np.arange(len(roots)),
        "lefts": order.argsort()[children[order, 0]],
        "inputs": features[order],
        "thresholds": thresholds[order],
        "outputs": (values * np.take(model.treeWeights, tree_ids))[order],
    }


def _error_totals(
    forest: dict[str, np.ndarray], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    n_trees, n_rows = len(forest["roots"]), 0
    relative, squared = np.zeros((2, n_trees))
    for batch in filter(len, batches):
        x = batch["features"].flatten().to_numpy().reshape(len(batch), -1)
        y = batch["y"].to_numpy()[:, None]
        for rows in trees.get_traversal_batches(len(x), n_trees):
            errors = np.abs(
                y[rows] - trees.predict_leaf_values(forest, x[rows]).cumsum(axis=1)
            )
            relative += (errors / np.maximum(np.abs(y[rows]), TRAINING_FLOOR)).sum(
                axis=0
            )
            squared += (errors * errors).sum(axis=0)
        n_rows += len(batch)
    if n_rows:
        counts = {"tree": np.arange(n_trees), "n": np.full(n_trees, n_rows)}
        yield pa.record_batch({**counts, "relative": relative, "squared": squared})
