"""Histogram-based training of shared boosted trees on data too large for MLlib to cache in memory.

MLlib caches one object per sample and fit, and aggregates every feature of every sample at each
tree level. Here the samples are binned once into compact blocks that all folds and parameter sets
reuse. Each level takes one pass for all folds and aggregates only the smaller child of each split.
The trees follow the same rules as MLlib's and are returned as MLlib models.
"""

from __future__ import annotations

import json
import pickle
import time
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import cached_property, partial
from math import ceil
from threading import Lock

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64

from hourcast.models import blocks, trees
from hourcast.models.inputs import Inputs
from hourcast.workspace import Scratch, register_pickle_by_value, create_small_dataframe

register_pickle_by_value(blocks.__name__, trees.__name__)

_BLOCK_ROWS = 200_000
_TASK_ROWS = 4_000_000

# Approximate sample size for computing bin edges, as in MLlib. Splits and leaves use all rows.
_BIN_EDGE_SAMPLE_ROWS = 10_000

# Residuals are updated incrementally, and recomputed at this interval to keep RDD lineage short.
_CHAINED_TREES = 50

# Gains within this tolerance are tied, so floating-point summation order cannot change a split.
_TIE_TOLERANCE = 1e-9

_NODE_SCHEMA = (
    "treeID int, nodeData struct<id: int, prediction: double, impurity: double, "
    "impurityStats: array<double>, rawCount: bigint, gain: double, leftChild: int, "
    "rightChild: int, split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, "
    "numCategories: int>>"
)


@dataclass
class _Tree:
    """A tree fitted to ``scale`` times the residuals and weighted by ``weight`` in the model."""

    scale: float
    weight: float
    splits: dict[int, tuple[int, int]] = field(default_factory=dict)
    gains: dict[int, float] = field(default_factory=dict)
    totals: dict[int, tuple[float, float]] = field(default_factory=dict)
    squares: dict[int, float] = field(default_factory=dict)

    @property
    def step(self) -> blocks.Step:
        leaves = {
            node: stats
            for node, stats in self.totals.items()
            if node not in self.splits
        }
        rate = self.scale * self.weight
        return self.splits, {
            leaf: rate * total / n for leaf, (n, total) in leaves.items()
        }


class BinnedSamples:
    """Training samples that are binned lazily and stay cached until the ``with`` block exits.

    Each fold trains on the samples with ``first_fold <= fold`` and must have at least one.
    Multiple fits may run concurrently.
    """

    def __init__(
        self,
        samples: DataFrame,
        inputs: Inputs,
        folds: Sequence[int],
        n_rows: int,
        bins: int,
        seed: int,
    ):
        self.samples = samples
        self.inputs = inputs
        self.folds = list(folds)
        self.n_rows = n_rows
        self.bins = bins
        self.seed = seed
        self._cached: list[RDD] = []
        self._binning = Lock()

    def __enter__(self) -> BinnedSamples:
        return self

    def __exit__(self, *_: object) -> None:
        for rdd in self._cached:
            rdd.unpersist()

    def fit(self, learner: GBTRegressor) -> dict[int, GBTRegressionModel]:
        """Fit a squared-loss model per fold with the learner's tree count, size and step size."""
        stages: list[list[_Tree]] = []
        steps: list[list[blocks.Step]] = []
        with self._binning:
            labels = residuals = self._blocks.map(blocks.started)
        for i in range(learner.getMaxIter()):
            previous, tree_args = residuals, (
                (2.0, learner.getStepSize()) if i else (1.0, 1.0)
            )
            if i:
                base_rdd, start = (
                    (previous, i - 1) if i % _CHAINED_TREES else (labels, 0)
                )
                residuals = self._cache(
                    base_rdd.map(partial(blocks.advanced, steps[start:]))
                )
            stages.append([_Tree(*tree_args) for _ in self.folds])
            self._grow(stages[-1], residuals, learner)
            steps.append([tree.step for tree in stages[-1]])
            previous.unpersist()
        residuals.unpersist()
        squared_sums = iter(
            _sum_arrays(labels.map(partial(blocks.leaf_squares, steps)))
        )
        for tree in (tree for stage in stages for tree in stage):
            tree.squares = {leaf: next(squared_sums) for leaf in tree.step[1]}
        to_model = partial(_as_model, self.samples.sparkSession, learner, self.edges)
        return dict(zip(self.folds, map(to_model, zip(*stages))))

    @cached_property
    def edges(self) -> list[np.ndarray]:
        """Bin edges per feature, computed from a sample of the rows that every fold trains on.

        Rows are sampled by key hash, so the result does not depend on partitioning.
        """
        common = self.samples.where(f"first_fold <= {min(self.folds)}")
        key_hash = xxhash64("series_id", "row_idx", lit(self.seed))
        sampled = common.where(
            pmod(key_hash, lit(common.count()))
            < max(_BIN_EDGE_SAMPLE_ROWS, self.bins**2)
        )
        values = (
            self.inputs.labelled(sampled)
            .toArrow()["features"]
            .combine_chunks()
            .flatten()
        )
        x = values.to_numpy().reshape(-1, len(self.inputs.names))
        return [_compute_bin_edges(column, self.bins) for column in x.T]

    @cached_property
    def _blocks(self) -> RDD:
        cores = self.samples.sparkSession.sparkContext.defaultParallelism
        pack = partial(blocks.packed, self.edges, self.folds, _BLOCK_ROWS)
        packed = self.inputs.labelled(self.samples, "first_fold").mapInArrow(
            pack, "block binary"
        )
        repartitioned = packed.repartition(
            cores * ceil(self.n_rows / (cores * _TASK_ROWS))
        )
        blocks_rdd = self._cache(repartitioned.rdd.flatMap(list).map(pickle.loads))
        blocks_rdd.count()
        return blocks_rdd

    def _cache(self, rows: RDD) -> RDD:
        self._cached.append(rows.persist(StorageLevel.MEMORY_AND_DISK))
        return rows

    def _grow(
        self, grown: Sequence[_Tree], residuals: RDD, learner: GBTRegressor
    ) -> None:
        """Grow one tree per fold, level by level, deriving siblings by histogram subtraction."""
        n_bins = [len(feature_edges) + 1 for feature_edges in self.edges]
        candidates = [
            (feature, b) for feature, count in enumerate(n_bins) for b in range(count)
        ]
        frontier = [(fold, 1) for fold in range(len(grown))]
        parents = {}
        for _ in range(learner.getMaxDepth()):
            aggregate = partial(
                blocks.left_totals, n_bins, [tree.splits for tree in grown], frontier
            )
            histograms = dict(zip(frontier, _sum_arrays(residuals.map(aggregate))))
            for fold, node in frontier if parents else ():
                histograms[fold, node ^ 1] = (
                    parents[fold, node // 2] - histograms[fold, node]
                )
            frontier, parents = [], histograms
            for (fold, node), (left_n, left_sum) in histograms.items():
                tree, n, total = grown[fold], left_n[-1], left_sum[-1]
                tree.totals[node] = n, total
                is_valid = (
                    np.minimum(left_n, n - left_n) >= learner.getMinInstancesPerNode()
                )
                denominator = np.where(is_valid, left_n * (n - left_n), np.inf)
                gain = np.square(left_sum - left_n * (total / n)) / denominator
                best = np.argmax(gain >= gain.max() * (1 - _TIE_TOLERANCE))
                if gain[best] > (_TIE_TOLERANCE * total / n) ** 2:
                    tree.splits[node], tree.gains[node] = candidates[best], gain[best]
                    tree.totals[2 * node] = left_n[best], left_sum[best]
                    tree.totals[2 * node + 1] = n - left_n[best], total - left_sum[best]
                    frontier.append((fold, 2 * node + int(2 * left_n[best] > n)))
            if not frontier:
                return


def _sum_arrays(arrays: RDD) -> np.ndarray:
    return arrays.treeReduce(np.add, depth=1 if arrays.getNumPartitions() <= 64 else 2)


def supports_block_training(estimator: object) -> bool:
    """Check that the estimator is a ``GBTRegressor`` using only options block training supports."""
    required = {
        "lossType": "squared",
        "subsamplingRate": 1.0,
        "featureSubsetStrategy": "all",
        "minInfoGain": 0.0,
        "minWeightFractionPerNode": 0.0,
        "weightCol": None,
        "validationIndicatorCol": None,
    }
    if type(estimator) is not GBTRegressor:
        return False
    params = {param.name: value for param, value in estimator.extractParamMap().items()}
    return params["maxIter"] > 0 and all(
        params.get(key) == value for key, value in required.items()
    )


def _compute_bin_edges(column: np.ndarray, bins: int) -> np.ndarray:
    """Return midpoints between distinct values: all if few, else those nearest the quantiles."""
    values, counts = np.unique(column, return_counts=True)
    midpoints = values[:-1] / 2 + values[1:] / 2
    cumulative = counts.cumsum().tolist()
    selected = []
    if len(midpoints) < bins:
        return midpoints
    for i in range(len(midpoints)):
        target_count = (len(selected) + 1) * len(column) / bins
        if abs(cumulative[i] - target_count) < abs(cumulative[i + 1] - target_count):
            selected.append(i)
    return midpoints[selected]


def _tree_to_node_rows(tree: _Tree, edges: Sequence[np.ndarray]) -> list[tuple]:
    ids = {node: i for i, node in enumerate(sorted(tree.totals))}
    sum_sq = {leaf: tree.scale**2 * value for leaf, value in tree.squares.items()}
    rows = []
    for node in reversed(ids):
        n = tree.totals[node][0]
        total = tree.scale * tree.totals[node][1]
        split = -1.0, -1, -1, (-1, [], -1)
        if node in tree.splits:
            (feature, last_bin), left, right = tree.splits[node], 2 * node, 2 * node + 1
            sum_sq[node], threshold = sum_sq[left] + sum_sq[right], [
                edges[feature][last_bin]
            ]
            split = (
                tree.scale**2 * tree.gains[node],
                ids[left],
                ids[right],
                (feature, threshold, -1),
            )
        variance = max(sum_sq[node] / n - (total / n) ** 2, 0.0)
        rows.append(
            (ids[node], total / n, variance, [n, total, sum_sq[node]], int(n), *split)
        )
    return rows


def _as_model(
    spark: SparkSession,
    learner: GBTRegressor,
    edges: Sequence[np.ndarray],
    grown: Sequence[_Tree],
) -> GBTRegressionModel:
    """Write the trees in MLlib's persistence format and load them back as a model.

    MLlib accepts pre-trained trees only in this format, which later versions can still read.
    """

    def build_metadata(class_name: str, params: dict[str, object], **extra: int) -> str:
        provenance = {
            "timestamp": int(1000 * time.time()),
            "sparkVersion": spark.version,
        }
        header = {
            "class": f"org.apache.spark.ml.regression.{class_name}",
            "uid": learner.uid,
        }
        return json.dumps(
            {**header, **provenance, "paramMap": params, "defaultParamMap": {}, **extra}
        )

    params = {param.name: value for param, value in learner.extractParamMap().items()}
    model_meta = build_metadata(
        "GBTRegressionModel", params, numFeatures=len(edges), numTrees=len(grown)
    )
    tree_meta = build_metadata(
        "DecisionTreeRegressionModel", {"maxDepth": learner.getMaxDepth()}
    )
    nodes = [
        (i, row)
        for i, tree in enumerate(grown)
        for row in _tree_to_node_rows(tree, edges)
    ]
    weights = [(i, tree_meta, tree.weight) for i, tree in enumerate(grown)]
    tables = {
        "data": create_small_dataframe(spark, nodes, _NODE_SCHEMA),
        "treesMetadata": create_small_dataframe(
            spark, weights, "treeID int, metadata string, weights double"
        ),
    }
    with Scratch(spark) as folder:
        folder.write_text("metadata/part-00000", model_meta)
        for name, table in tables.items():
            folder.keep(table.coalesce(1), name)
        return GBTRegressionModel.load(folder.path)
