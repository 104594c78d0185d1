"""Weighted forecast ensembles, with weights learned from past errors.

Spark aggregates each series' errors into one small cross-product matrix per fold. The Bates-Granger
weights are non-negative, sum to one and minimise the squared error.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    forall,
    get,
    lit,
    map_from_arrays,
    transform,
    when,
)

from hourcast.workspace import register_pickle_by_value

register_pickle_by_value(__name__)

# The solver tries every subset of members, which is exact but doubles in cost with each member.
MAX_MEMBERS = 10

# Larger errors could overflow the cross-product sums.
_MAX_ERROR = 1e140


def solve_simplex_weights(cross_products: np.ndarray, shrinkage: float) -> np.ndarray:
    """Return the optimal member weights for each error cross-product matrix in a batch.

    Off-diagonal entries are scaled by ``1 - shrinkage``. Members with zero error share all the
    weight equally. If there is no error history, all members are weighted equally.
    """
    n_matrices, n_members, _ = cross_products.shape
    norms = np.sqrt(np.einsum("nii->ni", cross_products))
    has_zero_error = norms == 0
    norms = np.where(has_zero_error, 1.0, norms)
    corr = (1 - shrinkage) * cross_products / norms[:, :, None] / norms[:, None, :]
    corr[:, range(n_members), range(n_members)] = 1.0
    inv_norms = norms.min(axis=1, keepdims=True) / norms

    # Before normalisation, a subset's total weight is inversely proportional to its squared error.
    best = np.zeros((n_matrices, n_members))
    for size in range(1, n_members + 1):
        for subset in map(list, combinations(range(n_members), size)):
            candidate = np.zeros_like(best)
            subset_inv_norms = inv_norms[:, subset]
            solution = np.linalg.solve(
                corr[:, subset][:, :, subset], subset_inv_norms[..., None]
            )
            candidate[:, subset] = subset_inv_norms * solution[..., 0]
            is_better = (candidate >= 0).all(axis=1) & (
                candidate.sum(axis=1) > best.sum(axis=1)
            )
            best[is_better] = candidate[is_better]
    best = np.where(has_zero_error.any(axis=1, keepdims=True), has_zero_error, best)
    return best / best.sum(axis=1, keepdims=True)


@dataclass(frozen=True)
class Blend:
    """A per-series weighted ensemble of named estimators.

    Backtests are short, so the estimated error correlations are shrunk towards zero. A
    ``shrinkage`` of 1 ignores them entirely, giving weights inversely proportional to the squared
    error.
    """

    members: tuple[str, ...]
    shrinkage: float = 0.25
    keys: tuple[str, ...] = ("series_id",)

    def __post_init__(self) -> None:
        if not 1 <= len(set(self.members)) == len(self.members) <= MAX_MEMBERS:
            raise ValueError(
                f"a blend has from 1 to {MAX_MEMBERS} members with different names"
            )
        if not 0 < self.shrinkage <= 1:
            raise ValueError("shrinkage must lie above 0 and be at most 1")

    def gathered(self, predictions_df: DataFrame, row_keys: Sequence[str]) -> DataFrame:
        """Pivot the per-``estimator`` rows into a ``predictions`` array in member order."""
        pivot_cols = [
            F.max(when(col("estimator") == m, col("prediction"))) for m in self.members
        ]
        grouped = predictions_df.repartition(*self.keys).groupBy(*self.keys, *row_keys)
        return grouped.agg(array(pivot_cols).alias("predictions"))

    def weights(self, backtest_df: DataFrame) -> DataFrame:
        """Fit the ``weights`` for each ``fold`` on the pivoted rows of all earlier folds.

        This avoids target leakage in the blend's backtest. The fold after the last one holds the
        weights for future forecasts. ``n_errors`` counts the rows with a price and all predictions.
        """
        n_members = len(self.members)
        shrinkage = self.shrinkage
        keys = [*self.keys, "fold"]
        errors = transform("predictions", lambda prediction: prediction - col("y"))
        is_valid = forall(errors, lambda error: F.abs(error) < _MAX_ERROR)
        pairs = {
            f"_{a}_{b}": (a, b) for a in range(n_members) for b in range(n_members)
        }
        by_fold = backtest_df.withColumn("e", when(is_valid, errors)).groupBy(keys)
        sums_df = by_fold.agg(
            count("e").alias("n"),
            *[
                expr(f"nvl(sum(e[{a}] * e[{b}]), 0) AS {name}")
                for name, (a, b) in pairs.items()
            ],
        )
        expanding_window = Window.partitionBy(*self.keys).orderBy("fold")
        running_sums = {
            name: F.sum(name).over(expanding_window) for name in ("n", *pairs)
        }
        cumulative_df = sums_df.withColumns(running_sums).selectExpr(
            *self.keys,
            "fold + 1 AS fold",
            "n AS n_errors",
            f"array({', '.join(pairs)}) AS cells",
        )

        def solve_weights(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                products = (
                    batch["cells"]
                    .flatten()
                    .to_numpy()
                    .reshape(-1, n_members, n_members)
                )
                weights = solve_simplex_weights(products, shrinkage).ravel()
                offsets = np.arange(0, len(weights) + 1, n_members, dtype=np.int32)
                weight_lists = pa.ListArray.from_arrays(offsets, weights)
                yield batch.drop_columns("cells").append_column("weights", weight_lists)

        schema = f"{cumulative_df.drop('cells').schema.toDDL()}, weights array<double>"
        return cumulative_df.mapInArrow(solve_weights, schema)

    def blended(self, df: DataFrame, weights_df: DataFrame) -> DataFrame:
        """Apply ``fold`` weights to pivoted rows, returning ``pred_<member>`` and ``prediction``.

        Rows with no matching weights use equal weights. Weights are renormalised over the non-null
        predictions, and the result is null if those weights sum to zero.
        """
        indices = range(len(self.members))
        weight_exprs = [
            f"nvl2(predictions[{i}], nvl(weights[{i}], 1D), 0D)" for i in indices
        ]
        weighted_sum = " + ".join(
            f"{weight_exprs[i]} * nvl(predictions[{i}], 0D)" for i in indices
        )
        return df.join(weights_df, [*self.keys, "fold"], "left").select(
            *df.drop("predictions").columns,
            *[
                get("predictions", i).alias(f"pred_{m}")
                for i, m in enumerate(self.members)
            ],
            expr(
                f"try_divide({weighted_sum}, {' + '.join(weight_exprs)}) AS prediction"
            ),
        )

    def listed(self, weights_df: DataFrame) -> DataFrame:
        """Explode the weights into one row per ``estimator``."""
        member_weights = explode(map_from_arrays(lit(list(self.members)), "weights"))
        return weights_df.select(
            *self.keys, "fold", member_weights.alias("estimator", "weight"), "n_errors"
        )
