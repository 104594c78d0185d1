"""Least-squares regression from covariance matrices.

Spark reduces the rows to one matrix per group using partial aggregation, so the size of the linear
system depends only on the number of features, not the number of rows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr, lit, map_from_arrays

from hourcast.operators.moments import compute_column_moments
from hourcast.workspace import register_pickle_by_value

register_pickle_by_value(__name__)

# Errors within this tolerance of the minimum are treated as tied.
_TIE_TOLERANCE = 1e-9

# Relative variance below this threshold is indistinguishable from floating-point error.
_ROUNDING_TOLERANCE = 1e-13


def fit_ridge(
    df: DataFrame,
    keys: Sequence[str],
    target: str,
    features: Sequence[str],
    penalty: float = 1.0,
) -> DataFrame:
    """Fit a ridge regression per key, minimising MSE plus ``penalty`` times the squared weights.

    Returns one row per ``term`` (a feature or the unpenalised ``intercept``) with its
    ``coefficient``. Rows with missing values are dropped; ``n_samples`` counts the rest.
    """
    n_features = len(features)

    def solve_coefficients(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            means, cov = _unpack_covariances(batch, n_features + 1)
            weights = np.linalg.solve(
                cov[:, 1:, 1:] + penalty * np.eye(n_features), cov[:, 1:, :1]
            )
            intercept = means[:, :1] - (means[:, None, 1:] @ weights)[:, 0]
            coefficients = pa.array(np.hstack([intercept, weights[..., 0]]).tolist())
            yield batch.select([*keys, "n_samples"]).append_column(
                "coefficients", coefficients
            )

    cov_df = _compute_covariances(df, keys, [target, *features])
    schema = (
        cov_df.select(*keys, "n_samples").schema.toDDL()
        + ", coefficients array<double>"
    )
    coefficients_by_term = map_from_arrays(
        lit(["intercept", *features]), "coefficients"
    )
    return cov_df.mapInArrow(solve_coefficients, schema).select(
        *keys, explode(coefficients_by_term).alias("term", "coefficient"), "n_samples"
    )


def run_forward_selection(
    df: DataFrame, target: str, candidates: Sequence[str], max_features: int
) -> DataFrame:
    """Greedily add the ``input`` that most reduces the linear fit's ``rmse`` at each ``pick``.

    The whole selection needs one pass over the rows with no missing values. Ties are broken by
    candidate order.
    """
    columns = [target, *candidates]

    def select_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cov = _unpack_covariances(batch, len(columns))[1][0]
            selected, errors, remaining = [], [], list(range(1, len(columns)))
            while remaining and len(selected) < max_features:
                rmses = np.array(
                    [_rmse(cov, [*selected, candidate]) for candidate in remaining]
                )
                best_idx = np.argmax(rmses <= rmses.min() + _TIE_TOLERANCE)
                selected.append(remaining.pop(best_idx))
                errors.append(min([rmses[best_idx], *errors]))
            yield pa.record_batch(
                {
                    "pick": np.arange(1, len(selected) + 1, dtype=np.int32),
                    "input": [columns[index] for index in selected],
                    "n_samples": batch["n_samples"].to_numpy().repeat(len(selected)),
                    "rmse": errors,
                }
            )

    cov_df = _compute_covariances(df, [], columns).where("n_samples > 0")
    return cov_df.mapInArrow(
        select_features, "pick int, input string, n_samples bigint, rmse double"
    )


def _compute_covariances(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return the row count and covariance matrix ``cells`` per key, dropping incomplete rows."""
    moments_df = compute_column_moments(df.dropna(subset=list(columns)), keys, columns)
    cells_expr = (
        "sort_array(collect_list(struct(nth_a, nth_b, mean_b, ab / n AS covariance)))"
    )
    return moments_df.groupBy(*keys).agg(
        expr("max(n) AS n_samples"), expr(f"{cells_expr} AS cells")
    )


def _unpack_covariances(
    batch: pa.RecordBatch, n_cols: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the column means and covariance matrix for each row in the batch."""
    cells = batch["cells"].flatten()
    means, cov = (
        cells.field(name).to_numpy().reshape(-1, n_cols, n_cols)
        for name in ("mean_b", "covariance")
    )
    return means[:, 0], cov


def _rmse(cov: np.ndarray, feature_idx: list[int]) -> float:
    """Return the RMSE of regressing column 0 on the given features, which may be collinear."""
    weights = np.linalg.lstsq(
        cov[np.ix_(feature_idx, feature_idx)],
        cov[feature_idx, 0],
        rcond=_ROUNDING_TOLERANCE,
    )[0]
    residual_var = cov[0, 0] - weights @ cov[feature_idx, 0]
    return (
        float(np.sqrt(residual_var))
        if residual_var > _ROUNDING_TOLERANCE * cov[0, 0]
        else 0.0
    )
