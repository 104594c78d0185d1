"""Pearson correlations over the rows where both columns are non-null.

The correlation is null if either column has fewer than two distinct values. This is checked with
min and max, because floating-point error can give a constant column a tiny non-zero variance.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from hourcast.operators.moments import (
    compute_column_moments,
    compute_lag_moments,
    compute_joined_moments,
)
from hourcast.operators.timeline import Timeline

_CORRELATION_EXPRS = (
    "n AS n_pairs",
    "if(both_vary, try_divide(ab, sqrt(aa * bb)), NULL) AS corr",
)


def compute_target_correlations(
    df: DataFrame, keys: Sequence[str], target: str, features: Sequence[str]
) -> DataFrame:
    """Return ``n_pairs`` and the ``corr`` with the target for each key and ``feature``."""
    values = ", ".join(
        f"if(`{target}` IS NULL, NULL, double(`{name}`))" for name in features
    )
    pairs_df = df.selectExpr(
        *keys, f"`{target}` AS a", f"posexplode(array({values})) AS (nth, b)"
    )
    paired_a = "if(b IS NULL, NULL, a)"
    denominator = "sqrt(regr_sxx(a, b) * regr_syy(a, b))"
    both_vary = f"min({paired_a}) < max({paired_a}) AND min(b) < max(b)"
    corr_df = pairs_df.groupBy(*keys, "nth").agg(
        expr("count(b) AS n_pairs"),
        expr(
            f"if({both_vary}, try_divide(regr_sxy(a, b), {denominator}), NULL) AS corr"
        ),
    )
    return corr_df.selectExpr(
        *keys, f"{_name_lookup_expr(features, 'nth')} AS feature", "n_pairs", "corr"
    )


def compute_array_correlations(
    targets_df: DataFrame,
    arrays_df: DataFrame,
    group_keys: Sequence[str],
    key: str,
    features: Sequence[str],
    n_partitions: int,
) -> DataFrame:
    """Compute target correlations for feature arrays shared by many keys.

    See ``compute_joined_moments`` for the input layout.
    """
    moments_df = compute_joined_moments(
        targets_df, arrays_df, group_keys, key, len(features), n_partitions
    )
    return moments_df.selectExpr(
        key, f"{_name_lookup_expr(features, 'nth')} AS feature", *_CORRELATION_EXPRS
    )


def compute_correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the correlation of each ordered column pair (``col_a``, ``col_b``) in a single pass.

    An all-null row is appended so that every pair appears even for empty input. It does not affect
    the counts.
    """
    null_row_df = df.sparkSession.range(1, numPartitions=1).selectExpr(
        *["NULL"] * len(columns)
    )
    moments_df = compute_column_moments(
        df.select(*columns).union(null_row_df), [], columns
    )
    name_exprs = [
        f"{_name_lookup_expr(columns, f'nth_{side}')} AS col_{side}" for side in "ab"
    ]
    return moments_df.selectExpr(*name_exprs, *_CORRELATION_EXPRS)


def compute_autocorrelations(
    df: DataFrame, timeline: Timeline, value_col: str, lags: Sequence[int]
) -> DataFrame:
    """Return ``n_pairs`` and ``corr`` per series and ``lag_rows``, omitting lags with no pairs."""
    moments_df = compute_lag_moments(df, timeline, value_col, lags).where("n > 0")
    return moments_df.selectExpr(*timeline.keys, "lag_rows", *_CORRELATION_EXPRS)


def _name_lookup_expr(names: Sequence[str], index_col: str) -> str:
    return f"array({', '.join(map(repr, names))})[{index_col}]"
