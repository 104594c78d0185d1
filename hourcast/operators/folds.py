"""Expanding-window cross-validation folds and scoring.

Input rows need ``row_idx`` (position in the series) and ``n_train`` (the series' observed row count).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, expr

from hourcast.config import Folds
from hourcast.functions.numeric import error_metrics, mean_ignoring_nulls


def _validation_start_expr(folds: Folds, fold: int | str) -> str:
    return f"(n_train - {folds.rows} * ({folds.count} - {fold}))"


def first_training_fold(folds: Folds) -> Column:
    """Return the first fold whose training set includes the row. All later folds include it too."""
    val_start = _validation_start_expr(folds, 0)
    return expr(
        f"if(row_idx < {val_start}, 0, (row_idx - {val_start}) DIV {folds.rows} + 1)"
    )


def validation_rows(df: DataFrame, folds: Folds) -> DataFrame:
    """Return the validation rows with their ``fold``, for series with at least one training row."""
    val_start = _validation_start_expr(folds, 0)
    validation_df = df.where(
        f"{val_start} > 0 AND row_idx >= {val_start} AND row_idx < n_train"
    )
    return validation_df.withColumn(
        "fold", expr(f"int((row_idx - {val_start}) DIV {folds.rows})")
    )


def assign_folds(df: DataFrame, folds: Folds) -> DataFrame:
    """Explode each row into one row per ``fold`` it belongs to, labelled with its ``fold_role``."""
    val_start = _validation_start_expr(folds, "fold")
    return (
        explode_folds(df.where(f"n_train > {folds.held_out}"), folds.count)
        .where(f"row_idx < {val_start} + {folds.rows}")
        .withColumn(
            "fold_role", expr(f"if(row_idx < {val_start}, 'train', 'validation')")
        )
    )


def fold_scores(predictions_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Score each series and fold. ``cv_mape`` is the unweighted mean of the series' fold scores."""
    scores_df = predictions_df.groupBy(*keys, "fold").agg(
        F.min("ts").alias("val_start"), *error_metrics("n_scored", "mape")
    )
    return scores_df.withColumn("cv_mape", avg("mape").over(Window.partitionBy(*keys)))


def explode_folds(df: DataFrame, n_folds: int) -> DataFrame:
    return df.withColumn("fold", expr(f"explode(sequence(0, {n_folds - 1}))"))


def average_folds(
    predictions_df: DataFrame, keys: Sequence[str], n_folds: int
) -> DataFrame:
    """Pivot the fold predictions into ``pred_fold_<n>`` columns and average the non-null ones."""
    fold_cols = [f"pred_fold_{fold}" for fold in range(n_folds)]
    pivot_cols = [
        expr(f"max(if(fold = {fold}, prediction, NULL)) AS {name}")
        for fold, name in enumerate(fold_cols)
    ]
    return (
        predictions_df.groupBy(*keys)
        .agg(*pivot_cols)
        .withColumn("prediction", mean_ignoring_nulls(fold_cols))
    )
