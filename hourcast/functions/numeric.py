"""Numeric helpers and error metrics. Missing values are always null, never NaN."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Minimum denominator for percentage errors: machine epsilon when scoring, 1 in training logs.
SCORING_FLOOR = 2.0**-52
TRAINING_FLOOR = 1.0


def finite_or_null(column: str) -> Column:
    """Replace NaN and infinite values with null."""
    return F.expr(f"if(abs(`{column}`) < double('inf'), `{column}`, NULL)")


def log_or_null(column: str) -> Column:
    """Return the natural logarithm, or null for non-positive values."""
    return F.expr(f"if(`{column}` > 0, ln(`{column}`), NULL)")


def mean_ignoring_nulls(expressions: Sequence[str]) -> Column:
    """Return the row-wise mean of SQL expressions, ignoring nulls; null if all are null."""
    total = " + ".join(f"coalesce({expr}, 0D)" for expr in expressions)
    non_null_count = " + ".join(f"int({expr} IS NOT NULL)" for expr in expressions)
    return F.expr(f"try_divide({total}, {non_null_count})")


def error_metrics(
    *names: str,
    actual: str = "y",
    predicted: str = "prediction",
    floor: float = SCORING_FLOOR,
) -> list[Column]:
    """Build the named aggregates over rows where both actual and predicted are non-null.

    ``n_scored`` counts those rows, ``bias`` is the mean of predicted minus actual, and ``mae``,
    ``rmse`` and ``mape`` are the standard error metrics. ``mape`` is a fraction and becomes very
    large if an actual value is zero.
    """
    error = f"(`{predicted}` - `{actual}`)"
    metric_exprs = {
        "n_scored": f"count({error})",
        "bias": f"avg({error})",
        "mae": f"avg(abs({error}))",
        "rmse": f"sqrt(avg({error} * {error}))",
        "mape": f"avg(abs({error}) / greatest(abs(`{actual}`), {floor!r}D))",
    }
    return [F.expr(f"{metric_exprs[name]} AS {name}") for name in names]
