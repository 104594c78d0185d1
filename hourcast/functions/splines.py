"""Periodic B-spline bases on evenly spaced knots, as closed-form column expressions."""

from __future__ import annotations

from math import comb, factorial

from pyspark.sql import Column
from pyspark.sql.functions import expr


def periodic_spline_basis(
    x: str, period: float, n_splines: int | None = None, degree: int = 3
) -> list[Column]:
    """Evaluate ``n_splines`` basis functions on column ``x``; they wrap at ``period`` and sum to 1.

    ``n_splines`` defaults to one per unit of the period.
    """
    n_splines = int(period) if n_splines is None else n_splines
    if period <= 0 or not 1 <= degree < n_splines:
        raise ValueError(
            "splines need a positive period and a degree from 1 to n_splines - 1"
        )
    scaled_x = f"double(`{x}`) * {n_splines} / {period}"
    return [
        expr(
            _bspline_sql(f"pmod({scaled_x} - {index} + {degree}, {n_splines})", degree)
        )
        for index in range(n_splines)
    ]


def _bspline_sql(offset: str, degree: int) -> str:
    """Build SQL for the B-spline on knots 0 to ``degree + 1``, as a sum of truncated powers.

    The curve is symmetric, so it is evaluated from the nearer end of its support. This halves the
    number of terms, keeps them small, and gives exactly zero outside the support.
    """
    centre = (degree + 1) / 2
    edge_distance = f"({centre}D - abs({offset} - {centre}D))"
    terms = " + ".join(
        f"{(-1) ** k * comb(degree + 1, k)} * pow(greatest({edge_distance} - {k}, 0D), {degree})"
        for k in range(degree // 2 + 1)
    )
    return f"if({offset} IS NULL, NULL, ({terms}) / {factorial(degree)})"
