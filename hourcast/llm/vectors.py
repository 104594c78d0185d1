"""Integer-quantized embeddings, whose inner products are exact and reproducible across machines."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    floor,
    forall,
    format_string,
    raise_error,
    transform,
    when,
)

LOWEST, HIGHEST = -(2**63), 2**63 - 1


def is_finite(embedding: str) -> Column:
    """Check that a vector is non-null and has no null, infinite or NaN component."""
    return forall(embedding, lambda x: F.abs(x) < float("inf")).eqNullSafe(True)


def quantize_vector(embedding: str, scale: int) -> Column:
    """Compute ``floor(scale * x)`` for each finite component. An int64 overflow fails the job."""

    def quantize_component(x: Column) -> Column:
        scaled = x.cast("double") * scale
        overflow = raise_error(
            format_string("component %s overflows 64 bits when scaled", x)
        )
        return when(F.abs(scaled) < 2.0**63, floor(scaled)).otherwise(overflow)

    return transform(embedding, quantize_component)


def to_padded_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Stack the vectors into a zero-padded matrix with one row per vector."""
    matrix = np.zeros((len(vectors), width), np.int64)
    matrix[np.arange(width) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten()
    )
    return matrix


def select_exact_dtype(left: np.ndarray, right: np.ndarray) -> type:
    """Return the fastest dtype that is exact for all row inner products and their partial sums.

    Doubles are exact for integers below 2**53 and, unlike integer dtypes, are multiplied by BLAS.
    """
    max_norms = [
        np.linalg.norm(matrix, axis=1).max(initial=1) for matrix in (left, right)
    ]
    bound = max_norms[0] * max_norms[1]
    return np.float64 if bound < 2**52 else np.int64 if bound < 2**62 else object


def to_int64(scores: np.ndarray) -> np.ndarray:
    """Cast exact scores to int64, raising ``OverflowError`` if any is out of range."""
    if scores.dtype == object and not all(
        LOWEST <= score <= HIGHEST for score in scores.flat
    ):
        raise OverflowError("an inner product overflows 64 bits; use a smaller scale")
    return scores.astype(np.int64)
