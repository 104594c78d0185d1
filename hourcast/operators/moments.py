"""Counts, means and sums of squares for many column pairs, computed by per-task matrix products.

A single SQL aggregation over hundreds of pairs generates code too large for the JVM to compile.
Instead, each task reduces its rows to partial moments per key, and only those are shuffled.
Each pair uses the rows where both columns are non-null and is centred on its own pairwise means.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, isnotnull, try_divide

from hourcast.operators.timeline import Timeline
from hourcast.workspace import register_pickle_by_value

register_pickle_by_value(__name__)

Moments = dict[str, np.ndarray]

_MOMENT_COLUMNS = (
    "n",
    "mean_a",
    "mean_b",
    "aa",
    "bb",
    "ab",
    "min_a",
    "max_a",
    "min_b",
    "max_b",
)
_PRODUCT_COLUMNS = ("aa", "bb", "ab")
_LAG_BLOCK_ROWS = 8_192


def compute_column_moments(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], few_keys: bool = False
) -> DataFrame:
    """Compute per-key moments for every ordered column pair, indexed by ``nth_a`` and ``nth_b``.

    With ``few_keys``, each task keeps the totals for all keys in memory, avoiding a partition sort.
    """
    n_keys, n_cols = len(keys), len(columns)

    def aggregate_sorted(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[Sequence, Moments]]:
        for key, chunks in groupby(
            _split_batches_by_key(batches, n_keys), lambda chunk: chunk[0]
        ):
            yield key, reduce(
                _merge_moments,
                (_compute_moments(values, values) for _, values in chunks),
            )

    def hash_aggregate(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[Sequence, Moments]]:
        sort_keys = [(name, "ascending") for name in keys]
        totals = {}
        for key, moments in aggregate_sorted(
            batch.sort_by(sort_keys) for batch in batches
        ):
            previous = totals.get(tuple(key))
            totals[tuple(key)] = (
                _merge_moments(previous, moments) if previous else moments
            )
        yield from totals.items()

    def compute_partition_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        nth_a, nth_b = np.indices((n_cols, n_cols), np.int32).reshape(2, -1)
        for key, moments in (hash_aggregate if few_keys else aggregate_sorted)(batches):
            key_arrays = {
                name: pa.repeat(value, len(nth_a)) for name, value in zip(keys, key)
            }
            yield pa.record_batch(
                {**key_arrays, "nth_a": nth_a, "nth_b": nth_b, **moments}
            )

    values_df = df.selectExpr(*keys, *[f"double(`{name}`)" for name in columns])
    input_df = (
        values_df.sortWithinPartitions(*keys) if keys and not few_keys else values_df
    )
    partials_df = input_df.mapInArrow(
        compute_partition_moments, _schema(df, keys, "nth_a int, nth_b int")
    )
    return _aggregate_partial_moments(partials_df, [*keys, "nth_a", "nth_b"])


def compute_imputed_covariances(
    df: DataFrame, columns: Sequence[str], segment_col: str, cutoffs: Sequence[int]
) -> list[tuple[np.ndarray, np.ndarray] | None]:
    """Return means and covariances per cutoff over rows with ``segment_col <= cutoff``, if any.

    Nulls are imputed with the column mean over those rows, or 0 if the column is all null. They
    therefore add nothing to the centred cross-products, so a single pass covers every cutoff. One
    row per segment and column pair is collected to the driver. At least one column, such as the
    label, must never be null.
    """
    moments = compute_column_moments(
        df, [segment_col], columns, few_keys=True
    ).toArrow()
    moments = moments.sort_by(
        [(name, "ascending") for name in (segment_col, "nth_a", "nth_b")]
    )
    segments, *stats = (
        moments[name].fill_null(0).to_numpy().reshape(-1, len(columns), len(columns))
        for name in (segment_col, "n", "mean_a", "mean_b", "ab")
    )

    def compute_for_cutoff(cutoff: int) -> tuple[np.ndarray, np.ndarray] | None:
        n, mean_a, mean_b, ab = (
            values[segments[:, 0, 0] <= cutoff] for values in stats
        )
        non_null_counts = n.sum(axis=0).diagonal()
        if not non_null_counts.any():
            return None
        means = (n * mean_a).sum(axis=0).diagonal() / non_null_counts.clip(min=1)
        cross_products = ab + n * (mean_a - means[:, None]) * (mean_b - means)
        return means, cross_products.sum(axis=0) / non_null_counts.max()

    return list(map(compute_for_cutoff, cutoffs))


def compute_lag_moments(
    df: DataFrame, timeline: Timeline, value_col: str, lags: Sequence[int]
) -> DataFrame:
    """Compute per-series moments between a value and the value ``lag_rows`` rows earlier.

    Each series is split into blocks that overlap the previous block by the maximum lag, so pairs
    are never materialised as Spark rows and no group is larger than two blocks.
    """
    keys = timeline.keys
    lag_array = np.array(lags, np.int32)
    max_lag = max(lags)
    block_size = max(_LAG_BLOCK_ROWS, max_lag)

    def compute_block_moments(block: pa.Table) -> pa.Table:
        positions = (
            block["row_idx"].to_numpy()
            - block["block"][0].as_py() * block_size
            + max_lag
        )
        # A block may contain only overlap rows. Pad it with one NaN row, which yields no pairs.
        series = np.full(max(positions.max(), max_lag) + 1, np.nan)
        series[positions] = block[value_col].to_numpy()
        windows = np.lib.stride_tricks.sliding_window_view(
            series, len(series) - max_lag
        )
        moments = _compute_moments(windows[max_lag - lag_array], windows[max_lag:])
        key_arrays = {key: pa.repeat(block[key][0], len(lag_array)) for key in keys}
        return pa.table({**key_arrays, "lag_rows": lag_array, **moments})

    block_expr = f"explode(sequence(row_idx DIV {block_size}, (row_idx + {max_lag}) DIV {block_size})) AS block"
    partials_df = (
        timeline.numbered(df)
        .where(isnotnull(value_col))
        .selectExpr(*keys, "row_idx", value_col, block_expr)
        .groupBy(*keys, "block")
        .applyInArrow(compute_block_moments, _schema(df, keys, "lag_rows int"))
    )
    return _aggregate_partial_moments(partials_df, [*keys, "lag_rows"])


def compute_joined_moments(
    targets_df: DataFrame,
    features_df: DataFrame,
    group_keys: Sequence[str],
    key: str,
    n_features: int,
    n_partitions: int,
) -> DataFrame:
    """Compute per-``key`` moments between target ``a`` and each ``nth`` feature, joined on ``ts``.

    All keys in a group share its features. Each feature row holds a ``values`` array starting at
    feature index ``first``. Each cogroup is converted to two matrices, so features are never
    duplicated per key.
    """
    schema = _schema(targets_df, [key], "nth int")

    def compute_group_moments(targets: pa.Table, features: pa.Table) -> pa.Table:
        if not len(targets) or not len(features):
            return pa.table({})
        target_ts, ts_idx = np.unique(targets["ts"].to_numpy(), return_inverse=True)
        keys = targets[key].combine_chunks().dictionary_encode(null_encoding="encode")
        a, b = (
            np.full((size, len(target_ts)), np.nan)
            for size in (len(keys.dictionary), n_features)
        )
        a[keys.indices.to_numpy(), ts_idx] = targets["a"].to_numpy()
        feature_ts = features["ts"].to_numpy()
        offsets = features["first"].to_numpy()
        ts_idx = target_ts.searchsorted(feature_ts)
        is_matched = target_ts.take(ts_idx, mode="clip") == feature_ts
        for offset in np.unique(offsets[is_matched]):
            rows = np.flatnonzero(is_matched & (offsets == offset))
            values = features["values"].take(rows).combine_chunks().flatten()
            values = values.to_numpy(zero_copy_only=False).reshape(len(rows), -1).T
            b[offset : offset + len(values), ts_idx[rows]] = values
        key_idx, feature_idx = np.indices((len(a), n_features), np.int32).reshape(2, -1)
        return pa.table(
            {
                key: keys.dictionary.take(key_idx),
                "nth": feature_idx,
                **_compute_moments(a, b),
            }
        )

    left, right = (
        df.repartition(n_partitions, *group_keys).groupBy(*group_keys)
        for df in (targets_df, features_df)
    )
    return _aggregate_partial_moments(
        left.cogroup(right).applyInArrow(compute_group_moments, schema), [key, "nth"]
    )


def _schema(df: DataFrame, keys: Sequence[str], pair_ddl: str) -> str:
    dtypes = dict(df.dtypes)
    key_fields = [f"`{key}` {dtypes[key]}" for key in keys]
    return ", ".join(
        [*key_fields, pair_ddl, *[f"{name} double" for name in _MOMENT_COLUMNS]]
    )


def _aggregate_partial_moments(
    partials_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Combine partial moments by adding the within-group and between-group sums of squares."""
    pair_window = Window.partitionBy(*keys)
    count = F.sum("n").over(pair_window)
    pooled_means = {
        f"all_{side}": try_divide(
            expr(f"sum(n * mean_{side})").over(pair_window), count
        )
        for side in "ab"
    }
    agg_exprs = [
        "bigint(sum(n)) AS n",
        "max(all_a) AS mean_a",
        "max(all_b) AS mean_b",
        "min(min_a) < max(max_a) AND min(min_b) < max(max_b) AS both_vary",
        *[
            f"sum({i}{j} + n * (mean_{i} - all_{i}) * (mean_{j} - all_{j})) AS {i}{j}"
            for i, j in _PRODUCT_COLUMNS
        ],
    ]
    return (
        partials_df.withColumns(pooled_means).groupBy(*keys).agg(*map(expr, agg_exprs))
    )


def _split_batches_by_key(
    batches: Iterator[pa.RecordBatch], n_keys: int
) -> Iterator[tuple[list[pa.Scalar], np.ndarray]]:
    """Split batches at key boundaries into (columns, rows) matrices, with nulls as NaN."""
    for batch in filter(len, batches):
        arrays = [column.to_numpy(zero_copy_only=False) for column in batch.columns]
        boundaries = np.flatnonzero(
            np.any([key[1:] != key[:-1] for key in arrays[:n_keys]], axis=0)
        )
        values = np.array(arrays[n_keys:])
        for start, end in pairwise([0, *(boundaries + 1), len(batch)]):
            yield [key[start] for key in batch.columns[:n_keys]], values[:, start:end]


def _compute_moments(a: np.ndarray, b: np.ndarray) -> Moments:
    """Return the flattened moments of every row of ``a`` paired with every row of ``b``."""
    mask_a, mean_a, dev_a = _center_values(a)
    mask_b, mean_b, dev_b = (mask_a, mean_a, dev_a) if b is a else _center_values(b)
    n = mask_a @ mask_b.T
    offset_a = dev_a @ mask_b.T / n.clip(min=1)
    offset_b = mask_a @ dev_b.T / n.clip(min=1)
    moments = (
        n,
        mean_a + offset_a,
        mean_b.T + offset_b,
        (dev_a * dev_a) @ mask_b.T - n * offset_a * offset_a,
        mask_a @ (dev_b * dev_b).T - n * offset_b * offset_b,
        dev_a @ dev_b.T - n * offset_a * offset_b,
        *_masked_min_max(a, dev_a, mask_b),
        *(extremum.T for extremum in _masked_min_max(b, dev_b, mask_a)),
    )
    return {name: moment.ravel() for name, moment in zip(_MOMENT_COLUMNS, moments)}


def _merge_moments(first: Moments, second: Moments) -> Moments:
    """Merge the moments of two sets of rows using the Chan-Golub-LeVeque update."""
    merged = {"n": first["n"] + second["n"]}
    weight = second["n"] / merged["n"].clip(min=1)
    delta = {side: second[f"mean_{side}"] - first[f"mean_{side}"] for side in "ab"}
    for side in "ab":
        merged[f"mean_{side}"] = first[f"mean_{side}"] + weight * delta[side]
        merged[f"min_{side}"] = np.minimum(first[f"min_{side}"], second[f"min_{side}"])
        merged[f"max_{side}"] = np.maximum(first[f"max_{side}"], second[f"max_{side}"])
    for i, j in _PRODUCT_COLUMNS:
        merged[i + j] = (
            first[i + j] + second[i + j] + first["n"] * weight * delta[i] * delta[j]
        )
    return {name: merged[name] for name in _MOMENT_COLUMNS}


def _center_values(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a 0/1 mask of non-NaN values, the row means and the deviations from those means."""
    is_missing = np.isnan(values)
    deviations = values.copy()
    mask = (~is_missing).astype(float)
    deviations[is_missing] = 0
    means = deviations.sum(axis=1, keepdims=True) / mask.sum(
        axis=1, keepdims=True
    ).clip(min=1)
    deviations -= means
    deviations[is_missing] = 0
    return mask, means, deviations


def _masked_min_max(
    values: np.ndarray, deviations: np.ndarray, masks: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the minimum, then the maximum, of each row of ``values`` under each mask.

    A row is only rescanned for masks that exclude its overall extremum.
    """
    for arg_func, reducer, initial in (
        (np.argmin, np.fmin, np.inf),
        (np.argmax, np.fmax, -np.inf),
    ):
        idx = arg_func(deviations, axis=1)
        result = values[np.arange(len(values)), idx, None].repeat(len(masks), axis=1)
        for row, mask_idx in zip(
            *np.nonzero(np.isnan(result) | (masks[:, idx].T == 0))
        ):
            result[row, mask_idx] = reducer.reduce(
                values[row][masks[mask_idx] > 0], initial=initial
            )
        yield result
