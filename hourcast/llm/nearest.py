"""Exact top-k search by inner product, as a Voronoi kNN join (Lu, Shen, Chen and Ooi).

An extra coordinate projects all data onto a sphere, and queries are normalized onto it. There the
highest inner products are the nearest neighbours, so the triangle inequality can prune the data.

1. Data and queries are assigned to their nearest pivot. Each cell is summarised by a few distances,
   and its queries by a bounding ball around their centroid.
2. The summaries give an upper bound on the search radius of every query in a cell.
3. Neighbouring query cells form groups. A data point is replicated to a group only if it may be
   within the bound of one of its cells, so fine-grained cells do not inflate replication.
4. Each group is processed in tiles of bounded size, where a cell scores only its candidate points,
   using the original integer vectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    explode,
    lit,
    row_number,
    sequence,
    size,
    sqrt,
    xxhash64,
)

from hourcast.llm import arrays, tasks, vectors
from hourcast.workspace import create_small_dataframe, written

_MIN_PIVOTS, _MAX_PIVOTS = 8, 2048
_SAMPLE_PER_PIVOT = 16
_ROWS_PER_STEP = 256
_TILE_COLUMNS = "group", "query_slice", "data_slice"
_MATCH_SCHEMA = "query_id long, vec_id long, score long, n_scored long"
_TILES_PER_TASK, _MAX_TASKS = 64, 1 << 20
# Tolerance for distances on the unit sphere, so that floating-point error never prunes a point.
_DISTANCE_TOLERANCE = 1e-6


def quantize_embeddings(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Return ``vec_id`` and an integer ``vector`` of ``floor(scale * x)`` for each ``embedding``.

    Rows are dropped only if the id is null, or the vector is null or has a null or non-finite
    component. Rows are deduplicated by id, keeping the smallest vector.
    """
    return (
        embeddings.where(col("vec_id").isNotNull() & vectors.is_finite("embedding"))
        .groupBy(col("vec_id").cast("long").alias("vec_id"))
        .agg(F.min(vectors.quantize_vector("embedding", scale)).alias("vector"))
    )


def _pairwise_distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squared_distances = (
        (points**2).sum(axis=1)[:, None]
        + (pivots**2).sum(axis=1)
        - 2 * points @ pivots.T
    )
    return np.sqrt(np.maximum(squared_distances, 0))


def _split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_STEP):
            yield batch.slice(start, _ROWS_PER_STEP)


@dataclass(frozen=True)
class _SphereProjection:
    """Projects vectors with up to ``width`` dimensions and norm ``longest`` onto the unit sphere."""

    width: int
    longest: float

    @property
    def storage(self) -> np.dtype:
        return np.min_scalar_type(max(-int(self.longest) - 2, vectors.LOWEST))

    def data_points(self, matrix: np.ndarray) -> np.ndarray:
        points = matrix / max(self.longest, 1)
        return np.column_stack(
            [points, np.sqrt(np.maximum(1 - (points**2).sum(axis=1), 0))]
        )

    def query_points(self, matrix: np.ndarray) -> np.ndarray:
        points = matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1)
        return np.pad(points, ((0, 0), (0, 1)))

    def packed(self, matrix: np.ndarray) -> pa.Array:
        return arrays.matrix_to_binary(matrix.astype(self.storage))

    def unpacked(self, packed: pa.Array | pa.ChunkedArray) -> np.ndarray:
        return arrays.flat_bytes(packed)[0].view(self.storage).reshape(-1, self.width)


def _select_pivots(
    data: DataFrame, projection: _SphereProjection, n_pivots: int
) -> np.ndarray:
    """Select pivots by farthest-point sampling from 16 rows per pivot. Any choice gives the same results."""
    sample = (
        data.orderBy(xxhash64("vec_id")).limit(n_pivots * _SAMPLE_PER_PIVOT).toArrow()
    )
    points = projection.data_points(
        vectors.to_padded_matrix(sample["vector"].combine_chunks(), projection.width)
    )
    pivots = []
    min_distances = np.full(len(points), np.inf)
    while len(pivots) < n_pivots and min_distances.max() > _DISTANCE_TOLERANCE:
        pivots.append(points[min_distances.argmax()])
        min_distances = np.minimum(
            min_distances, np.sqrt(np.maximum(2 - 2 * (points @ pivots[-1]), 0))
        )
    return np.array(pivots)


def _assign_cells(
    df: DataFrame,
    projection: _SphereProjection,
    pivots: np.ndarray,
    to_points: Callable,
) -> DataFrame:
    """Return each packed vector with the cell of its nearest pivot and the distance to that pivot."""
    schema = tasks.OutputSchema("vec_id long, cell int, distance double, packed binary")

    def assign_nearest_pivot(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches):
            matrix = vectors.to_padded_matrix(batch["vector"], projection.width)
            distances = _pairwise_distances(to_points(matrix), pivots)
            yield schema.batch(
                vec_id=batch["vec_id"],
                cell=distances.argmin(axis=1),
                distance=distances.min(axis=1),
                packed=projection.packed(matrix),
            )

    return written(df.mapInArrow(assign_nearest_pivot, schema.fields))


def _cell_counts_and_radii(
    df: DataFrame, n_cells: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row count and radius of every cell."""
    counts = np.zeros(n_cells, np.int64)
    radii = np.zeros(n_cells)
    for cell, count, radius in (
        df.groupBy("cell").agg(F.count("*"), F.max("distance")).collect()
    ):
        counts[cell], radii[cell] = count, radius
    return counts, radii


def _query_bounding_balls(
    queries: DataFrame, projection: _SphereProjection, n_cells: int
) -> tuple[np.ndarray, ...]:
    """Return each cell's query count, query centroid and maximum distance from that centroid.

    Queries lie on the sphere's equator and low-norm data far above it, so pivots make poor centres.
    """
    sum_schema = tasks.OutputSchema("cell int, place int, total double")
    distance_schema = tasks.OutputSchema("cell int, distance double")

    def project_queries(batch: pa.RecordBatch) -> np.ndarray:
        return projection.query_points(projection.unpacked(batch["packed"]))

    def sum_by_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sum coordinates per cell. A query's last coordinate is 0, so that slot holds the count."""
        totals = np.zeros((n_cells, projection.width + 1))
        for batch in _split_batches(batches):
            np.add.at(totals, batch["cell"].to_numpy(), project_queries(batch))
            totals[:, -1] += np.bincount(batch["cell"], minlength=n_cells)
        cell, dimension = np.nonzero(totals)
        yield sum_schema.batch(
            cell=cell, place=dimension, total=totals[cell, dimension]
        )

    cell_sums = (
        queries.mapInArrow(sum_by_cell, sum_schema.fields)
        .groupBy("cell", "place")
        .sum("total")
        .toArrow()
    )
    cell, dimension, total = (column.to_numpy() for column in cell_sums.columns)
    centroids = np.zeros((n_cells, projection.width + 1))
    centroids[cell, dimension] = total
    centroids /= np.maximum(centroids[:, -1:], 1)
    centroids[:, -1] = 0

    def compute_distances(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches):
            residuals = project_queries(batch) - centroids[batch["cell"].to_numpy()]
            yield distance_schema.batch(
                cell=batch["cell"], distance=np.linalg.norm(residuals, axis=1)
            )

    counts, radii = _cell_counts_and_radii(
        queries.mapInArrow(compute_distances, distance_schema.fields), n_cells
    )
    return counts, centroids, radii


def _group_query_cells(
    distances: np.ndarray, n_queries: np.ndarray, tile_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the non-empty query cells in greedy nearest-neighbour order, and each group's start index.

    A group holds as many consecutive cells as fit into a tile.
    """
    cell_order = []
    group_starts = []
    remaining = np.flatnonzero(n_queries)
    group_size = tile_rows
    while len(remaining):
        cell = remaining[
            distances[cell_order[-1], remaining].argmin() if cell_order else 0
        ]
        if group_size + n_queries[cell] > tile_rows:
            group_starts.append(len(cell_order))
            group_size = 0
        cell_order.append(cell)
        remaining = remaining[remaining != cell]
        group_size = group_size + n_queries[cell]
    return np.array(cell_order), np.array(group_starts)


@dataclass(frozen=True)
class _SearchBounds:
    """The bounding ball and search radius (``reach``) of each query cell, and the tiling of each group."""

    pivots: np.ndarray
    centres: np.ndarray
    radius: np.ndarray
    reach: np.ndarray
    chain: np.ndarray
    firsts: np.ndarray
    query_slices: np.ndarray
    data_slices: np.ndarray

    @classmethod
    def of(
        cls,
        queries: DataFrame,
        data: DataFrame,
        projection: _SphereProjection,
        pivots: np.ndarray,
        k: int,
        tile_rows: int,
    ) -> _SearchBounds:
        """Compute the search bounds from per-cell summaries.

        A query is within ``radius + centroid_to_pivot + distance`` of each summarised point. One of
        those may be the query itself, so ``k + 1`` of them bound the distance to its k-th neighbour.
        """
        n_queries, centroids, radius = _query_bounding_balls(
            queries, projection, len(pivots)
        )
        n_data, data_radius = _cell_counts_and_radii(data, len(pivots))
        rank = row_number().over(Window.partitionBy("cell").orderBy("distance"))
        nearest_to_pivot = data.select("cell", "distance").withColumn("place", rank)
        nearest_to_pivot = nearest_to_pivot.where(col("place") <= k + 1).toArrow()
        centroid_to_pivot = _pairwise_distances(centroids, pivots)
        cell = nearest_to_pivot["cell"].to_numpy()
        distance = nearest_to_pivot["distance"].to_numpy()
        kth = min(k, len(nearest_to_pivot) - 1)
        kth_distances = [
            np.partition(row[cell] + distance, kth)[kth] for row in centroid_to_pivot
        ]
        search_radius = radius + kth_distances + _DISTANCE_TOLERANCE
        is_candidate_cell = (
            centroid_to_pivot
            <= (radius + search_radius)[:, None] + data_radius + _DISTANCE_TOLERANCE
        )

        cell_order, group_starts = _group_query_cells(
            centroid_to_pivot, n_queries, tile_rows
        )
        queries_per_group = np.add.reduceat(n_queries[cell_order], group_starts)
        data_per_group = (
            np.logical_or.reduceat(is_candidate_cell[cell_order], group_starts) @ n_data
        )
        slice_counts = [
            np.maximum(-(-count // tile_rows), 1)
            for count in (queries_per_group, data_per_group)
        ]
        return cls(
            pivots,
            centroids,
            radius,
            search_radius,
            cell_order,
            group_starts,
            *slice_counts,
        )

    def needs(
        self, data: pa.RecordBatch, projection: _SphereProjection, cells: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the query cells for which each point is a candidate.

        A candidate is within the search radius of both the cell's bounding ball and its Voronoi boundary.
        """
        points = projection.data_points(projection.unpacked(data["packed"]))
        distances = _pairwise_distances(points, self.pivots[cells])
        pivot_distances = _pairwise_distances(
            self.pivots[data["cell"].to_numpy()], self.pivots[cells]
        )
        boundary_margin = distances**2 - data["distance"].to_numpy()[:, None] ** 2
        is_near_ball = (
            _pairwise_distances(points, self.centres[cells])
            <= (self.radius + self.reach)[cells]
        )
        return is_near_ball & (
            boundary_margin
            <= 2 * pivot_distances * self.reach[cells] + _DISTANCE_TOLERANCE
        )


def _replicate_to_tiles(
    df: DataFrame,
    projection: _SphereProjection,
    bounds: _SearchBounds,
    are_queries: bool,
) -> DataFrame:
    """Replicate each row to the tiles that need it, pairing its slice with every slice of the other side."""
    schema = tasks.OutputSchema(
        f"group int, own_slice int, other_slices int, {df.schema.toDDL()}"
    )
    sides = [("query_slice", bounds.query_slices), ("data_slice", bounds.data_slices)]
    (own_name, n_own_slices), (other_name, n_other_slices) = (
        sides if are_queries else reversed(sides)
    )

    def replicate_to_groups(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches):
            if are_queries:
                cell_mask = batch["cell"].to_numpy()[:, None] == bounds.chain
            else:
                cell_mask = bounds.needs(batch, projection, bounds.chain)
            row, group = np.nonzero(
                np.logical_or.reduceat(cell_mask, bounds.firsts, axis=1)
            )
            replicas = dict(zip(batch.column_names, batch.take(row).columns))
            id_hash = (
                arrays.mix64(replicas["vec_id"].to_numpy().view(np.uint64)) >> 1
            ).view(np.int64)
            slices = {
                "own_slice": id_hash % n_own_slices[group],
                "other_slices": n_other_slices[group],
            }
            yield schema.batch(group=group, **slices, **replicas)

    other_slice = explode(sequence(lit(0), col("other_slices") - 1))
    return df.mapInArrow(replicate_to_groups, schema.fields).select(
        "group",
        col("own_slice").alias(own_name),
        other_slice.alias(other_name),
        *df.columns,
    )


def _top_k_in_tile(
    queries: pa.Table,
    data: pa.Table,
    projection: _SphereProjection,
    bounds: _SearchBounds,
    k: int,
) -> Iterator[dict]:
    if not len(queries) or not len(data):
        return
    queries, data = queries.sort_by("cell"), data.sort_by("vec_id")
    cells = queries["cell"].to_numpy()
    cell_bounds = arrays.run_bounds(cells)
    masks = [
        bounds.needs(batch, projection, cells[cell_bounds[:-1]])
        for batch in _split_batches(data.to_batches())
    ]
    query_ids, data_ids = (side["vec_id"].to_numpy() for side in (queries, data))
    query_matrix, data_matrix = (
        projection.unpacked(side["packed"]) for side in (queries, data)
    )
    dtype = vectors.select_exact_dtype(query_matrix, data_matrix)
    query_matrix = query_matrix.astype(dtype)
    data_matrix = data_matrix.astype(dtype)
    for (start, end), is_candidate in zip(
        pairwise(cell_bounds), np.concatenate(masks).T
    ):
        candidates = slice(None) if is_candidate.all() else is_candidate
        for chunk_start in range(start, end, _ROWS_PER_STEP):
            chunk = slice(chunk_start, min(chunk_start + _ROWS_PER_STEP, end))
            yield from _select_top_k(
                query_ids[chunk],
                data_ids[candidates],
                query_matrix[chunk] @ data_matrix[candidates].T,
                k,
            )


def _select_top_k(
    query_ids: np.ndarray, data_ids: np.ndarray, scores: np.ndarray, k: int
) -> Iterator[dict]:
    """Yield each query's top ``k`` matches, one rank at a time.

    Data must be sorted by id, so ties go to the smaller id. Only the first rank reports ``n_scored``.
    """
    rows = np.arange(len(scores))
    sentinel = vectors.LOWEST if scores.dtype == np.int64 else -np.inf
    scores[query_ids[:, None] == data_ids] = sentinel
    for rank in range(min(k, len(data_ids))):
        best = scores.argmax(axis=1)
        is_valid = scores[rows, best] > sentinel
        yield dict(
            query_id=query_ids[is_valid],
            vec_id=data_ids[best[is_valid]],
            score=vectors.to_int64(scores[rows, best][is_valid]),
            n_scored=np.full(is_valid.sum(), 0 if rank else len(data_ids)),
        )
        scores[rows, best] = sentinel


class VoronoiJoin:
    """Co-partitions queries and data into tiles for a kNN join. Both inputs must be non-empty."""

    def __init__(self, queries: DataFrame, data: DataFrame, k: int, tile_rows: int):
        queries, data = (df.select("vec_id", "vector") for df in (queries, data))
        squared_norm = aggregate("vector", lit(0.0), lambda acc, x: acc + F.pow(x, 2))
        vector_stats = queries.union(data).agg(
            F.max(size("vector")), sqrt(F.max(squared_norm))
        )
        n_dimensions, max_norm = vector_stats.first()
        self._k = k
        self._sphere = projection = _SphereProjection(max(n_dimensions, 1), max_norm)

        n_pivots = min(max(isqrt(data.count()), _MIN_PIVOTS), _MAX_PIVOTS)
        pivots = _select_pivots(data, projection, n_pivots)
        queries = _assign_cells(queries, projection, pivots, projection.query_points)
        data = _assign_cells(data, projection, pivots, projection.data_points)
        self._bounds = bounds = _SearchBounds.of(
            queries, data, projection, pivots, k, tile_rows
        )
        self.n_tiles = int(bounds.query_slices @ bounds.data_slices)
        self.queries = _replicate_to_tiles(
            queries, projection, bounds, are_queries=True
        )
        self.data = _replicate_to_tiles(data, projection, bounds, are_queries=False)

    def tile_winners(self) -> DataFrame:
        """Return each query's top ``k`` matches per tile. ``n_scored`` sums to the number of pairs scored."""
        schema = tasks.OutputSchema(_MATCH_SCHEMA)
        projection = self._sphere
        bounds = self._bounds
        k = self._k

        def search_tile(tile_queries: pa.Table, tile_data: pa.Table) -> pa.Table:
            matches = _top_k_in_tile(tile_queries, tile_data, projection, bounds, k)
            return schema.table([schema.batch(**columns) for columns in matches])

        target_partitions = min(self.n_tiles // _TILES_PER_TASK, _MAX_TASKS)
        n_partitions = tasks.num_shuffle_partitions(
            self.data.sparkSession, target_partitions
        )
        queries, data = (
            side.repartition(n_partitions, *_TILE_COLUMNS).groupBy(*_TILE_COLUMNS)
            for side in (self.queries, self.data)
        )
        return queries.cogroup(data).applyInArrow(search_tile, schema.fields)


def top_k(
    queries: DataFrame, data: DataFrame, k: int = 5, tile_rows: int = 8192
) -> DataFrame:
    """Return each query's ``k`` highest inner products as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need a unique ``vec_id`` and an integer ``vector``, as from ``quantize_embeddings``;
    other columns are ignored. A query never matches the row with its own id. Ties go to the smaller
    id, shorter vectors are zero-padded, and if there are fewer than ``k`` candidates all are
    returned. If either input is empty, so is the result. A score that overflows 64 bits is an error.

    No task holds much more than ``tile_rows`` vectors from each side, however skewed the cells are.
    Pruning depends on the data: without clusters, every query is scored against every row.
    """
    if queries.isEmpty() or data.isEmpty():
        matches = create_small_dataframe(data.sparkSession, [], _MATCH_SCHEMA)
    else:
        matches = VoronoiJoin(queries, data, k, tile_rows).tile_winners()
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    ranked = matches.withColumn("rank", row_number().over(rank_window))
    return ranked.where(col("rank") <= k).select("query_id", "rank", "vec_id", "score")
