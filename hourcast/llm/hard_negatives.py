"""Hard negative mining for contrastive training: rows of other labels that score close to a positive.

Every row is encoded once. Anchors are then compared with rows in two passes, in tiles of bounded
size: with rows of the same label to find positives, and with all rows to find negatives. Both are
top-k searches within a score band. The binary codes bound each pair's score, and only pairs whose
bounds overlap a band are scored exactly on the integer vectors, so the result matches a brute-force
search.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    expr,
    floor,
    greatest,
    isnotnull,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from hourcast.llm import arrays, tasks, vectors
from hourcast.llm.bit_codes import BinaryCodes, QuantizedQueries
from hourcast.workspace import written

_ANCHORS_PER_STEP = 128
_FIRST_ROWS, _ROWS_PER_STEP = 32, 1024
# Above this fraction of candidate pairs, a dense matrix product is cheaper than pairwise scoring.
_DENSE_FRACTION = 1 / 32
_TILES_PER_TASK, _MAX_TASKS = 4, 1 << 20
_CANDIDATE_SCHEMA = "anchor_id long, band int, vec_id long, score long"


@dataclass(frozen=True)
class MiningConfig:
    """Positive and negative counts, and the negatives' band as percentages of a positive's score."""

    positives: int = 5
    negatives: int = 3
    low_percent: int = 50
    high_percent: int = 95

    def __post_init__(self) -> None:
        if min(self.positives, self.negatives) < 1:
            raise ValueError("at least one positive and one negative must be asked for")
        if not 0 <= self.low_percent <= self.high_percent <= 100:
            raise ValueError("the percentages must lie in order between 0 and 100")


class BandSearch:
    """Tracks the top ``k`` rows in each score band of a set of anchors. Rows must arrive in id order.

    ``band_to_anchor`` holds each band's anchor index, in ascending order. Once a band has ``k`` rows,
    its lower limit rises past its k-th score, so the score bounds prune progressively more pairs.
    """

    def __init__(
        self,
        anchors: np.ndarray,
        band_to_anchor: np.ndarray,
        low: np.ndarray,
        high: np.ndarray,
        k: int,
    ):
        self._anchors = anchors
        self._probes = QuantizedQueries(anchors)
        self._k = k
        self._bands = np.searchsorted(band_to_anchor, np.arange(len(anchors) + 1))
        self._floor, self._high = low.copy(), high
        self.band = self.row = self.score = np.empty(0, np.int64)
        self.n_scored = 0

    def offer(
        self,
        row_offset: int,
        rows: np.ndarray,
        codes: BinaryCodes,
        eligible: np.ndarray,
    ) -> None:
        """Update the top ``k`` with eligible anchor-row pairs. Rows are indexed from ``row_offset``."""
        low = np.minimum.reduceat(self._floor, self._bands[:-1])
        high = np.maximum.reduceat(self._high, self._bands[:-1])
        lower, upper = self._probes.intervals(codes)
        # An unbounded band must not prune overflowing scores, so that they raise an error.
        min_score = np.where(low > vectors.LOWEST, low, -np.inf).astype(np.float32)
        max_score = np.where(high < vectors.HIGHEST, high, np.inf).astype(np.float32)
        is_candidate = eligible & ~(
            (upper < min_score[:, None]) | (lower > max_score[:, None])
        )
        anchor_idx, row_idx, scores = self._scored(rows, is_candidate, low, high)

        n_bands = np.diff(self._bands)[anchor_idx]
        band_idx = arrays.concat_ranges(self._bands[anchor_idx], n_bands)
        row_idx = np.repeat(row_offset + row_idx, n_bands)
        scores = np.repeat(scores, n_bands)
        in_band = (scores >= self._floor[band_idx]) & (scores <= self._high[band_idx])
        self._keep_best(band_idx[in_band], row_idx[in_band], scores[in_band])

    def _scored(
        self,
        rows: np.ndarray,
        is_candidate: np.ndarray,
        low: np.ndarray,
        high: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return candidate pairs and exact scores. Pairs outside the anchor's limits may be omitted."""
        dtype = vectors.select_exact_dtype(self._anchors, rows)
        n_candidates = np.count_nonzero(is_candidate)
        anchors = self._anchors.astype(dtype)
        rows = rows.astype(dtype)
        if n_candidates < _DENSE_FRACTION * is_candidate.size:
            self.n_scored += n_candidates
            anchor_idx, row_idx = np.nonzero(is_candidate)
            return (
                anchor_idx,
                row_idx,
                vectors.to_int64((anchors[anchor_idx] * rows[row_idx]).sum(axis=1)),
            )
        self.n_scored += is_candidate.size
        scores = vectors.to_int64(anchors @ rows.T * is_candidate)
        anchor_idx, row_idx = np.nonzero(
            is_candidate & (scores >= low[:, None]) & (scores <= high[:, None])
        )
        return anchor_idx, row_idx, scores[anchor_idx, row_idx]

    def _keep_best(
        self, band_idx: np.ndarray, row_idx: np.ndarray, scores: np.ndarray
    ) -> None:
        band_idx = np.append(self.band, band_idx)
        row_idx = np.append(self.row, row_idx)
        scores = np.append(self.score, scores)
        order = np.lexsort((row_idx, ~scores, band_idx))
        rank = np.arange(len(order)) - np.searchsorted(band_idx[order], band_idx[order])
        top_k = order[rank < self._k]
        kth = order[rank == self._k - 1]
        self.band, self.row, self.score = band_idx[top_k], row_idx[top_k], scores[top_k]
        # Later rows have larger ids and lose ties, so they must beat the k-th score.
        self._floor[band_idx[kth]] = np.minimum(scores[kth], vectors.HIGHEST - 1) + 1


def _iter_growing_slices(n_rows: int) -> Iterator[slice]:
    """Yield small slices first, so pruning thresholds are set before most rows are scanned."""
    start = 0
    while start < n_rows:
        size = min(max(start, _FIRST_ROWS), _ROWS_PER_STEP)
        yield slice(start, start + size)
        start += size


class EncodedVectorTable:
    """A materialized table of ``vec_id``, ``label``, binary code and packed integer vector."""

    def __init__(self, rows: DataFrame, tile_rows: int):
        max_abs = greatest(array_max("vector"), -array_min("vector"))
        stats = rows.agg(count("*"), F.max(F.size("vector")), F.max(max_abs)).first()
        self.count, dim = stats[0], max(stats[1] or 0, 1)
        self._storage = storage_dtype = np.min_scalar_type(-(stats[2] or 0) - 1)
        self._tile_rows = tile_rows
        passthrough_schema = rows.drop("vector").schema
        encoding_ddl = "code binary, alignment float, length float, packed binary"
        output_schema = tasks.OutputSchema(
            f"{passthrough_schema.toDDL()}, {encoding_ddl}"
        )

        def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                matrix = vectors.to_padded_matrix(batch["vector"], dim)
                codes = BinaryCodes.of(matrix)
                yield output_schema.batch(
                    **{name: batch[name] for name in passthrough_schema.names},
                    code=arrays.matrix_to_binary(codes.words),
                    alignment=codes.alignment,
                    length=codes.length,
                    packed=arrays.matrix_to_binary(matrix.astype(storage_dtype)),
                )

        self.rows = written(rows.mapInArrow(encode, output_schema.fields))

    def best_of_own_label(self, anchors: DataFrame, k: int) -> DataFrame:
        """Search within each anchor's label. Labels larger than one tile are split into several."""
        tile_counts = self.rows.groupBy("label").agg(
            greatest(ceil(count_if("is_anchor") / self._tile_rows), lit(1)).alias(
                "across"
            ),
            ceil(count("*") / self._tile_rows).alias("down"),
        )
        large_labels = tasks.broadcast_if_small(
            tile_counts.where("down > 1"), self.count // self._tile_rows
        )
        sides = [
            side.join(large_labels, "label", "left")
            .fillna(1, ["across", "down"])
            .withColumn("group", xxhash64("label"))
            for side in (anchors, self.rows)
        ]
        n_tiles = tasks.num_chunks(self.count, self._tile_rows)
        n_tiles += large_labels.agg(F.sum(col("across") * col("down"))).first()[0] or 0
        return self._search(*sides, n_tiles, k, same_label=True)

    def best_of_other_labels(self, anchors: DataFrame, k: int) -> DataFrame:
        """Search all rows of other labels, using at least as many tiles as there are cores."""
        n_anchor_slices = tasks.num_chunks(anchors.count(), self._tile_rows)
        n_cores = anchors.sparkSession.sparkContext.defaultParallelism
        n_row_slices = max(
            tasks.num_chunks(self.count, self._tile_rows),
            tasks.num_chunks(n_cores, n_anchor_slices),
        )
        grid = {
            "group": lit(0),
            "across": lit(n_anchor_slices),
            "down": lit(n_row_slices),
        }
        sides = [side.withColumns(grid) for side in (anchors, self.rows)]
        return self._search(*sides, n_anchor_slices * n_row_slices, k, same_label=False)

    def _search(
        self,
        anchors: DataFrame,
        rows: DataFrame,
        n_tiles: int,
        k: int,
        same_label: bool,
    ) -> DataFrame:
        """Return the top ``k`` rows in each of the anchors' ``bands``, with their ``rank``.

        Within a ``group``, anchors are hashed into ``across`` slices and rows into ``down`` slices.
        """
        n_partitions = tasks.num_shuffle_partitions(
            rows.sparkSession, min(n_tiles // _TILES_PER_TASK, _MAX_TASKS)
        )
        tile_keys = ["group", "across", "down"]

        def group_by_tile(
            side: DataFrame, split_col: str, replicate_col: str
        ) -> GroupedData:
            side = side.withColumn(split_col, pmod(xxhash64("vec_id"), col(split_col)))
            side = side.withColumn(
                replicate_col, explode(expr(f"sequence(0L, {replicate_col} - 1)"))
            )
            return side.repartition(n_partitions, *tile_keys).groupBy(tile_keys)

        output_schema = tasks.OutputSchema(_CANDIDATE_SCHEMA)
        search_tile = _make_tile_search(output_schema, self._storage, k, same_label)
        cogrouped = group_by_tile(anchors, "across", "down").cogroup(
            group_by_tile(rows, "down", "across")
        )
        candidates = cogrouped.applyInArrow(search_tile, output_schema.fields)
        rank_window = Window.partitionBy("anchor_id", "band").orderBy(
            desc("score"), "vec_id"
        )
        return candidates.withColumn("rank", row_number().over(rank_window)).where(
            col("rank") <= k
        )


def _make_tile_search(
    output_schema: tasks.OutputSchema, storage_dtype: np.dtype, k: int, same_label: bool
) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def search_tile(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        if not len(anchors) or not len(rows):
            return output_schema.table([])
        rows, results = rows.sort_by("vec_id"), []
        row_ids = rows["vec_id"].to_numpy()
        row_vectors = arrays.binary_to_matrix(rows["packed"], storage_dtype)
        code_stats = [rows[name].to_numpy() for name in ("alignment", "length")]
        codes = BinaryCodes(
            arrays.binary_to_matrix(rows["code"], np.uint64), *code_stats
        )
        row_labels = rows["label"].to_numpy()
        for batch in anchors.combine_chunks().to_batches(_ANCHORS_PER_STEP):
            anchor_ids, bands = batch["vec_id"].to_numpy(), batch["bands"].flatten()
            anchor_labels = batch["label"].to_numpy(zero_copy_only=False)[:, None]
            band_bounds = arrays.lengths_to_bounds(
                batch["bands"].value_lengths().to_numpy()
            )
            band_to_anchor = arrays.element_row_indices(band_bounds)
            limits = [bands.field(name).to_numpy() for name in ("low", "high")]
            top_k = BandSearch(
                arrays.binary_to_matrix(batch["packed"], storage_dtype),
                band_to_anchor,
                *limits,
                k,
            )
            for row_slice in _iter_growing_slices(len(rows)):
                eligible = (anchor_labels == row_labels[row_slice]) == same_label
                eligible &= anchor_ids[:, None] != row_ids[row_slice]
                top_k.offer(
                    row_slice.start,
                    row_vectors[row_slice],
                    codes.take(row_slice),
                    eligible,
                )
            results.append(
                output_schema.batch(
                    anchor_id=anchor_ids[band_to_anchor[top_k.band]],
                    band=top_k.band - band_bounds[band_to_anchor[top_k.band]],
                    vec_id=row_ids[top_k.row],
                    score=top_k.score,
                )
            )
        return output_schema.table(results)

    return search_tile


def prepare_labelled_vectors(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Return ``vec_id``, ``label`` and an integer ``vector`` quantized as ``floor(scale * x)``.

    Rows with a null id, label or embedding are dropped, as are those with a null or non-finite
    component. Rows are deduplicated by id, keeping the smallest label and then the smallest vector.
    """
    is_valid = isnotnull("vec_id") & isnotnull("label") & vectors.is_finite("embedding")
    row = struct("label", vectors.quantize_vector("embedding", scale).alias("vector"))
    by_id = embeddings.where(is_valid).groupBy(
        col("vec_id").cast("long").alias("vec_id")
    )
    return by_id.agg(F.min(row).alias("row")).select("vec_id", "row.*")


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    mining: MiningConfig = MiningConfig(),
    scale: int = 256,
    tile_rows: int = 1 << 15,
) -> DataFrame:
    """Find the hardest negatives within the score band of each anchor-positive pair.

    ``embeddings`` has ``vec_id``, ``label`` and ``embedding``; ``is_anchor`` may reference the first
    two. A score is the inner product of two vectors from ``prepare_labelled_vectors``, which
    documents null and duplicate handling. An anchor's positives are the highest-scoring other rows
    with the same label. Returns ``anchor_id``, ``positive_id``, ``rank`` (1-based), ``negative_id``
    and both scores.

    Ties go to the smaller id, and if fewer rows qualify than requested, all are returned. A positive
    with a negative score has no band, unless both percentages are equal. Shorter vectors are
    zero-padded, other columns are ignored, and empty input gives empty output. A score that
    overflows 64 bits raises an error. No task holds much more than ``tile_rows`` anchors and
    ``tile_rows`` rows.
    """
    rows = written(
        prepare_labelled_vectors(embeddings, scale).withColumn("is_anchor", is_anchor)
    )
    encoded = EncodedVectorTable(rows, tile_rows)
    anchors = encoded.rows.where("is_anchor").select("vec_id", "label", "packed")

    unbounded_band = struct(
        lit(vectors.LOWEST).alias("low"), lit(vectors.HIGHEST).alias("high")
    )
    unbounded_anchors = written(anchors.withColumn("bands", array(unbounded_band)))
    percent_sql = "CAST(score AS decimal(20)) * {} / 100"
    band = struct(
        col("vec_id").alias("positive_id"),
        col("score").alias("positive_score"),
        ceil(expr(percent_sql.format(mining.low_percent))).cast("long").alias("low"),
        floor(expr(percent_sql.format(mining.high_percent))).cast("long").alias("high"),
    )
    bands = (
        encoded.best_of_own_label(unbounded_anchors, mining.positives)
        .select(col("anchor_id").alias("vec_id"), band.alias("band"))
        .where("band.low <= band.high")
        .groupBy("vec_id")
        .agg(sort_array(collect_list("band")).alias("bands"))
    )
    anchors_with_bands = written(anchors.join(bands, "vec_id"))
    positive_pairs = anchors_with_bands.selectExpr(
        "vec_id AS anchor_id", "posexplode(bands) AS (band, pair)"
    )
    negatives = encoded.best_of_other_labels(anchors_with_bands, mining.negatives)
    return negatives.join(positive_pairs, ["anchor_id", "band"]).selectExpr(
        "anchor_id",
        "pair.positive_id",
        "rank",
        "vec_id AS negative_id",
        "pair.positive_score",
        "score AS negative_score",
    )
