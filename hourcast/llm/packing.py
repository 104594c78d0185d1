"""Best-fit packing of documents into training sequences, splitting only those that exceed capacity."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    coalesce,
    col,
    collect_list,
    count,
    floor,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
)

from hourcast.llm import arrays, bins, tasks
from hourcast.llm.tokenizer import Encoder, read_definition
from hourcast.workspace import written


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``, which holds little-endian
    unsigned 32-bit integers. A null or empty text gives one piece containing only ``end_id``. Every
    input row is encoded, including duplicates and rows with a null id. Other columns are ignored.
    """
    spark = docs.sparkSession
    tokenizer_definition = spark.sparkContext.broadcast(read_definition(tokenizer_path))
    schema = tasks.OutputSchema(
        "doc_id long, piece int, start long, length long, ids binary"
    )

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in batches:
            encoder = encoder or Encoder(tokenizer_definition.value)
            ids, bounds = encoder.encode(batch["text"])
            ids = np.insert(ids, bounds[1:], end_id)
            token_counts = np.diff(bounds) + 1
            piece_counts = -(-token_counts // capacity)
            row_indices = arrays.element_row_indices(
                arrays.lengths_to_bounds(piece_counts)
            )
            piece_indices = arrays.concat_ranges(
                np.zeros_like(piece_counts), piece_counts
            )
            lengths = np.minimum(
                token_counts[row_indices] - piece_indices * capacity, capacity
            )
            yield schema.batch(
                doc_id=batch["doc_id"].take(row_indices),
                piece=piece_indices,
                start=piece_indices * capacity,
                length=lengths,
                ids=arrays.to_binary_column(
                    ids.astype("<u4", copy=False), arrays.lengths_to_bounds(lengths)
                ),
            )

    return docs.select("doc_id", tasks.sanitized_text().alias("text")).mapInArrow(
        tokenize_and_split, schema.fields
    )


def pack_pieces(
    pieces: DataFrame, capacity: int, pieces_per_group: int = 20_000
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and a contiguous ``offset``, aiming for the fewest sequences.

    ``pieces`` needs ``doc_id``, ``piece`` and ``length``; other columns are passed through, except
    that existing ``sequence_id`` and ``offset`` columns are replaced. Pieces are hash-partitioned
    into groups that each mirror the overall length distribution, and only lengths are shuffled to
    the task that packs a group. Partitioning therefore costs about one extra sequence per group, and
    the result does not depend on the cluster.

    Duplicate rows are packed separately, and a null length counts as 0. A length that is negative
    or above ``capacity`` is an error. Empty input gives empty output.
    """
    row_id_column = tasks.temp_column_name()
    pieces = written(
        pieces.drop("sequence_id", "offset").withColumn(
            row_id_column, monotonically_increasing_id()
        )
    )
    n_groups = tasks.num_chunks(pieces.count(), pieces_per_group)
    bucketed = pieces.select(
        col(row_id_column).alias("row"),
        coalesce("length", lit(0)).alias("length"),
        xxhash64("doc_id", "piece").alias("lot"),
    ).withColumn("group", pmod("lot", lit(n_groups)))

    # Only a heavily duplicated id can skew a group. Salt such groups by row id to split them.
    skewed_groups = (
        bucketed.groupBy("group")
        .agg(floor(count("*") / pieces_per_group).alias("parts"))
        .where(col("parts") > 1)
    )
    salt = coalesce(pmod(xxhash64("row"), col("parts")), lit(0))
    bucketed = bucketed.join(
        tasks.broadcast_if_small(skewed_groups, n_groups), "group", "left"
    ).select("row", "length", "lot", (col("group") + salt * n_groups).alias("group"))
    schema = tasks.OutputSchema("row long, sequence_id long, offset long")

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by(
            [("lot", "ascending"), ("length", "ascending"), ("row", "ascending")]
        )
        lengths = group["length"].to_pylist()
        if not 0 <= min(lengths) <= max(lengths) <= capacity:
            raise ValueError(f"piece lengths must lie between 0 and {capacity}")
        packed_bins = bins.improve_packing(
            bins.best_fit_decreasing(lengths, capacity), lengths, capacity
        )
        items = np.concatenate(packed_bins)
        bounds = arrays.lengths_to_bounds(list(map(len, packed_bins)))
        token_offsets = arrays.lengths_to_bounds(np.take(lengths, items))
        bin_indices = arrays.element_row_indices(bounds)
        batch = schema.batch(
            row=group["row"].to_numpy()[items],
            sequence_id=(group["group"][0].as_py() << 32) + bin_indices,
            offset=token_offsets[:-1] - token_offsets[bounds[bin_indices]],
        )
        return schema.table([batch])

    assignments = (
        bucketed.repartition(
            tasks.num_shuffle_partitions(pieces.sparkSession, n_groups // 8), "group"
        )
        .groupBy("group")
        .applyInArrow(pack_group, schema.fields)
    )
    return pieces.join(
        assignments.withColumnRenamed("row", row_id_column), row_id_column
    ).drop(row_id_column)


def build_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Build training rows of concatenated ids and document offsets from packed ``tokenize_into_pieces`` output."""
    sorted_pieces = array_sort(collect_list(struct("offset", "doc_id", "ids")))
    grouped = packed_pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), sorted_pieces.alias("members")
    )
    return grouped.select(
        "sequence_id",
        "length",
        col("members.doc_id").alias("doc_ids"),
        col("members.offset").alias("offsets"),
        tasks.concat_binary(col("members.ids")).alias("ids"),
    )
