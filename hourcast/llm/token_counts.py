"""Count tokens in flat, unindexed token files by scanning for the separator id."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    every,
    explode,
    expr,
    lit,
    posexplode,
    sequence,
    substring,
)

from hourcast.llm import tasks
from hourcast.workspace import written

_BLOCKS_PER_TASK = 16


def list_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``path`` (a URI), size (``n_bytes``) and ``content`` of each non-empty file.

    A file is only opened if its ``content`` is used.
    """
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    )
    return files.selectExpr(
        "_metadata.file_path AS path", "length AS n_bytes", "content"
    )


def _read_range(path: str, start: int, size: int) -> bytes:
    filesystem, file_path = FileSystem.from_uri(path)
    with filesystem.open_input_file(file_path) as file:
        return file.read_at(size, start)


def compute_document_lengths(
    files: DataFrame,
    separator: int,
    dtype: str = "<u2",
    block_tokens: int = 1 << 22,
    whole_file_bytes: int = 128 << 20,
) -> DataFrame:
    """Locate every document in the files from ``list_token_files``, which are arrays of ``dtype``.

    Returns ``path``, ``doc_index`` (0-based per file), ``start`` (in tokens), ``n_tokens``
    (excluding the separator) and ``terminated`` (false for tokens after a file's last separator).

    Files are scanned block by block. A prefix scan over one summary row per block then gives each
    block the number of preceding documents and the start of the document that continues into it,
    so a document may span any number of blocks, and a file any number of tasks.

    Files of up to ``whole_file_bytes`` are read by Spark, from any file system it supports. Spark
    cannot split binary files, so the blocks of larger files use PyArrow range reads.

    Two consecutive separators delimit an empty document, and an empty file has no documents.
    Trailing bytes of an incomplete token, null rows, duplicate rows and other columns are ignored.
    """
    token_bytes = np.dtype(dtype).itemsize
    files = files.select(
        "path", "n_bytes", "content", expr(f"n_bytes div {token_bytes}").alias("size")
    )
    block_starts = sequence(lit(0), col("size") - 1, lit(block_tokens))
    blocks = files.where("path IS NOT NULL AND size > 0").withColumn(
        "first", explode(block_starts)
    )
    schema = tasks.OutputSchema("path string, size long, first long, ends array<long>")

    def find_document_ends(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, size, start, data in zip(*batch.to_pydict().values()):
                count = min(block_tokens, size - start)
                data = data or _read_range(
                    path, start * token_bytes, count * token_bytes
                )
                tokens = np.frombuffer(data, dtype, count)
                ends = start + np.flatnonzero(tokens == separator)
                if start + count == size and tokens[-1] != separator:
                    ends = np.append(ends, size)
                yield schema.batch(path=[path], size=[size], first=[start], ends=[ends])

    block_cols = ["path", "size", "first"]
    is_small = col("n_bytes") <= whole_file_bytes
    content = substring(
        "content",
        (col("first") * token_bytes + 1).cast("int"),
        block_tokens * token_bytes,
    )
    large_file_blocks = blocks.where(~is_small).select(
        *block_cols, lit(None).cast("binary")
    )
    n_tasks = tasks.num_chunks(large_file_blocks.count(), _BLOCKS_PER_TASK)
    small_file_blocks = blocks.where(is_small).select(*block_cols, content)
    blocks = small_file_blocks.union(
        large_file_blocks.repartition(n_tasks, *block_cols)
    )
    scanned = written(
        blocks.mapInArrow(find_document_ends, schema.fields).dropDuplicates(
            ["path", "first"]
        )
    )

    preceding_blocks = (
        Window.partitionBy("path")
        .orderBy("first")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    summaries = scanned.select(
        "path", "first", F.size("ends").alias("count"), array_max("ends").alias("last")
    )
    block_offsets = summaries.select(
        "path",
        "first",
        coalesce(F.sum("count").over(preceding_blocks), lit(0)).alias("count_before"),
        coalesce(F.max("last").over(preceding_blocks), lit(-1)).alias("end_before"),
    )
    previous_ends = F.slice(array_prepend("ends", col("end_before")), 1, F.size("ends"))
    documents = posexplode(
        arrays_zip(previous_ends.alias("previous"), col("ends").alias("end"))
    )
    return (
        scanned.join(block_offsets, ["path", "first"])
        .select("path", "size", "count_before", documents.alias("place", "document"))
        .select(
            "path",
            (col("count_before") + col("place")).alias("doc_index"),
            (col("document.previous") + 1).alias("start"),
            (col("document.end") - col("document.previous") - 1).alias("n_tokens"),
            (col("document.end") < col("size")).alias("terminated"),
        )
    )


def aggregate_by_file(lengths: DataFrame) -> DataFrame:
    """Aggregate the output of ``compute_document_lengths`` into document and token counts per file.

    ``terminated`` is true if the file ends with a separator.
    """
    return lengths.groupBy("path").agg(
        F.count("*").alias("n_documents"),
        F.sum("n_tokens").alias("n_tokens"),
        every("terminated").alias("terminated"),
    )
