"""Spark helpers shared by the operators: Arrow batches, task sizing, broadcasts and skewed keys."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Mapping
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    from_json,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hourcast.llm.arrays import iter_text_blocks

BROADCAST_SETTING = "spark.hourcast.maxBroadcastBytes"
_DEFAULT_BROADCAST_BYTES = 16 << 20
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_DEFAULT_BATCH_BYTES = 8 << 20

# One in this many ids is sampled to detect hot keys. This only affects salting, never results.
SAMPLING_INTERVAL = 64


class OutputSchema:
    """The output schema of a Python UDF, in both Spark and Arrow form."""

    def __init__(self, fields: str | StructType):
        self.fields = StructType.fromDDL(fields) if isinstance(fields, str) else fields
        self.arrow = to_arrow_schema(self.fields)

    def batch(self, **columns: Any) -> pa.RecordBatch:
        return pa.record_batch({name: columns[name] for name in self.arrow.names}).cast(
            self.arrow
        )

    def table(self, batches: list[pa.RecordBatch]) -> pa.Table:
        return pa.Table.from_batches(batches, self.arrow)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to a few megabytes, unless the session already sets a limit.

    Call this from a job's entry point. The operators never modify the session configuration.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _DEFAULT_BATCH_BYTES)


def temp_column_name() -> str:
    """Return a unique column name that will not collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, replacing any with the same names.

    Exploding a one-element array stops Catalyst from duplicating the expression in later filters.
    """
    temp_col = temp_column_name()
    df = df.withColumn(temp_col, explode(array(struct_col)))
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({field: col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def with_text_metrics(
    docs: DataFrame,
    metrics_fn: Callable[[pa.Array], Mapping[str, Any]],
    fields: str,
    text: Column | str = "text",
) -> DataFrame:
    """Add the columns that ``metrics_fn`` computes for each block of texts, without a shuffle."""
    schema = OutputSchema(fields)

    @arrow_udf(schema.fields)
    def compute_metrics(texts: pa.Array) -> pa.Array:
        batches = [
            schema.batch(**metrics_fn(block)) for block in iter_text_blocks(texts)
        ]
        return pa.concat_batches(batches).to_struct_array()

    return with_struct_fields(docs, compute_metrics(text))


def sanitized_text() -> Column:
    """Return the ``text`` column with null as empty and malformed UTF-8 replaced by U+FFFD."""
    return make_valid_utf8(coalesce("text", lit("")))


def concat_binary(chunks: Column) -> Column:
    """Concatenate an array of binary values in linear time. The casts preserve all bytes."""
    return array_join(chunks.cast("array<string>"), "").cast("binary")


def named(value: Column, body: Callable[[Column], Column]) -> Column:
    """Let-bind ``value``: evaluate it once, however often ``body`` uses it, even inside a lambda."""
    return aggregate(array(), value, lambda acc, _: acc, lambda bound: body(bound))


def large_literal(values: list, data_type: str) -> Column:
    """Encode a large constant as a single expression, which the optimizer folds into a literal."""
    return from_json(lit(json.dumps(values, separators=(",", ":"))), data_type)


def total_text_bytes(docs: DataFrame, row_overhead: int = 0) -> int:
    """Return the total size of all texts in bytes, plus ``row_overhead`` bytes per row."""
    size = coalesce(octet_length("text"), lit(0)).cast("long") + row_overhead
    return docs.agg(F.sum(size)).first()[0] or 0


def num_chunks(total: int, chunk_size: int) -> int:
    """Return ``total / chunk_size`` rounded up, with a minimum of one."""
    return max(1, -(-total // chunk_size))


def num_shuffle_partitions(spark: SparkSession, min_partitions: int) -> int:
    """Return the session's shuffle partition count, or ``min_partitions`` if that is larger."""
    return max(min_partitions, int(spark.conf.get("spark.sql.shuffle.partitions")))


def fits_in_broadcast(spark: SparkSession, n_rows: int, row_bytes: int) -> bool:
    return n_rows * row_bytes <= int(
        spark.conf.get(BROADCAST_SETTING, str(_DEFAULT_BROADCAST_BYTES))
    )


def broadcast_if_small(df: DataFrame, n_rows: int, row_bytes: int = 32) -> DataFrame:
    """Add a broadcast hint if ``n_rows`` fixed-width rows fit within the broadcast size limit."""
    return (
        broadcast(df) if fits_in_broadcast(df.sparkSession, n_rows, row_bytes) else df
    )


def salted_join(
    df: DataFrame, lookup: DataFrame, key: str, id_col: str, how: str
) -> DataFrame:
    """Join on a potentially skewed ``key``, replicating each ``lookup`` row once per salt."""
    salt = pmod(xxhash64(id_col), lit(num_shuffle_partitions(df.sparkSession, 1)))
    salted = df.withColumn("salt", salt)
    replicated = salted.select(key, "salt").distinct().join(lookup, key)
    return salted.join(replicated, [key, "salt"], how).drop("salt")


def is_sampled(id_col: str) -> Column:
    return pmod(xxhash64(id_col, lit("scouted")), lit(SAMPLING_INTERVAL)) == 0


def estimate_num_splits(sample_count: Column, split_size: int) -> Column:
    """Estimate how many splits of ``split_size`` rows a key needs, from its count in the sample."""
    return ceil(sample_count * SAMPLING_INTERVAL / split_size).cast("int")


def filter_duplicate_key_candidates(
    df: DataFrame, id_col: str, hot_keys: DataFrame, n_partitions: int
) -> DataFrame:
    """Keep the rows whose ``key`` may be duplicated, using a single skew-resistant shuffle.

    ``hot_keys`` is a materialized table with the number of ``salts`` for each frequent key. The
    result includes its columns and ``first_member``, the minimum ``id_col`` per key and salt.
    """
    salt = pmod(xxhash64(id_col), col("salts"))
    key_window = Window.partitionBy("key", "salt")
    return (
        df.join(broadcast_if_small(hot_keys, hot_keys.count()), "key", "left")
        .withColumn("salt", salt)
        .repartition(n_partitions, "key", "salt")
        .withColumns(
            {
                "peers": count("*").over(key_window),
                "first_member": F.min(id_col).over(key_window),
            }
        )
        .where((col("peers") > 1) | col("salt").isNotNull())
        .drop("peers", "salt")
    )
