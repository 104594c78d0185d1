"""Low-cost skew detection, partition sizing and salted joins."""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, pmod, sequence, when, xxhash64

from hourcast.workspace import is_local

GROUP_LIMIT_SETTING = "spark.hourcast.maxRowsPerGroup"
DEFAULT_GROUP_LIMIT = 2_000_000

# Keys with fewer rows than this never cause stragglers, however small the table.
_MIN_HOT_KEY_ROWS = 50_000

# Expected number of sampled rows for a key at the size threshold.
_SAMPLE_ROWS_PER_GROUP = 400

# Hot keys are inlined as literals in the query plan, so their number is capped.
_MAX_HOT_KEYS = 1000

_MAX_TASKS_PER_CORE = 50

# Each sort in a chain of windows buffers the task's rows; this many use a few hundred MB in total.
_SORTED_ROWS = 1_000_000

# Minimum matches per join key before salting, and the number of buckets a salted key is split into.
_MAX_MATCHES_PER_KEY = 200
_SALT_BUCKETS = 64


def get_group_limit(spark: SparkSession) -> int:
    """Return the maximum number of rows per key that a single task should sort."""
    return int(spark.conf.get(GROUP_LIMIT_SETTING, str(DEFAULT_GROUP_LIMIT)))


def get_block_size(spark: SparkSession) -> int:
    """Return the rows per block used to split a key that exceeds the group limit."""
    return max(get_group_limit(spark) // 20, 1)


def get_compute_partition_count(spark: SparkSession) -> int:
    """Return the partition count for a compute-bound stage that must not be coalesced by size."""
    n_cores = spark.sparkContext.defaultParallelism
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return n_cores if is_local(spark) else max(n_cores, shuffle_partitions)


def get_partition_count_for_rows(
    spark: SparkSession, n_rows: int, rows_per_task: int
) -> int:
    """Return a partition count targeting ``rows_per_task``, capped to limit scheduler overhead."""
    max_partitions = _MAX_TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    return min(ceil(n_rows / rows_per_task), max_partitions)


def get_sort_partition_count(spark: SparkSession, n_rows: int) -> int:
    """Return a partition count that uses all cores and lets chained windows sort without spilling.

    Each task runs for seconds, so the count needs no cap and the partition size stays bounded.
    """
    return max(spark.sparkContext.defaultParallelism, ceil(n_rows / _SORTED_ROWS))


def find_large_groups(
    rows: DataFrame, keys: Sequence[Column | str], size: int
) -> DataFrame:
    """Return the keys with more than about ``size`` rows, estimated from a sample.

    The estimate is only used to choose between equivalent plans, so it need not be exact.
    """
    fraction = min(1.0, _SAMPLE_ROWS_PER_GROUP / size)
    sample_df = rows.select(*keys).sample(fraction, seed=0)
    counts_df = sample_df.groupBy([sample_df[i] for i in range(len(keys))]).count()
    return counts_df.where(col("count") > size * fraction).drop("count")


def hot_keys(rows: DataFrame, key: str) -> list[object] | None:
    """Return the values that would skew a shuffle on ``key``, or ``None`` if there are too many."""
    spark = rows.sparkSession
    n_rows = rows.count()
    target_task_rows = n_rows // (2 * spark.sparkContext.defaultParallelism)
    threshold = min(max(target_task_rows, _MIN_HOT_KEY_ROWS), get_group_limit(spark))
    return collect_hot_keys(rows, key, threshold) if n_rows > threshold else []


def collect_hot_keys(rows: DataFrame, key: str, size: int) -> list[object] | None:
    """Collect the keys with more than about ``size`` rows, or ``None`` if too many to inline."""
    large_groups = find_large_groups(rows, [key], size).take(_MAX_HOT_KEYS + 1)
    return (
        [row[0] for row in large_groups] if len(large_groups) <= _MAX_HOT_KEYS else None
    )


def leaves_cores_idle(rows: DataFrame) -> bool:
    """Return whether the input has so few file splits that it is worth shuffling first."""
    return (
        rows.rdd.getNumPartitions() * 4
        <= rows.sparkSession.sparkContext.defaultParallelism
    )


def salted_join(
    rows: DataFrame, right_df: DataFrame, keys: Sequence[str], spread_by: str
) -> DataFrame:
    """Inner-join ``rows`` to ``right_df``, salting join keys with a high fan-out.

    Adaptive query execution detects skew in a join's input, so it misses skew caused by fan-out.
    For hot keys, ``rows`` is salted by ``spread_by`` and ``right_df`` is replicated for each salt.
    A hot key must account for at least 0.1% of ``right_df``, which bounds the number of hot keys.
    """
    threshold = max(_MAX_MATCHES_PER_KEY, right_df.count() // _MAX_HOT_KEYS)
    key_hash = xxhash64(*keys)
    hot_hashes = [
        row[0]
        for row in find_large_groups(right_df, keys, threshold)
        .select(key_hash)
        .collect()
    ]
    if not hot_hashes:
        return rows.join(right_df, list(keys))
    n_salts = when(key_hash.isin(hot_hashes), _SALT_BUCKETS).otherwise(1)
    salted_df = rows.withColumn("_salt", pmod(F.hash(spread_by), n_salts))
    replicated_df = right_df.withColumn("_salt", explode(sequence(lit(0), n_salts - 1)))
    return salted_df.join(replicated_df, [*keys, "_salt"]).drop("_salt")
