"""Multi-table unions and a bitmap pre-filter for joins."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    call_function,
    expr,
    get,
    lit,
    pmod,
    shiftright,
    to_date,
    xxhash64,
)

# Words are 64 bits, so this caps a bitmap at 8 MB.
_MAX_BITMAP_WORDS = 2**20
_ROWS_PER_WORD = 8


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates. Missing columns are filled with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(dfs: Mapping[object, DataFrame], label_col: str) -> DataFrame:
    """Union DataFrames, recording each row's source key in ``label_col``."""
    return union_all(
        df.select(lit(key).alias(label_col), "*") for key, df in dfs.items()
    )


def build_bitmap_filter(keys_df: DataFrame, keys: Sequence[str]) -> Column:
    """Return a predicate matching rows whose keys occur in ``keys_df``, with some false positives.

    Keys are hashed into a bitmap of bounded size, so a large table can be filtered during the scan
    and only the remaining rows shuffled for an exact join. Key types must match on both sides.
    Timestamp keys are hashed by date, since they typically arrive in whole-day runs.
    """
    n_words = min(keys_df.count() // _ROWS_PER_WORD + 1, _MAX_BITMAP_WORDS)
    dtypes = dict(keys_df.dtypes)
    key_hash = xxhash64(
        *[to_date(key) if dtypes[key] == "timestamp_ntz" else key for key in keys]
    )
    word_idx = pmod(shiftright(key_hash, 6), lit(n_words)).cast("int")
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
    zeros_df = keys_df.sparkSession.range(n_words).selectExpr(
        "int(id) AS word", "0L AS bits"
    )
    words_df = (
        zeros_df.union(keys_df.select(word_idx, bit_mask))
        .groupBy("word")
        .agg(expr("bit_or(bits) bits"))
    )
    bitmap = words_df.selectExpr(
        "sort_array(collect_list(struct(word, bits))).bits"
    ).scalar()
    return get(bitmap, word_idx).bitwiseAND(bit_mask) != 0
