"""Hourly grid operators: horizon expansion, gap detection and resampling."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    isnotnull,
    lit,
    negative,
    sequence,
    when,
)

from hourcast.functions.clock import (
    hour_start,
    hours_between,
    timestamp_ntz_literal,
    is_on_the_hour,
    add_hours,
)
from hourcast.operators.skew import get_compute_partition_count
from hourcast.operators.timeline import Timeline
from hourcast.operators.windows import with_lags

# Gaps are expanded in chunks of this many hours so an outlier timestamp cannot create a huge array.
_GAP_CHUNK_HOURS = 10_000


def explode_horizon(df: DataFrame, horizon: Column | int) -> DataFrame:
    """Explode each row over ``step`` 1 to ``horizon``, with ``ts`` = ``origin`` + ``step`` hours."""
    exploded_df = df.withColumn("step", explode(sequence(lit(1), lit(horizon))))
    return exploded_df.withColumn("ts", add_hours("origin", "step"))


def with_future_hours(
    df: DataFrame, timeline: Timeline, horizon: int, origin: datetime | None = None
) -> DataFrame:
    """Append ``horizon`` null-valued hourly rows to each series, after ``origin`` or its last row.

    ``step`` is 0 for existing rows and the hour offset for new ones. New rows are generated by
    exploding the last row, which scans the input once and preserves its partitioning.
    """
    value_cols = [name for name in df.columns if name not in (*timeline.keys, "ts")]
    steps = expr(f"explode(if(ts = _last_ts, sequence(0, {horizon}), array(0)))")
    is_existing = expr("step = 0")
    start = timestamp_ntz_literal(origin) if origin else hour_start("ts")
    new_ts = when(is_existing, col("ts")).otherwise(add_hours(start, "step"))
    return (
        timeline.with_totals(df, {"_last_ts": F.max("ts")})
        .withColumn("step", steps)
        .withColumns(
            {
                "ts": new_ts,
                **{name: when(is_existing, col(name)) for name in value_cols},
            }
        )
        .drop("_last_ts")
    )


def find_gaps(df: DataFrame, timeline: Timeline, value_col: str) -> DataFrame:
    """Return the ranges of missing or null hours between consecutive non-null hourly values.

    ``n_null_rows`` counts the hours in a gap that have a row with a null value.
    """
    hourly_df = timeline.numbered(df.where(is_on_the_hour("ts")))
    lagged_df = with_lags(
        hourly_df.where(isnotnull(value_col)), timeline, ["ts", "row_idx"], [1]
    )
    return lagged_df.select(
        *timeline.keys,
        add_hours("lag_1_ts", 1).alias("gap_start"),
        add_hours("ts", -1).alias("gap_end"),
        (hours_between("lag_1_ts", "ts") - 1).alias("n_hours"),
        expr("row_idx - lag_1_row_idx - 1 AS n_null_rows"),
    ).where("n_hours > 0")


def forward_fill_with_source(
    df: DataFrame, timeline: Timeline, value_col: str
) -> DataFrame:
    """Forward-fill ``value_col`` and add ``source_ts``, the timestamp each value came from."""
    with_source_df = df.withColumn("source_ts", when(isnotnull(value_col), col("ts")))
    return timeline.filled(with_source_df, [value_col, "source_ts"])


def resample_hourly(
    df: DataFrame, timeline: Timeline, value_col: str, repartition_gaps: bool = False
) -> DataFrame:
    """Resample each series to one row per hour from its first to its last, forward-filling values.

    ``repartition_gaps`` adds a shuffle to distribute very long gaps across many tasks.
    """
    filled_df = forward_fill_with_source(
        df.where(is_on_the_hour("ts")), timeline, value_col
    )
    fill_cols = [value_col, "source_ts"]
    missing_hours = coalesce(hours_between("lag_1_ts", "ts") - 1, lit(0))
    chunk_offsets = (
        f"sequence(_piece, least(_piece + {_GAP_CHUNK_HOURS - 1}, _missing))"
    )
    chunks_df = (
        with_lags(filled_df, timeline, ["ts", *fill_cols], [1])
        .withColumn("_missing", missing_hours)
        .withColumn(
            "_piece", expr(f"explode(sequence(0, _missing, {_GAP_CHUNK_HOURS}))")
        )
    )
    if repartition_gaps:
        chunks_df = chunks_df.repartition(
            get_compute_partition_count(df.sparkSession), *timeline.keys, "ts", "_piece"
        )
    return chunks_df.withColumn("_back", expr(f"explode({chunk_offsets})")).select(
        *timeline.keys,
        add_hours("ts", negative("_back")).alias("ts"),
        *[
            expr(f"if(_back = 0, `{name}`, `lag_1_{name}`) AS `{name}`")
            for name in fill_cols
        ],
    )
