"""Versioned records: deduplication, change detection, as-of joins and validity intervals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import col, equal_null, isnull, lag, last, max_by, struct

from hourcast.operators.timeline import Timeline


def get_latest_records(
    df: DataFrame,
    keys: Sequence[str],
    version_cols: Sequence[str],
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Deduplicate by key, taking ``columns`` (default: all) from the row with the highest version.

    This uses an aggregation, so duplicates of a hot key are combined map-side before the shuffle.
    """
    columns = columns or [name for name in df.columns if name not in keys]
    latest_record = max_by(struct(*columns), struct(*version_cols))
    return (
        df.groupBy(*keys).agg(latest_record.alias("_newest")).select(*keys, "_newest.*")
    )


def detect_changes(
    new_df: DataFrame, old_df: DataFrame, keys: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Return inserted and changed rows, labeled in ``outcome``. The comparison is null-safe."""
    return (
        new_df.join(
            old_df.select(*keys, struct(*value_cols).alias("_old")), list(keys), "left"
        )
        .where(~equal_null(struct(*value_cols), "_old"))
        .selectExpr(
            *keys, *value_cols, "if(_old IS NULL, 'inserted', 'changed') AS outcome"
        )
    )


def as_of_join(
    left_df: DataFrame,
    versions_df: DataFrame,
    keys: Sequence[str],
    as_of_col: str,
    known_at_col: str,
) -> DataFrame:
    """Join each left row to the latest version known at ``as_of_col``, or to nulls if none exists.

    Both sides are unioned and sorted per key, so the cost scales with the sum of their sizes rather
    than the product. ``versions_df`` must be unique per key and ``known_at_col``.
    """
    value_cols = [
        name for name in versions_df.columns if name not in (*keys, known_at_col)
    ]
    version_events_df = versions_df.select(
        *keys, col(known_at_col).alias(as_of_col), struct(*value_cols).alias("_version")
    )
    events_df = left_df.unionByName(version_events_df, allowMissingColumns=True)
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(as_of_col, "_is_ask")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        events_df.withColumn("_is_ask", isnull("_version"))
        .withColumn("_version", last("_version", True).over(running_window))
        .where("_is_ask")
        .select(*left_df.columns, "_version.*")
    )


def build_validity_intervals(
    reports_df: DataFrame, timeline: Timeline, value_col: str
) -> DataFrame:
    """Collapse runs of equal values into SCD Type 2 rows with ``valid_from`` and ``valid_to``.

    The timeline's first order column is the report timestamp. ``version_no`` starts at 1, and the
    last interval has a null ``valid_to``.
    """
    reported_at_col = timeline.order[0]

    def build_change_flag(window: WindowSpec) -> dict[str, Column]:
        is_first = lag(reported_at_col).over(window).isNull()
        return {
            "_is_change": is_first | ~equal_null(lag(value_col).over(window), value_col)
        }

    def build_valid_to(window: WindowSpec) -> dict[str, Column]:
        return {"valid_to": lag(reported_at_col).over(window)}

    changes_df = timeline.numbered(
        timeline.looking_back(reports_df, 1, build_change_flag).where("_is_change")
    )
    return (
        timeline.reversed()
        .looking_back(changes_df, 1, build_valid_to)
        .selectExpr(
            *timeline.keys,
            "int(row_idx + 1) AS version_no",
            value_col,
            f"{reported_at_col} AS valid_from",
            "valid_to",
        )
    )
