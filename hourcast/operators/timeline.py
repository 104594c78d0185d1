"""Per-series row ordering and the four window primitives that all ordered operators build on.

An hourly series has 8,760 rows a year, so one window partition per series is usually the best plan:
a single shuffle serves a whole chain of operators. ``SlicedTimeline`` gives the same results
without loading a full series into one task. ``build_timeline`` detects oversized series and slices
only those.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    coalesce,
    col,
    count,
    desc,
    expr,
    isnotnull,
    last,
    max_by,
    min_by,
    row_number,
    struct,
    when,
)

from hourcast.operators.skew import get_block_size, get_group_limit, collect_hot_keys
from hourcast.workspace import written

WindowColumns = Callable[[WindowSpec], Mapping[str, Column]]


@dataclass(frozen=True)
class Timeline:
    """Window operations on series partitioned by non-null ``keys`` and sorted by ``order``.

    The ``order`` columns must be unique within each series.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...] = ("ts",)
    backward: bool = False

    def reversed(self) -> Timeline:
        """Return a timeline with the opposite sort order, turning lookbacks into lookaheads."""
        return replace(self, backward=not self.backward)

    def numbered(self, df: DataFrame) -> DataFrame:
        """Add ``row_idx``, each row's zero-based position in its series."""
        return df.withColumn(
            "row_idx", row_number().over(self._window()).cast("bigint") - 1
        )

    def with_totals(self, df: DataFrame, aggregates: Mapping[str, Column]) -> DataFrame:
        """Add series-level aggregates to every row."""
        series_window = Window.partitionBy(*self.keys)
        return df.withColumns(
            {name: agg.over(series_window) for name, agg in aggregates.items()}
        )

    def looking_back(
        self, df: DataFrame, lookback: int, build_columns: WindowColumns
    ) -> DataFrame:
        """Add window columns that read at most ``lookback`` preceding rows."""
        return df.withColumns(dict(build_columns(self._window())))

    def filled(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Forward-fill nulls with no limit on gap length. Leading nulls remain null."""
        running_window = self._window().rowsBetween(Window.unboundedPreceding, 0)
        return df.withColumns(
            {name: last(name, True).over(running_window) for name in columns}
        )

    def _sorted(self, columns: Sequence[str]) -> list[Column | str]:
        return [desc(name) if self.backward else name for name in columns]

    def _window(self, *extra_keys: str) -> WindowSpec:
        return Window.partitionBy(*self.keys, *extra_keys).orderBy(
            *self._sorted(self.order)
        )


@dataclass(frozen=True)
class SlicedTimeline(Timeline):
    """A timeline that distributes each series across multiple tasks.

    ``slice_of`` is a SQL expression that splits a series into short contiguous slices; a day has at
    most 86,400 timestamps at second precision. Slices are processed independently, and cross-slice
    state comes from a summary with one row per series and slice. Building the summary requires a
    second pass over the input, so the input is materialized first.
    """

    slice_of: str = "date(ts)"

    def numbered(self, df: DataFrame) -> DataFrame:
        row_idx = col("_offset") + row_number().over(self._window("_slice")) - 1
        return (
            self._located(df)
            .withColumn("row_idx", row_idx)
            .drop("_slice", "_offset", "_end")
        )

    def with_totals(self, df: DataFrame, aggregates: Mapping[str, Column]) -> DataFrame:
        materialized_df = written(df)
        agg_exprs = [agg.alias(name) for name, agg in aggregates.items()]
        summary_df = written(materialized_df.groupBy(*self.keys).agg(*agg_exprs))
        return materialized_df.join(summary_df, list(self.keys)).select(
            *df.columns, *aggregates
        )

    def looking_back(
        self, df: DataFrame, lookback: int, build_columns: WindowColumns
    ) -> DataFrame:
        """Evaluate windows per block of slices, replicating earlier slices within ``lookback``."""
        block_size = max(get_block_size(df.sparkSession), lookback)
        owner_block_sql = f"_offset DIV {block_size}"
        block_ids = expr(
            f"explode(sequence({owner_block_sql}, (_end + {lookback} - 1) DIV {block_size}))"
        )
        return (
            self._located(df)
            .withColumn("_block", block_ids)
            .withColumns(dict(build_columns(self._window("_block"))))
            .where(f"_block = {owner_block_sql}")
            .drop("_slice", "_offset", "_end", "_block")
        )

    def filled(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        last_by = min_by if self.backward else max_by
        slice_last_values = [
            last_by(name, when(isnotnull(name), struct(*self.order))).alias(name)
            for name in columns
        ]
        preceding_slices = self._slices().rowsBetween(Window.unboundedPreceding, -1)
        carried_values = struct(
            [last(name, True).over(preceding_slices).alias(name) for name in columns]
        )
        running_window = self._window("_slice").rowsBetween(
            Window.unboundedPreceding, 0
        )
        fill_exprs = {
            name: coalesce(last(name, True).over(running_window), col("_carried")[name])
            for name in columns
        }
        joined_df = self._summarised(
            df, slice_last_values, {"_carried": carried_values}
        )
        return joined_df.withColumns(fill_exprs).drop("_slice", "_carried")

    def _slices(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(*self._sorted(["_slice"]))

    def _located(self, df: DataFrame) -> DataFrame:
        """Add the start and end offsets of each row's slice within its series."""
        end_offset = F.sum("_size").over(self._slices())
        offset_exprs = {"_offset": end_offset - col("_size"), "_end": end_offset}
        return self._summarised(df, [count("*").alias("_size")], offset_exprs)

    def _summarised(
        self,
        df: DataFrame,
        slice_aggs: Sequence[Column],
        cross_slice_exprs: Mapping[str, Column],
    ) -> DataFrame:
        """Aggregate each slice, evaluate ``cross_slice_exprs`` on the result and join them back."""
        join_keys = [*self.keys, "_slice"]
        sliced_df = written(df).withColumn("_slice", expr(self.slice_of))
        summary_df = (
            sliced_df.groupBy(join_keys)
            .agg(*slice_aggs)
            .withColumns(dict(cross_slice_exprs))
        )
        joined_df = sliced_df.join(
            written(summary_df.select(*join_keys, *cross_slice_exprs)), join_keys
        )
        return joined_df.select(*sliced_df.columns, *cross_slice_exprs)


@dataclass(frozen=True)
class MixedTimeline(Timeline):
    """A single-key timeline that slices series in ``long_keys`` and uses plain windows otherwise."""

    long_keys: tuple[object, ...] = ()

    def numbered(self, df: DataFrame) -> DataFrame:
        return self._each(df, lambda timeline, subset_df: timeline.numbered(subset_df))

    def with_totals(self, df: DataFrame, aggregates: Mapping[str, Column]) -> DataFrame:
        return self._each(
            df, lambda timeline, subset_df: timeline.with_totals(subset_df, aggregates)
        )

    def looking_back(
        self, df: DataFrame, lookback: int, build_columns: WindowColumns
    ) -> DataFrame:
        return self._each(
            df,
            lambda timeline, subset_df: timeline.looking_back(
                subset_df, lookback, build_columns
            ),
        )

    def filled(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        return self._each(
            df, lambda timeline, subset_df: timeline.filled(subset_df, columns)
        )

    def _each(
        self, df: DataFrame, transform: Callable[[Timeline, DataFrame], DataFrame]
    ) -> DataFrame:
        """Apply ``transform`` to short and long series separately and union the results.

        Filtering the sliced output again lets the optimizer prune it from the next operation's
        short-series branch.
        """
        is_long = col(*self.keys).isin(*self.long_keys)
        timeline_args = (self.keys, self.order)
        short_df = transform(
            Timeline(*timeline_args, self.backward), df.where(~is_long)
        )
        long_df = transform(
            SlicedTimeline(*timeline_args, self.backward), df.where(is_long)
        )
        return short_df.unionByName(long_df.where(is_long))


def build_timeline(
    source_df: DataFrame, key: str, time_col: Column | str = "ts"
) -> Timeline:
    """Build a timeline for ``source_df``, slicing any series that may exceed the group limit.

    The number of distinct timestamps is an upper bound on series length. It is only computed if the
    total row count, available from Parquet footers without a scan, exceeds the limit.
    """
    limit = get_group_limit(source_df.sparkSession)
    within_limit = (
        source_df.count() <= limit
        or source_df.agg(approx_count_distinct(time_col)).first()[0] <= limit
    )
    if within_limit:
        return Timeline((key,))
    long_keys = (
        collect_hot_keys(source_df, key, limit) if key in source_df.columns else None
    )
    if long_keys is None:
        return SlicedTimeline((key,))
    return (
        MixedTimeline((key,), long_keys=tuple(long_keys))
        if long_keys
        else Timeline((key,))
    )
