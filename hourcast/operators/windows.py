"""Lag, rolling and look-ahead features."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    stddev_samp,
    to_date,
    unix_date,
    when,
)

from hourcast.functions.clock import day_start, seconds_between
from hourcast.functions.numeric import mean_ignoring_nulls
from hourcast.operators.timeline import Timeline

_AGGREGATES = {"mean": avg, "std": stddev_samp, "max": F.max, "min": F.min}
_MAX_LAGGED_WIDTH = 24

# Output column, and its statistic and width.
_RollingSpecs = dict[str, tuple[str, int]]


def lag_name(column: str, lag: int) -> str:
    return f"lag_{lag}_{column}"


def lag_names(columns: Sequence[str], lags: Sequence[int]) -> tuple[str, ...]:
    return tuple(lag_name(column, lag) for column in columns for lag in lags)


def rolling_name(column: str, statistic: str, width: int, shift: int) -> str:
    return f"rolling_shift_{shift}_{statistic}_{width}_{column}"


def with_lags(
    rows: DataFrame, timeline: Timeline, columns: Sequence[str], lags: Sequence[int]
) -> DataFrame:
    """Add ``lag_<n>_<column>``, the value ``n`` rows earlier. A gap in time shifts the lags."""

    def lagged(window: WindowSpec) -> dict[str, Column]:
        return {
            lag_name(column, lag): F.lag(column, lag).over(window)
            for column in columns
            for lag in lags
        }

    return timeline.looking_back(rows, max(lags), lagged)


def with_rolling(
    rows: DataFrame,
    timeline: Timeline,
    columns: Sequence[str],
    widths: Sequence[int],
    statistics: Sequence[str],
    shift: int,
) -> DataFrame:
    """Add statistics of the ``width`` rows that end ``shift`` rows back, skipping nulls.

    ``statistics`` are any of mean, std, max and min. A sliding frame is aggregated anew for every
    row, so narrow windows are several times cheaper as arithmetic on lags that all widths share.
    """
    roll = (
        _rolling_from_lags
        if max(widths) <= _MAX_LAGGED_WIDTH
        else _rolling_from_window_frames
    )
    for column in columns:
        wanted = {
            rolling_name(column, statistic, width, shift): (statistic, width)
            for width in widths
            for statistic in statistics
        }
        rows = roll(rows, timeline, column, wanted, shift)
    return rows


def _rolling_from_window_frames(
    rows: DataFrame, timeline: Timeline, column: str, wanted: _RollingSpecs, shift: int
) -> DataFrame:
    def rolled(window: WindowSpec) -> dict[str, Column]:
        return {
            name: _AGGREGATES[statistic](column).over(
                window.rowsBetween(1 - shift - width, -shift)
            )
            for name, (statistic, width) in wanted.items()
        }

    widest = max(width for _, width in wanted.values())
    return timeline.looking_back(rows, shift + widest - 1, rolled)


def _rolling_from_lags(
    rows: DataFrame, timeline: Timeline, column: str, wanted: _RollingSpecs, shift: int
) -> DataFrame:
    widths = {width for _, width in wanted.values()}
    lags = range(shift, shift + max(widths))
    places = lag_names(["_rolled"], lags)
    means = {f"_mean_{width}": mean_ignoring_nulls(places[:width]) for width in widths}
    rolled = {
        name: expr(_statistic_expr(statistic, places[:width], f"_mean_{width}"))
        for name, (statistic, width) in wanted.items()
    }
    lagged = with_lags(
        rows.withColumn("_rolled", col(column)), timeline, ["_rolled"], lags
    )
    return (
        lagged.withColumns(means).withColumns(rolled).drop("_rolled", *places, *means)
    )


def _statistic_expr(statistic: str, values: Sequence[str], mean: str) -> str:
    squares = " + ".join(
        f"coalesce(({x} - {mean}) * ({x} - {mean}), 0D)" for x in values
    )
    known = " + ".join(f"int({x} IS NOT NULL)" for x in values)
    return {
        "mean": mean,
        "std": f"sqrt(try_divide({squares}, greatest({known} - 1, 0)))",
        "max": f"greatest({', '.join(values)}, NULL)",
        "min": f"least({', '.join(values)}, NULL)",
    }[statistic]


def with_upcoming_counts(
    days: DataFrame, timeline: Timeline, kinds: Sequence[str], spans: Sequence[int]
) -> DataFrame:
    """Add ``<kind>_in_next_<n>_days``, the sum of flag ``is_<kind>`` over the next ``n`` rows.

    It is null where fewer than ``n`` rows follow.
    """

    def counted(window: WindowSpec) -> dict[str, Column]:
        frames = {span: window.rowsBetween(-span, -1) for span in spans}
        return {
            f"{kind}_in_next_{span}_days": when(
                count("*").over(frame) == span,
                F.sum(f"is_{kind}").over(frame).cast("int"),
            )
            for span, frame in frames.items()
            for kind in kinds
        }

    return timeline.reversed().looking_back(days, max(spans), counted)


def with_day_lags(
    rows: DataFrame, keys: Sequence[str], column: str, days_back: dict[str, int]
) -> DataFrame:
    """Add, under each given name, the value at exactly the same time that many days earlier.

    Time counts here, not rows. A window holds one time of day of one series, and so at most one
    row per date, however dense the series is.
    """
    same_time = Window.partitionBy(*keys, "_time_of_day").orderBy("_day")
    placed = {
        "_time_of_day": seconds_between(day_start("ts"), "ts"),
        "_day": unix_date(to_date("ts")),
    }
    earlier = {
        name: F.max(column).over(same_time.rangeBetween(-days, -days))
        for name, days in days_back.items()
    }
    return rows.withColumns(placed).withColumns(earlier).drop(*placed)
