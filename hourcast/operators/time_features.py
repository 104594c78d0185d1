"""Features derived from ``ts`` alone, which can therefore be added after all shuffles."""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from hourcast.functions.calendar import (
    business_time_flag,
    calendar_parts,
    cyclical_encodings,
    day_part_flags,
)
from hourcast.functions.splines import periodic_spline_basis

SPLINE_COLUMNS = tuple(f"spline_{index}" for index in range(12))


@lru_cache(maxsize=1)
def hour_spline_table(spark: SparkSession) -> DataFrame:
    """Return a lookup table of 12 cubic splines for each of the 24 hours, cached per session.

    Hours are scaled to span the full period, so hour 23 has the same values as hour 0.
    """
    hours_df = spark.range(24, numPartitions=1).selectExpr(
        "int(id) AS hour", "id * 24 / 23 AS x"
    )
    basis = periodic_spline_basis("x", period=24, n_splines=len(SPLINE_COLUMNS))
    lookup_df = hours_df.withColumns(dict(zip(SPLINE_COLUMNS, basis))).drop("x")
    return spark.createDataFrame(lookup_df.toArrow())


def with_hour_splines(df: DataFrame) -> DataFrame:
    """Add the hour spline columns by joining on ``hour``."""
    return df.join(broadcast(hour_spline_table(df.sparkSession)), "hour", "left")


def with_time_features(df: DataFrame) -> DataFrame:
    """Add calendar parts, cyclical encodings, time-of-day flags and hour splines.

    Spark prunes any of these columns that are not selected downstream.
    """
    feature_exprs = {
        **calendar_parts("ts"),
        **cyclical_encodings("ts"),
        "is_business_time": business_time_flag("ts"),
        **day_part_flags("ts"),
    }
    return with_hour_splines(df.withColumns(feature_exprs))


def with_cycle_splines(
    df: DataFrame,
    prefix: str,
    hours_sql: str,
    period: int,
    n_splines: int | None = None,
    degree: int = 3,
) -> DataFrame:
    """Add ``<prefix>_spline_<j>`` columns, evenly spaced over a cycle of ``period`` hours.

    ``hours_sql`` is a SQL expression for the whole hours from the start of the cycle to ``ts``.
    The basis is evaluated once per minute of the cycle (10,080 rows for a week) and broadcast.
    """
    minutes_df = df.sparkSession.range(60 * period).selectExpr(
        "int(id) AS _minute", "id / 60 AS _x"
    )
    basis = periodic_spline_basis("_x", period, n_splines, degree)
    lookup_df = minutes_df.withColumns(
        {f"{prefix}_spline_{j}": spline for j, spline in enumerate(basis)}
    )
    keyed_df = df.selectExpr("*", f"60 * ({hours_sql}) + minute(ts) AS _minute")
    return keyed_df.join(broadcast(lookup_df), "_minute", "left").drop("_minute", "_x")
