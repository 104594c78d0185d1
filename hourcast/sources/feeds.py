"""The cleaning rules of each feed: what is rejected, what a row is about, and which version wins.

Screening is row by row, so the same rules serve batch tables and streams.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bitwise_not,
    coalesce,
    col,
    explode_outer,
    isnull,
    lit,
    to_date,
    when,
)

from hourcast.config import (
    DAY_AHEAD_HOURS,
    FIVE_DAY_HOURS,
    FUELS,
    MARKET_TIME_ZONE,
    Period,
)
from hourcast.functions.calendar import code_flag, yes_no_flag
from hourcast.functions.clock import (
    day_start,
    utc_to_local,
    parse_date,
    parse_wall_clock,
    add_hours,
    is_time_text_in_period,
)
from hourcast.functions.numeric import finite_or_null
from hourcast.operators.versions import get_latest_records
from hourcast.sources.files import FeedError

FX_DATE_FORMAT = "MM/dd/yyyy"
CALENDAR_DATE_FORMAT = "yyyy-MM-dd"

# The calendar's codes for "no religious day" and "no national day".
NO_RELIGIOUS_DAY = 100
NO_NATIONAL_DAY = 200

LETTER_FLAGS = ("weekend_flag", "ramadan_flag", "public_holiday_flag")
CALENDAR_FLAGS = (
    "is_weekend",
    "is_ramadan",
    "is_religious_day",
    "is_national_day",
    "is_public_holiday",
)

# The request form's code for one day; any other asks for five. Forecasts follow this hour.
ONE_DAY_OPTION = "1"
ORIGIN_HOUR = 23

PRICE_KEY = ("series_id", "ts")
ZONE_KEY = ("zone_id", "ts")
WEATHER_KEY = ("latitude", "longitude", "ts")
WEATHER_VERSION = ("fetched_at", "obs_id")
TICK_VERSION = ("fetched_at", "tick_id")
REPLY_VERSION = ("fetched_at", "reply_id", "position")


@dataclass(frozen=True, eq=False)
class Feed:
    """Screened raw rows and the rules that turn them into a clean table.

    ``rows`` holds every raw row with its parsed ``key`` and a ``reason``, which is null unless the
    row is rejected. Among rows of one key, the highest ``version`` supplies all ``values``.
    """

    rows: DataFrame
    key: tuple[str, ...]
    version: tuple[str, ...]
    values: Mapping[str, Column]
    in_period: Column

    def rejected(self) -> DataFrame:
        """The rows to quarantine, as they came."""
        return self.rows.where("reason IS NOT NULL")

    def versions(self) -> DataFrame:
        """Every usable row of the period with clean values, superseded ones included."""
        usable = self.rows.where("reason IS NULL").where(self.in_period)
        columns = dict.fromkeys([*self.key, *self.values, *self.version])
        return usable.withColumns(dict(self.values)).select(*columns)

    def current(self, *extra: str) -> DataFrame:
        """One row per key with the winning values and any ``extra`` version columns."""
        return get_latest_records(
            self.versions(), self.key, self.version, [*self.values, *extra]
        )

    def current_by(self, key: str, tasks: int, *extra: str) -> DataFrame:
        """The same, partitioned by one key column for later steps. No value of it may be hot."""
        versions = self.versions().repartition(tasks, key)
        return get_latest_records(
            versions, self.key, self.version, [*self.values, *extra]
        )

    def where(self, condition: Column) -> Feed:
        return replace(self, rows=self.rows.where(condition))


def price_ticks(ticks: DataFrame, period: Period = Period()) -> Feed:
    return _build_timestamped_feed(
        ticks, PRICE_KEY, TICK_VERSION, {"y": finite_or_null("price")}, period
    )


def price_replies(replies: DataFrame, period: Period = Period()) -> Feed:
    pairs = explode_zipped_arrays(replies, "prices", "price")
    return _build_timestamped_feed(
        pairs, PRICE_KEY, REPLY_VERSION, {"y": finite_or_null("price")}, period
    )


def consumption_replies(replies: DataFrame, period: Period = Period()) -> Feed:
    pairs = explode_zipped_arrays(replies, "amounts", "amount")
    return _build_timestamped_feed(
        pairs,
        ZONE_KEY,
        REPLY_VERSION,
        {"consumption": finite_or_null("amount")},
        period,
    )


def gas_replies(replies: DataFrame, period: Period = Period()) -> Feed:
    pairs = explode_zipped_arrays(replies, "prices", "price")
    feed = _build_timestamped_feed(
        pairs,
        ("day_key",),
        REPLY_VERSION,
        {"gas_price": finite_or_null("price")},
        period,
    )
    return replace(feed, rows=feed.rows.withColumn("day_key", to_date("ts")))


def generation_records(records: DataFrame, period: Period = Period()) -> Feed:
    fuels = {fuel: finite_or_null(fuel) for fuel in FUELS}
    return _build_timestamped_feed(
        records, ZONE_KEY, ("fetched_at", "record_id"), fuels, period
    )


def weather_obs(
    observations: DataFrame, period: Period = Period(), zone: str = MARKET_TIME_ZONE
) -> Feed:
    """Weather in local time. The period's end does not apply, as forecasts need the outlook."""
    faults = {
        "missing time_utc": isnull("time_utc"),
        "unusable latitude": isnull(finite_or_null("latitude")),
        "unusable longitude": isnull(finite_or_null("longitude")),
    }
    rows = _with_rejection_reason(
        with_pushdown_barrier(observations, "ts", utc_to_local("time_utc", zone)),
        faults,
    )
    measures = {"air_temp": finite_or_null("air_temp"), "pres": finite_or_null("pres")}
    return Feed(
        rows, WEATHER_KEY, WEATHER_VERSION, measures, to_date("ts") >= period.start
    )


def fx_lines(lines: DataFrame, layout: str = FX_DATE_FORMAT) -> Feed:
    """Exchange rates of all years. A day's first line wins, even one without a price."""
    dated = lines.withColumn("day_key", parse_date("date_text", layout))
    rows = _with_rejection_reason(dated, {"unreadable date_text": isnull("day_key")})
    return _build_keep_first_feed(rows, {"fx_rate": finite_or_null("price")})


def calendar_lines(
    lines: DataFrame, layout: str = CALENDAR_DATE_FORMAT, strict: bool = False
) -> Feed:
    """Holiday flags of all years. A day's first valid line wins.

    With ``strict``, a letter flag other than ``Y`` or ``N`` fails instead of being set aside.
    """
    unknown = {name: isnull(yes_no_flag(name)) for name in LETTER_FLAGS}
    if strict:
        line = (
            _with_rejection_reason(lines, unknown)
            .where("reason IS NOT NULL")
            .orderBy("line_no")
            .first()
        )
        if line:
            raise FeedError(
                f"calendar line {line.line_no}: {line.reason} is {line[line.reason]!r}, "
                "expected 'Y' or 'N'"
            )
    faults = {
        "unreadable calendar_date": isnull("day_key"),
        **{f"unknown {name}": fault for name, fault in unknown.items()},
    }
    flags = {
        "is_weekend": yes_no_flag("weekend_flag"),
        "is_ramadan": yes_no_flag("ramadan_flag"),
        "is_religious_day": code_flag("religious_day_flag_sk", NO_RELIGIOUS_DAY),
        "is_national_day": code_flag("national_day_flag_sk", NO_NATIONAL_DAY),
        "is_public_holiday": yes_no_flag("public_holiday_flag"),
    }
    dated = lines.withColumn("day_key", parse_date("calendar_date", layout))
    return _build_keep_first_feed(_with_rejection_reason(dated, faults), flags)


def forecast_requests(forms: DataFrame) -> Feed:
    """Submitted forms. Each asks for the hours after the last one of the day it was sent."""
    faults = {f"missing {name}": isnull(name) for name in ("series_id", "option_code")}
    values = {
        "series_id": col("series_id"),
        "origin": add_hours(day_start("requested_at"), ORIGIN_HOUR),
        "horizon": when(
            col("option_code") == ONE_DAY_OPTION, DAY_AHEAD_HOURS
        ).otherwise(FIVE_DAY_HOURS),
    }
    rows = _with_rejection_reason(forms, faults)
    return Feed(rows, ("request_id",), ("requested_at",), values, in_period=lit(True))


def explode_zipped_arrays(replies: DataFrame, values: str, value: str) -> DataFrame:
    """One row per ``position`` that both ``times`` and the list ``values`` have."""
    shared = f"least(array_size(times), array_size({values}))"
    others = [name for name in replies.columns if name not in ("times", values)]
    pairs = f"posexplode(slice(arrays_zip(times, {values}), 1, {shared})) AS (position, pair)"
    return replies.selectExpr(*others, pairs).selectExpr(
        *others, "position", "pair.times AS time_text", f"pair.{values} AS {value}"
    )


def with_pushdown_barrier(rows: DataFrame, name: str, parsed: Column) -> DataFrame:
    """Add a costly column that later filters test.

    Filters are pushed through a projection by repeating its expression, but not through a
    generator, so exploding a one-element array keeps the parsing to once per row.
    """
    return rows.withColumn(name, explode_outer(array(parsed)))


def _build_timestamped_feed(
    raw: DataFrame,
    key: tuple[str, ...],
    version: tuple[str, ...],
    values: Mapping[str, Column],
    period: Period,
) -> Feed:
    faults = {
        "missing time_text": isnull("time_text"),
        "unreadable time_text": isnull("ts"),
    }
    rows = _with_rejection_reason(
        with_pushdown_barrier(raw, "ts", parse_wall_clock("time_text")), faults
    )
    return Feed(rows, key, version, values, is_time_text_in_period("time_text", period))


def _with_rejection_reason(rows: DataFrame, faults: Mapping[str, Column]) -> DataFrame:
    """Name each row's first fault."""
    named = [when(fault, reason) for reason, fault in faults.items()]
    return rows.withColumn("reason", coalesce(*named))


def _build_keep_first_feed(rows: DataFrame, values: Mapping[str, Column]) -> Feed:
    ranked = rows.withColumn("precedence", bitwise_not("line_no"))
    return Feed(ranked, ("day_key",), ("precedence",), values, in_period=lit(True))
