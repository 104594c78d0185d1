"""Parsing and arithmetic for wall-clock timestamps.

All timestamps are ``TIMESTAMP_NTZ``. ``date_trunc``, ``date_format`` and ``timestampdiff`` are
avoided because they convert through the session time zone, which shifts times in a DST gap.
"""

from __future__ import annotations

import re
from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat_ws,
    convert_timezone,
    equal_null,
    floor,
    hour,
    lit,
    regexp_like,
    substring,
    timestamp_add,
    to_date,
    translate,
    trunc,
    try_subtract,
    when,
)

from hourcast.config import Period

_WALL_CLOCK_SHAPE = r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d"
_WALL_CLOCK_LENGTH = 19


def extract_wall_clock_text(text: Column | str) -> Column:
    """Strip the fractional seconds and UTC offset from a feed's timestamp string."""
    return substring(text, 1, _WALL_CLOCK_LENGTH)


def parse_wall_clock(text: Column | str) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm:ss``, ignoring any fraction and offset; return null if invalid.

    The offset is not applied because the feeds already use the market's local time.
    """
    well_formed = regexp_like(text, lit(_WALL_CLOCK_SHAPE))
    return when(well_formed, extract_wall_clock_text(text).try_cast("timestamp_ntz"))


def format_wall_clock(ts: Column) -> Column:
    """Format a timestamp as ``yyyy-MM-ddTHH:mm:ss``, the format used by the feeds."""
    return translate(extract_wall_clock_text(ts.cast("string")), " ", "T")


def parse_date(text: Column | str, fmt: str) -> Column:
    """Strictly parse a date in format ``fmt``, any arrangement of ``yyyy``, ``MM`` and ``dd``."""
    fields = ("yyyy", "MM", "dd")
    if any(fmt.count(field) != 1 for field in fields):
        raise ValueError(f"date layout {fmt!r} must hold yyyy, MM and dd once each")
    pattern = re.sub("[yMd]", r"\\d", re.escape(fmt))
    parts = [substring(text, fmt.index(field) + 1, len(field)) for field in fields]
    well_formed = regexp_like(text, lit(rf"^{pattern}\z"))
    return when(well_formed, concat_ws("-", *parts).try_cast("date"))


def utc_to_local(utc: Column | str, zone: str) -> Column:
    """Convert a UTC timestamp to wall-clock time in ``zone``."""
    return convert_timezone(lit("UTC"), lit(zone), utc)


def timestamp_ntz_literal(value: datetime) -> Column:
    """Build a ``TIMESTAMP_NTZ`` literal; plain ``lit`` would apply the system time zone."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def add_hours(ts: Column | str, hours: Column | str | int) -> Column:
    return timestamp_add("HOUR", lit(hours) if isinstance(hours, int) else hours, ts)


def day_start(ts: Column | str) -> Column:
    return to_date(ts).cast("timestamp_ntz")


def hour_start(ts: Column | str) -> Column:
    return add_hours(day_start(ts), hour(ts))


def week_start(ts: Column | str) -> Column:
    """Return the date of the Monday that starts the week."""
    return trunc(to_date(ts), "week")


def is_on_the_hour(ts: Column | str) -> Column:
    return equal_null(ts, hour_start(ts))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    return try_subtract(end, start).cast("bigint")


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of hours from ``start`` to ``end``, rounded down."""
    return floor(seconds_between(start, end) / 3600)


def is_time_text_in_period(column: str, period: Period) -> Column:
    """Check that a valid timestamp string is within the period and not after its origin hour.

    These strings sort chronologically, and comparing the raw column allows predicate pushdown.
    """
    from_start = col(column) >= period.start.isoformat()
    if period.end is None:
        return from_start
    end_exclusive = (
        period.origin + timedelta(hours=1)
        if period.origin
        else period.end + timedelta(days=1)
    )
    return from_start & (col(column) < end_exclusive.isoformat())
