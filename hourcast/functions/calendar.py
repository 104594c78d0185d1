"""Calendar parts, cyclical encodings and flags derived from timestamps or calendar codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Maps each output column to its SQL function. Weekdays start at Monday = 0; weeks are ISO weeks.
CALENDAR_PARTS = {
    "month": "month",
    "hour": "hour",
    "year": "year",
    "dayofweek": "weekday",
    "quarter": "quarter",
    "day": "day",
    "weekofyear": "weekofyear",
}

# Maps each cycle name to its (calendar part, period).
CYCLES = {"month": ("month", 12), "day": ("hour", 24)}
CYCLICAL_COLUMNS = tuple(
    f"{cycle}_{trig_fn}" for cycle in CYCLES for trig_fn in ("sin", "cos")
)

# Inclusive hour ranges. Hours outside DAYTIME_PARTS count as night.
BUSINESS_HOURS = (9, 17)
DAYTIME_PARTS = {"morning": (6, 9), "noon": (10, 14), "evening": (15, 21)}
DAY_PARTS = (*DAYTIME_PARTS, "night")
DAY_PART_FLAGS = tuple(f"is_{part}" for part in DAY_PARTS)


def calendar_parts(ts: str) -> dict[str, Column]:
    return {name: expr(f"{part}(`{ts}`)") for name, part in CALENDAR_PARTS.items()}


def cyclical_encodings(ts: str) -> dict[str, Column]:
    """Encode the month and hour as sine and cosine, so that December is adjacent to January."""
    return {
        f"{cycle}_{trig_fn}": expr(f"{trig_fn}(2 * pi() * {part}(`{ts}`) / {period})")
        for cycle, (part, period) in CYCLES.items()
        for trig_fn in ("sin", "cos")
    }


def business_time_flag(ts: str) -> Column:
    """Return 1 during business hours from Monday to Friday, including holidays, otherwise 0."""
    return expr(f"int(weekday(`{ts}`) < 5 AND {_hour_between(ts, BUSINESS_HOURS)})")


def day_part(ts: str) -> Column:
    cases = " ".join(
        f"WHEN {_hour_between(ts, hours)} THEN '{part}'"
        for part, hours in DAYTIME_PARTS.items()
    )
    return expr(f"CASE {cases} ELSE 'night' END")


def day_part_flags(ts: str) -> dict[str, Column]:
    """One-hot encode the part of the day."""
    daytime = [_hour_between(ts, hours) for hours in DAYTIME_PARTS.values()]
    conditions = [*daytime, f"NOT ({' OR '.join(daytime)})"]
    return {
        flag: expr(f"int({condition})")
        for flag, condition in zip(DAY_PART_FLAGS, conditions)
    }


def season(ts: str) -> Column:
    """Return the season number, from 1 (December to February) to 4 (September to November)."""
    return expr(f"int(month(`{ts}`) % 12 DIV 3) + 1")


def day_type() -> Column:
    """Classify rows as ``holiday``, ``weekend`` or ``workday`` from their calendar flag columns."""
    return expr(
        "CASE WHEN is_public_holiday = 1 THEN 'holiday' "
        "WHEN is_weekend = 1 THEN 'weekend' ELSE 'workday' END"
    )


def yes_no_flag(column: str) -> Column:
    """Map ``Y`` to 1, ``N`` to 0 and anything else to null. Matching is exact."""
    return expr(f"CASE `{column}` WHEN 'Y' THEN 1 WHEN 'N' THEN 0 END")


def code_flag(column: str, none_code: int) -> Column:
    """Return 0 for ``none_code`` and 1 for any other value, including null."""
    return expr(f"int(`{column}` IS DISTINCT FROM {none_code})")


def _hour_between(ts: str, hours: tuple[int, int]) -> str:
    return f"(hour(`{ts}`) >= {hours[0]} AND hour(`{ts}`) <= {hours[1]})"
