"""Read schemas for the raw tables. Columns not declared here are never loaded."""

from __future__ import annotations

from hourcast.config import FUELS

COLUMNS: dict[str, dict[str, str]] = {
    "price_series": {"series_id": "bigint", "zone_id": "bigint"},
    "price_ticks": {
        "tick_id": "bigint",
        "series_id": "bigint",
        "time_text": "string",
        "price": "double",
        "fetched_at": "timestamp_ntz",
    },
    "price_replies": {
        "reply_id": "bigint",
        "series_id": "bigint",
        "times": "array<string>",
        "prices": "array<double>",
        "fetched_at": "timestamp_ntz",
    },
    "consumption_replies": {
        "reply_id": "bigint",
        "zone_id": "bigint",
        "times": "array<string>",
        "amounts": "array<double>",
        "fetched_at": "timestamp_ntz",
    },
    "generation_records": {
        "record_id": "bigint",
        "zone_id": "bigint",
        "time_text": "string",
        **dict.fromkeys(FUELS, "double"),
        "fetched_at": "timestamp_ntz",
    },
    "zone_cities": {
        "zone_id": "bigint",
        "list_pos": "int",
        "city": "string",
        "latitude": "double",
        "longitude": "double",
    },
    "weather_obs": {
        "obs_id": "bigint",
        "latitude": "double",
        "longitude": "double",
        "time_utc": "timestamp_ntz",
        "air_temp": "double",
        "pres": "double",
        "fetched_at": "timestamp_ntz",
    },
    "forecast_requests": {
        "request_id": "bigint",
        "series_id": "bigint",
        "option_code": "string",
        "requested_at": "timestamp_ntz",
    },
    "gas_replies": {
        "reply_id": "bigint",
        "times": "array<string>",
        "prices": "array<double>",
        "fetched_at": "timestamp_ntz",
    },
    "fx_lines": {"line_no": "bigint", "date_text": "string", "price": "double"},
    "calendar_lines": {
        "line_no": "bigint",
        "calendar_date": "string",
        "weekend_flag": "string",
        "ramadan_flag": "string",
        "religious_day_flag_sk": "int",
        "national_day_flag_sk": "int",
        "public_holiday_flag": "string",
    },
}


def get_schema_ddl(table: str) -> str:
    return ", ".join(f"{name} {dtype}" for name, dtype in COLUMNS[table].items())


def get_id_column(table: str) -> str:
    """Return the table's first column, which identifies rows and increases in ingestion order."""
    return next(iter(COLUMNS[table]))
