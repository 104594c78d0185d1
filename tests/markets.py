"""Small market datasets for tests. All rows, including the corrupted ones, are synthetic."""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from hourcast.config import FUELS
from hourcast.sources.schemas import COLUMNS

Tables = dict[str, list[tuple]]

START = datetime(2021, 1, 1)
HOURS = 77 * 24
NAN, INF = float("nan"), float("inf")

# A long series whose ticks all have a null price.
UNPRICED_SERIES = 7

# Days without a valid calendar line: one in the history and one in the last five-day horizon.
MISSING_CALENDAR_DAYS = (20, 79)

# Synthetic, deliberately malformed timestamp strings.
MALFORMED_TIMESTAMPS = (
    None,
    "",
    "n/a",
    "2021-01-05",
    "2021-01-05T10:0",
    "2021-01-05T10:00:0Z",
    " 2021-01-05T10:00:00",
    "2021-01-05 10:00:00",
    "2021-1-5T10:00:00.000",
    "2021-02-30T10:00:00.000+03:00",
    "2021-01-05T24:00:00.000+03:00",
    "2021-01-05T10:00:60.000+03:00",
    "２０２１-01-05T10:00:00",
    "<html>\n<p>timed out</p>",
)

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
    "array<double>": pa.list_(pa.float64()),
}


def at(hour: float) -> datetime:
    return START + timedelta(hours=hour)


def text(hour: float, suffix: str = ".000+03:00") -> str:
    return at(hour).strftime("%Y-%m-%dT%H:%M:%S") + suffix


def to_arrow_table(table: str, rows: list[tuple]) -> pa.Table:
    schema = pa.schema(
        [(name, _ARROW_TYPES[dtype]) for name, dtype in COLUMNS[table].items()]
    )
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def write(output_dir: Path, tables: Tables) -> str:
    """Write each market table to Parquet. Omitted tables are written empty."""
    output_dir.mkdir(exist_ok=True)
    for table in COLUMNS:
        pq.write_table(
            to_arrow_table(table, tables.get(table, [])),
            output_dir / f"{table}.parquet",
        )
    return str(output_dir)


def make_ticks(series_id: int, prices: dict[float, float | None]) -> list[tuple]:
    """Build one tick per (hour, price) pair, all fetched one day before START."""
    return [
        (series_id * 10**7 + i, series_id, text(hour), price, at(-24))
        for i, (hour, price) in enumerate(prices.items())
    ]


def true_price(series_id: int, hour: float) -> float:
    """Return a noise-free price with daily seasonality and a weekend discount.

    The discount makes a naive previous-day forecast wrong twice a week.
    """
    is_weekend = at(hour).weekday() >= 5
    return 200 + 10 * series_id + 60 * math.sin(hour * math.pi / 12) - 70 * is_weekend


def make_faulty_market() -> Tables:
    """Build market tables covering every known data quality issue in the feeds."""
    rng = random.Random(7)
    return {
        "price_series": [
            (1, 1),
            (2, 1),
            (3, 2),
            (4, None),
            (5, 2),
            (7, 3),
            (8, 9),
            (9, 1),
        ],
        "price_ticks": _simulate_ingestion(_make_ticks_feed(rng), rng),
        "price_replies": _simulate_ingestion(_make_price_responses(), rng),
        "consumption_replies": _simulate_ingestion(
            _make_consumption_responses(rng), rng
        ),
        "generation_records": _simulate_ingestion(_make_generation_records(rng), rng),
        "weather_obs": _simulate_ingestion(_make_weather_feed(rng), rng),
        "forecast_requests": _simulate_ingestion(_make_requests(), rng),
        "gas_replies": _simulate_ingestion(_make_gas_responses(rng), rng),
        "fx_lines": [(n, *line) for n, line in enumerate(_make_fx_lines(rng), 1)],
        "calendar_lines": [
            (n, *line) for n, line in enumerate(_make_calendar_lines(), 1)
        ],
        "zone_cities": [
            (1, 1, "Nowhere", None, None),
            (1, 2, " Geçtepe ", 39.5, 32.5),
            (1, 3, "Erkenköy", 41.0, 29.0),
            (1, 9, "ERKENKÖY", 41.0, 29.0),
            (1, 10, "Unlisted", 0.0, 30.0),
            (2, 1, "Sessiz", 10.0, 10.0),
            (2, 4, "Sıfır", -0.0, 30.0),
            (2, 5, "Erkenköy", 41.0, 29.0),
            (3, 1, "Sessiz", NAN, 29.0),
        ],
    }


def _simulate_ingestion(rows: list[tuple], rng: random.Random) -> list[tuple]:
    """Assign IDs in timestamp (last field) order, injecting late arrivals and duplicates."""
    delays = [timedelta(days=40 * (rng.random() < 0.02)) for _ in rows]
    arrival_order = sorted(range(len(rows)), key=lambda i: rows[i][-1] + delays[i])
    rows_with_ids = [(row_id, *rows[i]) for row_id, i in enumerate(arrival_order, -3)]
    return rows_with_ids + rows_with_ids[::17]


def _maybe_corrupt(value: float, rng: random.Random) -> float | None:
    return (
        rng.choice([None, NAN, INF, -INF]) if rng.random() < 0.01 else round(value, 2)
    )


def _make_ticks_feed(rng: random.Random) -> list[tuple]:
    def make_tick(
        series_id: int, hour: float, price: float | None, delay: float = 0
    ) -> tuple:
        suffix = rng.choice([".000+03:00", ".500+0300", ".000Z", ""])
        return series_id, text(hour, suffix), price, at(hour // 24 * 24 - 10 + delay)

    def sample_price(series_id: int, hour: float) -> float | None:
        return _maybe_corrupt(true_price(series_id, hour) + rng.gauss(0, 3), rng)

    hours_with_gaps = [
        h for h in range(100, HOURS - 30) if not 600 <= h < 700 and h % 211
    ] + [1500.5]
    ticks = [make_tick(1, h, sample_price(1, h)) for h in range(-48, HOURS)]
    ticks += [
        make_tick(1, h, sample_price(1, h), d)
        for h in range(0, HOURS, 5)
        for d in (0, 22, 22.5, 300)
    ]
    ticks += [
        make_tick(2, h, sample_price(2, h) if h % 97 else -(h % 2) * 5.0)
        for h in hours_with_gaps
    ]
    ticks += [make_tick(2, HOURS - 30.5, 210.0)]
    ticks += [make_tick(3, h, 123.45) for h in range(500, HOURS)]
    ticks += [
        make_tick(3, 600, price, d)
        for d, price in enumerate([123.45, 9, None, NAN, 123.45], 1)
    ]
    ticks += [make_tick(4, h, sample_price(4, h)) for h in range(24)]
    ticks += [(5, timestamp, 100.0, at(50)) for timestamp in MALFORMED_TIMESTAMPS]
    ticks += [make_tick(-6, h, sample_price(-6, h)) for h in range(48, 19 * 24)]
    ticks += [make_tick(UNPRICED_SERIES, h, None) for h in range(600, HOURS)]
    ticks += [make_tick(8, 900.25, 50.0), make_tick(10, -5, 50.0)]
    return ticks


def _make_price_responses() -> list[tuple]:
    def make_daily_response(
        series_id: int, start_hour: int, fetch_hour: float
    ) -> tuple:
        hours = range(start_hour, start_hour + 24)
        return (
            series_id,
            [text(h) for h in hours],
            [true_price(series_id, h) for h in hours],
            at(fetch_hour),
        )

    responses = [
        make_daily_response(s, h, h - 10)
        for s in (1, 2)
        for h in range(HOURS - 24, HOURS + 120, 24)
    ]
    return responses + [
        make_daily_response(2, 624, HOURS),
        make_daily_response(1, 240, 100),
        make_daily_response(3, 720, 710),
        make_daily_response(11, HOURS, HOURS),
        (
            3,
            [text(800), text(800), None, text(-1)],
            [1.0, NAN, 3.0, 4.0, 5.0],
            at(HOURS),
        ),
        (
            3,
            [text(801), text(802), text(803)],
            [INF, None],
            at(HOURS) + timedelta(microseconds=7),
        ),
        (4, list(MALFORMED_TIMESTAMPS), [1.0] * 20, at(HOURS)),
        (4, None, [1.0], at(HOURS)),
        (4, [text(30)], None, at(HOURS)),
        (4, [], [], at(HOURS)),
    ]


def _make_consumption_responses(rng: random.Random) -> list[tuple]:
    responses = [(1, ["n/a", text(5)], [1.0], at(30)), (2, None, None, at(30))]
    for zone, days in (
        (1, [*range(-2, 77), 30]),
        (2, [*range(10, 20), *range(22, 60)]),
    ):
        for day in days:
            hours = range(24 * day, 24 * day + 24)
            amounts = [
                _maybe_corrupt(3e4 + 50 * true_price(zone, h), rng) for h in hours
            ]
            responses.append(
                (zone, [text(h) for h in hours], amounts, at(24 * day + 26))
            )
    return responses


def _make_generation_records(rng: random.Random) -> list[tuple]:
    def sample_fuel_mix() -> list[float | None]:
        return [0.0, *(_maybe_corrupt(rng.uniform(-50, 900), rng) for _ in FUELS[1:])]

    hours_by_zone = {
        1: [*range(-30, HOURS), 40, 41.5],
        2: [h for h in range(300, 1400) if h % 50],
    }
    records = [
        (zone, text(h), *sample_fuel_mix(), at(h + 2))
        for zone in hours_by_zone
        for h in hours_by_zone[zone]
    ]
    records += [(1, text(500), *[None] * len(FUELS), at(900))]
    return records + [
        (2, timestamp, *sample_fuel_mix(), at(70)) for timestamp in MALFORMED_TIMESTAMPS
    ]


def _make_weather_feed(rng: random.Random) -> list[tuple]:
    """Build weather observations for valid and invalid coordinates.

    Zone 1's first city with any data starts late, so the zone's anchor city changes mid-stream.
    """
    hours_by_location = {
        (41.0, 29.0): [*range(-10, HOURS + 120), 100, 200.5],
        (39.5, 32.5): range(1500, HOURS + 120),
        (0.0, 30.0): range(0, HOURS, 3),
        (None, 29.0): [5],
        (NAN, 29.0): [6],
        (41.0, INF): [7],
    }
    observations = [
        (
            *location,
            at(h),
            *(_maybe_corrupt(rng.gauss(mean, 5), rng) for mean in (8, 1013)),
            at(h),
        )
        for location in hours_by_location
        for h in hours_by_location[location]
    ]
    return observations + [(41.0, 29.0, None, 1.0, 1000.0, at(9))]


def _make_requests() -> list[tuple]:
    options = ["1", "5", "", " 1", "01", "１", None]
    requests = [(1, option, at(24 * (68 + n) + 12)) for n, option in enumerate(options)]
    requests += [(1, "1", at(24 * 69 + hour)) for hour in (0, 12, 12.25, 12.5, 23.75)]
    requests += [
        (2, "5", at(24 * 71 + 9)),
        (2, "1", at(24 * 71 + 9)),
        (3, "5", at(24 * 76 + 1)),
    ]
    return requests + [
        (None, "1", at(1700)),
        (99, "5", at(1700)),
        (1, "5", at(24 * 30)),
    ]


def _make_gas_responses(rng: random.Random) -> list[tuple]:
    responses = [
        (None, None, at(0)),
        ([text(80), text(92), "n/a"], [1.0, 1500.0, 2.0], at(2000)),
    ]
    for fetch_day in range(1, 80, 3):
        days = [
            day
            for day in range(fetch_day - 5, fetch_day)
            if day % 13 and day not in (1, 2)
        ]
        prices = [None if day == 40 else 1400 + day + rng.random() for day in days]
        responses.append(
            ([text(24 * day + 8) for day in days], prices, at(24 * fetch_day))
        )
    return responses


def _make_fx_lines(rng: random.Random) -> list[tuple]:
    invalid_rates = {11: None, 12: NAN, 53: 0.0}
    weekdays = [day for day in range(76, -20, -1) if at(24 * day).weekday() < 5]
    lines = [
        (f"{at(24 * d):%m/%d/%Y}", invalid_rates.get(d, 7 + rng.random()))
        for d in weekdays
    ]
    malformed_dates = [
        "Date",
        "",
        None,
        "1/9/2021",
        "13/01/2021",
        " 01/09/2021",
        "01/10/2021\n",
        'a, "b"\\',
    ]
    return (
        lines
        + [(day, 9.0) for day, _ in lines[::3]]
        + [(day, 8.0) for day in malformed_dates]
    )


def _make_calendar_lines() -> list[tuple]:
    def make_line(day: int) -> tuple:
        is_weekend = at(24 * day).weekday() >= 5
        is_ramadan = 30 <= day < 45
        is_public_holiday = day % 19 == 0
        religious_code = {45: 101, 46: None}.get(day, 100)
        national_code = 201 if day % 38 == 0 else 200
        date = f"{at(24 * day):%Y-%m-%d}"
        return (
            date,
            "NY"[is_weekend],
            "NY"[is_ramadan],
            religious_code,
            national_code,
            "NY"[is_public_holiday],
        )

    missing_date = make_line(MISSING_CALENDAR_DAYS[0])[0]
    invalid_lines = [
        (missing_date, flag, "N", 100, 200, "N") for flag in ("y", "N ", "", None)
    ]
    invalid_lines += [
        (date, "N", "N", 100, 200, "N") for date in ("2021-1-21", "21.01.2021", None)
    ]
    days = [
        day
        for day in [*range(30, 86), *range(-5, 30)]
        if day not in MISSING_CALENDAR_DAYS
    ]
    return (
        invalid_lines
        + [make_line(day) for day in days]
        + [(make_line(10)[0], "Y", "Y", 1, 1, "Y")]
    )
