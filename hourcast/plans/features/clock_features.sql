-- Calendar parts, cyclical encodings, hour splines and holiday flags of every row.
-- uses: series_hours
WITH splined AS (
    SELECT *, [
        if(d < 1, 4 - 6 * d ^ 2 + 3 * d ^ 3, greatest(2 - d, 0) ^ 3) / 6
        FOR d IN [abs((12 * hour(ts) / 23 - j + 3 + 12) % 12 - 2) FOR j IN range(12)]
    ] AS basis
    FROM series_hours
)
SELECT
    series_id, ts, y, split, day_key,
    month(ts)::INT AS month,
    hour(ts)::INT AS hour,
    year(ts)::INT AS year,
    (isodow(ts) - 1)::INT AS dayofweek,
    quarter(ts)::INT AS quarter,
    day(ts)::INT AS day,
    week(ts)::INT AS weekofyear,
    sin(2 * pi() * month(ts) / 12) AS month_sin,
    cos(2 * pi() * month(ts) / 12) AS month_cos,
    sin(2 * pi() * hour(ts) / 24) AS day_sin,
    cos(2 * pi() * hour(ts) / 24) AS day_cos,
    basis[1] AS spline_0,
    basis[2] AS spline_1,
    basis[3] AS spline_2,
    basis[4] AS spline_3,
    basis[5] AS spline_4,
    basis[6] AS spline_5,
    basis[7] AS spline_6,
    basis[8] AS spline_7,
    basis[9] AS spline_8,
    basis[10] AS spline_9,
    basis[11] AS spline_10,
    basis[12] AS spline_11,
    is_weekend, is_ramadan, is_religious_day, is_national_day, is_public_holiday
FROM splined
