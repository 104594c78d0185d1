-- A blank row for each of the 120 hours after each origin.
-- uses: horizon_bounds
SELECT
    series_id,
    unnest(generate_series(first_ts, last_ts, INTERVAL 1 HOUR)) AS ts,
    NULL::DOUBLE AS y,
    'pred' AS split
FROM horizon_bounds
