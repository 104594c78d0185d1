-- Every raw tick with its wall-clock time, null if unreadable, and its clean price.
SELECT
    *,
    try_strptime(left(time_text, 19), '%Y-%m-%dT%H:%M:%S') AS parsed,
    CASE WHEN strftime(parsed, '%Y-%m-%dT%H:%M:%S') = left(time_text, 19) THEN parsed END AS ts,
    CASE WHEN isfinite(price) THEN price END AS y
FROM price_ticks
