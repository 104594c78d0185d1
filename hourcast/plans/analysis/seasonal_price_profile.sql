-- Prices by season, kind of day and hour.
-- uses: series_hours
SELECT
    series_id,
    [1, 1, 2, 2, 2, 3, 3, 3, 4, 4, 4, 1][month(ts)] AS season,
    CASE
        WHEN is_public_holiday = 1 THEN 'holiday'
        WHEN is_weekend = 1 THEN 'weekend'
        ELSE 'workday'
    END AS day_type,
    hour(ts)::INT AS hour,
    count(*) AS n_prices,
    avg(y) AS mean_y,
    min(y) AS min_y,
    max(y) AS max_y
FROM series_hours
WHERE y IS NOT NULL
GROUP BY ALL
