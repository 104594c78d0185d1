-- Errors of repeating the price 24 rows earlier, by zone, day type and day part.
-- uses: frame_rows
WITH errors AS (
    SELECT
        zone_id,
        CASE
            WHEN is_public_holiday = 1 THEN 'holiday'
            WHEN is_weekend = 1 THEN 'weekend'
            ELSE 'workday'
        END AS day_type,
        CASE
            WHEN hour(ts) BETWEEN 6 AND 9 THEN 'morning'
            WHEN hour(ts) BETWEEN 10 AND 14 THEN 'noon'
            WHEN hour(ts) BETWEEN 15 AND 21 THEN 'evening'
            ELSE 'night'
        END AS day_part,
        yesterday - y AS miss
    FROM frame_rows JOIN price_series USING (series_id)
    WHERE zone_id IS NOT NULL AND miss IS NOT NULL
)
SELECT
    zone_id,
    coalesce(day_type, 'all') AS day_type,
    coalesce(day_part, 'all') AS day_part,
    count(*) AS n_scored,
    avg(miss) AS bias,
    avg(abs(miss)) AS mae
FROM errors
GROUP BY zone_id, CUBE (errors.day_type, errors.day_part)
