-- The model frame's rows with their position and the series' count of observed rows.
-- uses: series_hours
SELECT
    *,
    row_number() OVER w - 1 AS row_idx,
    count(*) FILTER (split = 'train') OVER (PARTITION BY series_id) AS n,
    lag(y, 24) OVER w AS yesterday
FROM series_hours
WHERE day_key >= DATE '2021-01-03'
WINDOW w AS (PARTITION BY series_id ORDER BY ts)
