-- Every full hour of each series with its latest known price.
-- uses: load_prices
WITH hourly AS (
    SELECT * FROM load_prices WHERE ts = date_trunc('hour', ts)
), grid AS (
    SELECT series_id, unnest(generate_series(min(ts), max(ts), INTERVAL 1 HOUR)) AS ts
    FROM hourly
    GROUP BY series_id
)
SELECT g.series_id, g.ts, p.y, p.ts AS source_ts
FROM grid g
ASOF LEFT JOIN (SELECT * FROM hourly WHERE y IS NOT NULL) p
    ON g.series_id = p.series_id AND g.ts >= p.ts
