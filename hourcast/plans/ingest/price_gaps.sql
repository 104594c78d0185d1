-- The unpriced stretches between two priced hours.
-- uses: load_prices
WITH hourly AS (
    SELECT * FROM load_prices WHERE ts = date_trunc('hour', ts)
), gaps AS (
    SELECT
        series_id,
        lag(ts) OVER (PARTITION BY series_id ORDER BY ts) + INTERVAL 1 HOUR AS gap_start,
        ts - INTERVAL 1 HOUR AS gap_end
    FROM hourly
    WHERE y IS NOT NULL
    QUALIFY gap_start <= gap_end
)
SELECT g.*, date_diff('hour', gap_start, gap_end) + 1 AS n_hours, count(h.ts) AS n_null_rows
FROM gaps g LEFT JOIN hourly h ON h.series_id = g.series_id AND h.ts BETWEEN gap_start AND gap_end
GROUP BY ALL
