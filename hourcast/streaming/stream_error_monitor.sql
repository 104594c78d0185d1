-- Daily errors of repeating the price 24 hours earlier, once all ticks are in.
-- uses: load_prices
SELECT
    p.series_id,
    p.ts::DATE AS day_key,
    count(*) AS n_scored,
    avg(abs(p.y - e.y)) AS mae,
    avg(abs(p.y - e.y) / greatest(abs(p.y), 2 ^ (-52))) AS mape
FROM load_prices p JOIN load_prices e ON e.series_id = p.series_id AND e.ts = p.ts - INTERVAL 1 DAY
WHERE p.y - e.y IS NOT NULL
GROUP BY ALL
