-- Errors of repeating the price one to five days earlier.
-- uses: load_prices
SELECT
    p.series_id,
    lead_day,
    count(*) AS n_scored,
    avg(e.y - p.y) AS bias,
    avg(abs(e.y - p.y)) AS mae,
    sqrt(avg((e.y - p.y) ^ 2)) AS rmse
FROM (SELECT *, unnest([1, 2, 3, 4, 5]) AS lead_day FROM load_prices) p
JOIN load_prices e ON e.series_id = p.series_id AND e.ts = p.ts - to_days(lead_day)
WHERE e.y - p.y IS NOT NULL
GROUP BY ALL
