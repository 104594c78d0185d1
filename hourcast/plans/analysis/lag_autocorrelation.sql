-- Each series' correlation with itself some rows earlier.
-- uses: load_prices
WITH priced AS (
    SELECT series_id, y, row_number() OVER (PARTITION BY series_id ORDER BY ts) AS nth
    FROM load_prices
    QUALIFY y IS NOT NULL
)
SELECT
    a.series_id,
    lag_rows::INT AS lag_rows,
    count(*) AS n_pairs,
    CASE WHEN min(a.y) < max(a.y) AND min(b.y) < max(b.y) THEN corr(a.y, b.y) END AS corr
FROM (SELECT *, unnest(range(1, 169) || [256, 400, 512, 724, 1024]) AS lag_rows FROM priced) a
JOIN priced b ON b.series_id = a.series_id AND b.nth = a.nth - lag_rows
GROUP BY ALL
