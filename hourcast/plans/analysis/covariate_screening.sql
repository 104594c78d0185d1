-- Each series' correlation with every optional zone feature.
-- uses: lagged_generation, lagged_consumption, weather_features
WITH wide AS (
    SELECT * FROM lagged_generation
    UNION ALL BY NAME SELECT * FROM lagged_consumption
    UNION ALL BY NAME SELECT * FROM weather_features
)
SELECT
    series_id,
    feature,
    count(*) AS n_pairs,
    CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS corr
FROM wide UNPIVOT (x FOR feature IN (COLUMNS(* EXCLUDE (series_id, ts, y, zone_id))))
WHERE y IS NOT NULL
GROUP BY ALL
