-- Whether each series can be backtested and forecast.
-- uses: load_prices, frame_rows
WITH known AS (
    SELECT series_id FROM price_series UNION SELECT series_id FROM price_ticks
), ends AS (
    SELECT series_id, max(ts) AS last_ts FROM load_prices GROUP BY ALL
)
SELECT
    series_id,
    last_ts,
    count(*) FILTER (split = 'train') AS n_train,
    count(*) FILTER (split = 'train' AND y IS NULL) AS n_null_y,
    count(*) FILTER (split = 'pred') AS n_pred,
    CASE
        WHEN last_ts IS NULL THEN 'no_prices'
        WHEN n_train <= 1096 THEN 'too_short'
        WHEN n_pred < 120 THEN 'calendar_gap'
        ELSE 'ready'
    END AS status
FROM known LEFT JOIN ends USING (series_id) LEFT JOIN frame_rows USING (series_id)
GROUP BY series_id, last_ts
