-- Every series' future hours against those that reach the model frame.
-- uses: frame_rows, future_frame
WITH sizes AS (
    SELECT series_id, coalesce(max(n), 0) AS n_train
    FROM (SELECT DISTINCT series_id FROM price_ticks) LEFT JOIN frame_rows USING (series_id)
    GROUP BY ALL
), hours AS (
    SELECT series_id, ts, step IS NULL AS is_lost
    FROM future_frame JOIN sizes USING (series_id) LEFT JOIN frame_rows USING (series_id, ts)
    WHERE n_train > 1096
)
SELECT
    series_id,
    n_train,
    count(*) FILTER (NOT is_lost) AS n_forecast,
    count(*) FILTER (is_lost) AS n_lost,
    min(ts::DATE) FILTER (is_lost) AS first_lost_day,
    CASE
        WHEN n_train <= 1096 THEN 'too_short'
        WHEN n_forecast = 0 THEN 'lost'
        WHEN n_lost > 0 THEN 'partial'
        ELSE 'complete'
    END AS status
FROM sizes LEFT JOIN hours USING (series_id)
GROUP BY series_id, n_train
