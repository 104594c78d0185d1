-- The frame's rows up to each series' last price, and those after it without a label.
-- uses: model_frame, load_prices
WITH ends AS (SELECT series_id, max(ts) AS last_ts FROM load_prices GROUP BY ALL)
SELECT
    CASE WHEN ts <= last_ts THEN 'train' ELSE 'pred' END AS split,
    * EXCLUDE (split, day_key, year, last_ts)
FROM model_frame JOIN ends USING (series_id)
