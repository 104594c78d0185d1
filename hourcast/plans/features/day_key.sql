-- The day of every price hour.
-- uses: load_prices
SELECT series_id, ts, ts::DATE AS day_key FROM load_prices
