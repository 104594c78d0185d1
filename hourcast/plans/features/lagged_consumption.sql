-- Prices with their zone's consumption 24 feed rows earlier.
-- uses: load_prices, load_consumption
WITH lagged AS (
    SELECT
        zone_id,
        ts,
        lag(consumption, 24) OVER w AS lag_24_consumption
    FROM load_consumption
    WINDOW w AS (PARTITION BY zone_id ORDER BY ts)
)
SELECT series_id, ts, y, zone_id, lagged.* EXCLUDE (zone_id, ts)
FROM load_prices
LEFT JOIN price_series USING (series_id)
LEFT JOIN lagged USING (zone_id, ts)
