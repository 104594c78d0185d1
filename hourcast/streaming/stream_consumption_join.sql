-- Prices with the zone's consumption 24 hours earlier, once both feeds are in.
-- uses: load_prices, load_consumption
SELECT series_id, p.ts, y, s.zone_id, consumption AS consumption_day_before
FROM load_prices p
LEFT JOIN price_series s USING (series_id)
LEFT JOIN load_consumption c ON c.zone_id = s.zone_id AND c.ts = p.ts - INTERVAL 1 DAY
