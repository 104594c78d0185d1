-- The price history in order.
-- uses: newest_ticks
SELECT series_id, ts, y FROM newest_ticks ORDER BY series_id, ts
