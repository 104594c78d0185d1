-- The clean price history.
-- uses: newest_ticks
SELECT series_id, ts, y, 'train' AS split FROM newest_ticks
