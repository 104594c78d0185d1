-- The prices of February 2021.
-- uses: newest_ticks
SELECT series_id, ts, y FROM newest_ticks WHERE year(ts) = 2021 AND month(ts) = 2
