-- The price history once all ticks are in.
-- uses: newest_ticks
SELECT * FROM newest_ticks
