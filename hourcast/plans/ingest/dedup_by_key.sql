-- The price history with its winning ticks.
-- uses: newest_ticks
SELECT * FROM newest_ticks
