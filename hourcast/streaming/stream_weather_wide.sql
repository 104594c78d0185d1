-- The wide weather table once all observations are in.
-- uses: weather_wide
SELECT * FROM weather_wide
