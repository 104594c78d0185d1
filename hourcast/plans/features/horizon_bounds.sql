-- The first and last of the 120 hours after each origin.
-- uses: series_origins
SELECT *, origin + INTERVAL 1 HOUR AS first_ts, origin + INTERVAL 120 HOUR AS last_ts
FROM series_origins
