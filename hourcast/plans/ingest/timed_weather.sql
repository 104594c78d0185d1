-- Every raw observation with its local time, null if it cannot be placed.
SELECT
    *,
    CASE WHEN isfinite(latitude) AND isfinite(longitude)
        THEN timezone('Europe/Istanbul', timezone('UTC', time_utc))
    END AS ts
FROM weather_obs
