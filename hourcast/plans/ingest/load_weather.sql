-- The newest observation of each place and local time.
-- uses: timed_weather
SELECT
    latitude,
    longitude,
    ts,
    CASE WHEN isfinite(air_temp) THEN air_temp END AS air_temp,
    CASE WHEN isfinite(pres) THEN pres END AS pres
FROM timed_weather
WHERE ts >= DATE '2021-01-01'
QUALIFY row_number() OVER (
    PARTITION BY latitude, longitude, ts ORDER BY fetched_at DESC, obs_id DESC
) = 1
