-- Every observation's time on the market's clock.
SELECT obs_id, time_utc, timezone('Europe/Istanbul', timezone('UTC', time_utc)) AS ts
FROM weather_obs
