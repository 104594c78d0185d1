-- The winning tick of each series and time.
-- uses: timed_ticks
SELECT series_id, ts, y, tick_id, fetched_at
FROM timed_ticks
WHERE ts >= DATE '2021-01-01'
QUALIFY row_number() OVER (PARTITION BY series_id, ts ORDER BY fetched_at DESC, tick_id DESC) = 1
