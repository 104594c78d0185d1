-- The history as it was known on the evening of 15 March 2021.
-- uses: timed_ticks
SELECT series_id, ts, y, tick_id, fetched_at
FROM timed_ticks
WHERE ts::DATE BETWEEN DATE '2021-01-01' AND DATE '2021-03-15'
    AND fetched_at <= TIMESTAMP '2021-03-15 18:00:00'
QUALIFY row_number() OVER (PARTITION BY series_id, ts ORDER BY fetched_at DESC, tick_id DESC) = 1
