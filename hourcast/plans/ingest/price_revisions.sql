-- Every value of each price, with the span in which it was current.
-- uses: timed_ticks
WITH changes AS (
    SELECT *
    FROM timed_ticks
    WHERE ts >= DATE '2021-01-01'
    WINDOW w AS (PARTITION BY series_id, ts ORDER BY fetched_at, tick_id)
    QUALIFY row_number() OVER w = 1 OR y IS DISTINCT FROM lag(y) OVER w
)
SELECT
    series_id,
    ts,
    (row_number() OVER w)::INT AS version_no,
    y,
    fetched_at AS valid_from,
    lead(fetched_at) OVER w AS valid_to
FROM changes
WINDOW w AS (PARTITION BY series_id, ts ORDER BY fetched_at, tick_id)
