-- Tick counts per hour of fetching once all ticks are in.
-- uses: timed_ticks
SELECT
    date_trunc('hour', fetched_at) AS window_start,
    count(*) AS n_ticks,
    count(*) FILTER (ts IS NULL) AS n_bad_time,
    count(*) FILTER (ts IS NOT NULL AND y IS NULL) AS n_no_price,
    count(*) FILTER (fetched_at > ts) AS n_after_delivery
FROM (SELECT DISTINCT tick_id, fetched_at, ts, y FROM timed_ticks)
GROUP BY ALL
