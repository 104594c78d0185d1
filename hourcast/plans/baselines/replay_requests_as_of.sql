-- Each request answered with its day's prices as known when it was made.
-- uses: request_horizons, timed_ticks, load_prices
SELECT
    request_id, step, r.series_id, r.ts,
    t.tick_id AS source_tick_id, t.y AS prediction, p.y AS actual
FROM request_horizons r
JOIN (SELECT DISTINCT request_id, requested_at FROM forecast_requests) USING (request_id)
LEFT JOIN timed_ticks t
    ON t.series_id = r.series_id
    AND t.ts = requested_at::DATE + r.ts::TIME
    AND t.ts >= DATE '2021-01-01'
    AND t.fetched_at <= requested_at
LEFT JOIN load_prices p ON p.series_id = r.series_id AND p.ts = r.ts
QUALIFY row_number() OVER (
    PARTITION BY request_id, step ORDER BY t.fetched_at DESC, t.tick_id DESC
) = 1
