-- The answer to each series' latest request, once all forms are in.
-- uses: request_horizons, load_prices
WITH latest AS (
    SELECT request_id
    FROM forecast_requests
    WHERE option_code IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY series_id ORDER BY requested_at DESC, request_id DESC
    ) = 1
)
SELECT r.series_id, step, request_id, origin, r.ts, y AS prediction
FROM request_horizons r
JOIN latest USING (request_id)
LEFT JOIN load_prices p ON p.series_id = r.series_id AND p.ts = origin::DATE + r.ts::TIME
