-- The hours that each valid request asks for.
WITH valid AS (
    SELECT DISTINCT
        request_id,
        series_id,
        requested_at::DATE + INTERVAL 23 HOUR AS origin,
        CASE WHEN option_code = '1' THEN 24 ELSE 120 END AS horizon
    FROM forecast_requests
    WHERE series_id IS NOT NULL AND option_code IS NOT NULL
)
SELECT request_id, step::INT AS step, series_id, origin, horizon, origin + to_hours(step) AS ts
FROM (SELECT *, unnest(generate_series(1, horizon)) AS step FROM valid)
