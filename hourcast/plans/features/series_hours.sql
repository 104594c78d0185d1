-- Observed rows and the next 120 hours on calendar days, warm-up included.
-- uses: load_prices, load_calendar, series_origins
WITH hours AS (
    SELECT *, 0 AS step FROM load_prices
    UNION ALL
    SELECT series_id, origin + to_hours(step), NULL, 'pred', step::INT
    FROM (SELECT *, unnest(generate_series(1, 120)) AS step FROM series_origins)
)
SELECT * FROM hours JOIN load_calendar ON day_key = ts::DATE
