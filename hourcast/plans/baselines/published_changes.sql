-- The table after both runs against the table after the first.
-- uses: publish_forecasts, load_prices, series_origins
WITH first_run AS (
    SELECT
        o.series_id,
        origin::DATE AS origin_day,
        step::INT AS step,
        origin + to_hours(step) AS ts,
        y AS prediction,
        1 AS run_no
    FROM (SELECT *, unnest(generate_series(1, 120)) AS step FROM series_origins) o
    LEFT JOIN load_prices p
        ON p.series_id = o.series_id AND p.ts = origin + to_hours(step - 24 * ceil(step / 24)::INT)
)
SELECT
    series_id,
    origin_day,
    step,
    ts,
    a.prediction AS old_prediction,
    b.prediction AS new_prediction,
    CASE
        WHEN a.run_no IS NULL THEN 'added'
        WHEN b.run_no IS NULL THEN 'withdrawn'
        ELSE 'revised'
    END AS change
FROM first_run a FULL JOIN publish_forecasts b USING (series_id, origin_day, step, ts)
WHERE a.run_no IS NULL OR b.run_no IS NULL OR a.prediction IS DISTINCT FROM b.prediction
