-- Two published runs, of which the later replaces the same series and origin day.
-- uses: load_prices, merge_price_replies
WITH histories AS (
    SELECT 1 AS run_no, 120 AS horizon, series_id, ts, y FROM load_prices
    UNION ALL
    SELECT 2, 24, series_id, ts, y FROM merge_price_replies
), origins AS (
    SELECT run_no, horizon, series_id, date_trunc('hour', max(ts)) AS origin
    FROM histories
    GROUP BY run_no, horizon, series_id
    QUALIFY run_no = max(run_no) OVER (PARTITION BY series_id, origin::DATE)
)
SELECT
    o.series_id,
    origin::DATE AS origin_day,
    step::INT AS step,
    origin + to_hours(step) AS ts,
    y AS prediction,
    o.run_no
FROM (SELECT *, unnest(generate_series(1, horizon)) AS step FROM origins) o
LEFT JOIN histories h
    ON h.run_no = o.run_no
    AND h.series_id = o.series_id
    AND h.ts = origin + to_hours(step - 24 * ceil(step / 24)::INT)
