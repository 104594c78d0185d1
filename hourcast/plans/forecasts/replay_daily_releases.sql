-- The same-hour baseline as of each of the three days before the newest, against the later prices.
-- uses: load_prices
WITH known AS (
    SELECT release::INT AS release, series_id, ts, y
    FROM (SELECT *, unnest([1, 2, 3]) AS release FROM load_prices)
    WHERE ts::DATE <= (SELECT max(ts)::DATE FROM load_prices) - (4 - release)::INT
), steps AS (
    SELECT release, series_id, origin, step, ceil(step / 24)::INT AS lead_day
    FROM (
        SELECT *, unnest(generate_series(1, 120)) AS step
        FROM (
            SELECT release, series_id, date_trunc('hour', max(ts)) AS origin
            FROM known GROUP BY ALL
        )
    )
), issued AS (
    SELECT s.release, s.series_id, lead_day, origin + to_hours(step) AS ts, y AS prediction
    FROM steps s
    LEFT JOIN known k
        ON k.release = s.release AND k.series_id = s.series_id
        AND k.ts = origin + to_hours(step - 24 * lead_day)
), compared AS (
    SELECT *, prediction - lag(prediction IGNORE NULLS) OVER by_release AS change
    FROM issued LEFT JOIN load_prices USING (series_id, ts)
    WINDOW by_release AS (PARTITION BY series_id, ts ORDER BY release)
)
SELECT
    release,
    series_id,
    lead_day,
    count(*) AS n_issued,
    count(prediction - y) AS n_scored,
    avg(prediction - y) AS bias,
    avg(abs(prediction - y)) AS mae,
    avg(abs(change)) AS revision
FROM compared
GROUP BY ALL
