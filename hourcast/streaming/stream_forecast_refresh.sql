-- The mean of the same hour on each series' last six days, once all replies are in.
-- uses: merge_price_replies
WITH hours AS (
    SELECT series_id, date_trunc('hour', max(ts)) AS origin, unnest(range(1, 25))::INT AS step
    FROM merge_price_replies
    GROUP BY series_id
)
SELECT h.series_id, step, origin, origin + to_hours(step) AS ts, avg(y) AS prediction
FROM (SELECT *, unnest([1, 2, 3, 4, 5, 6]) AS back FROM hours) h
LEFT JOIN merge_price_replies p
    ON p.series_id = h.series_id AND p.ts = origin + to_hours(step - 24 * back)
GROUP BY ALL
