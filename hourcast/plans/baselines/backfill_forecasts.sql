-- The mean of the same hour on six days, from every day on which a series has a row.
-- uses: load_prices
WITH hours AS (
    SELECT series_id, origin_day, origin_day + to_hours(unnest(range(24, 48))) AS ts
    FROM (SELECT DISTINCT series_id, ts::DATE AS origin_day FROM load_prices)
)
SELECT h.series_id, h.ts, origin_day, count(y)::INT AS n_inputs, avg(y) AS prediction
FROM (SELECT *, unnest([1, 2, 3, 4, 5, 6]) AS back FROM hours) h
LEFT JOIN load_prices p ON p.series_id = h.series_id AND p.ts = h.ts - to_days(back)
GROUP BY ALL
