-- The rule's forecast scored against the replies, per day of lead.
-- uses: recursive_forecast, load_price_replies
SELECT
    series_id,
    ceil(step / 24)::INT AS lead_day,
    count(*) AS n_forecast,
    count(y - prediction) AS n_scored,
    avg(abs(y - prediction)) AS mae,
    avg(abs(y - prediction) / greatest(abs(y), 2 ^ (-52))) AS mape
FROM recursive_forecast LEFT JOIN load_price_replies USING (series_id, ts)
GROUP BY ALL
