-- The times and prices of each reply, paired by position.
SELECT
    reply_id, series_id, fetched_at,
    (nth - 1)::INT AS position, times[nth] AS time_text, prices[nth] AS price
FROM (SELECT *, generate_subscripts(times, 1) AS nth FROM price_replies)
WHERE nth <= len(prices)
