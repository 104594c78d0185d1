-- The hours that replies announce, as blank rows.
WITH timed AS (
    SELECT
        series_id,
        try_strptime(left(time_text, 19), '%Y-%m-%dT%H:%M:%S') AS parsed,
        CASE WHEN strftime(parsed, '%Y-%m-%dT%H:%M:%S') = left(time_text, 19) THEN parsed END AS ts
    FROM (SELECT series_id, unnest(times) AS time_text FROM price_replies)
)
SELECT DISTINCT series_id, ts, NULL::DOUBLE AS y, 'pred' AS split
FROM timed
WHERE ts >= DATE '2021-01-01'
