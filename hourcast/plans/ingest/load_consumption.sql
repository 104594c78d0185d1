-- The newest consumption of each zone and time.
WITH pairs AS (
    SELECT zone_id, reply_id, fetched_at, nth, times[nth] AS time_text, amounts[nth] AS amount
    FROM (SELECT *, generate_subscripts(times, 1) AS nth FROM consumption_replies)
    WHERE nth <= len(amounts)
), timed AS (
    SELECT
        *,
        try_strptime(left(time_text, 19), '%Y-%m-%dT%H:%M:%S') AS parsed,
        CASE WHEN strftime(parsed, '%Y-%m-%dT%H:%M:%S') = left(time_text, 19) THEN parsed END AS ts
    FROM pairs
)
SELECT zone_id, ts, CASE WHEN isfinite(amount) THEN amount END AS consumption
FROM timed
WHERE ts >= DATE '2021-01-01'
QUALIFY row_number() OVER (
    PARTITION BY zone_id, ts ORDER BY fetched_at DESC, reply_id DESC, nth DESC
) = 1
