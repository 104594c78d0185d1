-- Every raw generation record with its wall-clock time, null if unreadable.
SELECT
    *,
    try_strptime(left(time_text, 19), '%Y-%m-%dT%H:%M:%S') AS parsed,
    CASE WHEN strftime(parsed, '%Y-%m-%dT%H:%M:%S') = left(time_text, 19) THEN parsed END AS ts
FROM generation_records
