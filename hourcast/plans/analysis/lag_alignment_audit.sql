-- How far each row lag is from the same number of hours.
-- uses: frame_rows
WITH lagged AS (
    SELECT *, unnest([24, 48, 72, 96, 120, 144, 256, 400, 512, 724, 1024]) AS lag_rows
    FROM frame_rows
    WHERE split = 'train'
), slips AS (
    SELECT a.series_id, lag_rows, date_diff('second', b.ts, a.ts) - 3600 * lag_rows AS slip
    FROM lagged a
    JOIN frame_rows b ON b.series_id = a.series_id AND b.row_idx = a.row_idx - lag_rows
)
SELECT
    series_id,
    lag_rows,
    count(*) AS n_pairs,
    count(*) FILTER (slip != 0) AS n_misaligned,
    min(slip) AS min_slip_seconds,
    max(slip) AS max_slip_seconds
FROM slips
GROUP BY ALL
