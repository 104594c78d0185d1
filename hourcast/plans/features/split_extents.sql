-- The extent of each series' two splits.
-- uses: frame_rows
SELECT series_id, split, count(*) AS n_rows, min(ts) AS first_ts, max(ts) AS last_ts
FROM frame_rows
GROUP BY ALL
