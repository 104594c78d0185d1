-- The lag-mean rule, predicted strictly one row at a time.
-- uses: frame_rows
WITH RECURSIVE walk AS (
    SELECT
        series_id,
        list({'ts': ts, 'step': step, 'is_weekend': is_weekend} ORDER BY ts)
            FILTER (split = 'pred') AS ahead,
        0 AS nth,
        coalesce(list(y ORDER BY ts) FILTER (split = 'train'), []) AS known
    FROM frame_rows
    GROUP BY series_id
    UNION ALL
    SELECT series_id, ahead, nth + 1, list_append(
        known,
        list_avg([
            known[-24], known[-48], known[-72], known[-96], known[-120], known[-144],
            known[-256], known[-400], known[-512], known[-724], known[-1024]
        ]) - 20 * ahead[nth + 1].is_weekend
    )
    FROM walk
    WHERE nth < len(ahead)
)
SELECT series_id, ahead[nth].ts AS ts, ahead[nth].step AS step, known[-1] AS prediction
FROM walk
WHERE nth > 0
