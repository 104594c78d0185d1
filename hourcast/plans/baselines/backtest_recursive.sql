-- Scores of the lag-mean rule on three folds of 120, predicted one row at a time.
-- uses: frame_rows
WITH RECURSIVE walk AS (
    SELECT
        series_id,
        fold,
        list({'ts': ts, 'y': y, 'is_weekend': is_weekend} ORDER BY ts)
            FILTER (row_idx >= n - 120 * (3 - fold)) AS ahead,
        0 AS nth,
        list(y ORDER BY ts) FILTER (row_idx < n - 120 * (3 - fold)) AS known
    FROM (SELECT *, unnest([0, 1, 2]) AS fold FROM frame_rows)
    WHERE n > 360 AND row_idx < n - 120 * (2 - fold)
    GROUP BY series_id, fold
    UNION ALL
    SELECT series_id, fold, ahead, nth + 1, list_append(
        known,
        list_avg([
            known[-24], known[-48], known[-72], known[-96], known[-120], known[-144],
            known[-256], known[-400], known[-512], known[-724], known[-1024]
        ]) - 20 * ahead[nth + 1].is_weekend
    )
    FROM walk
    WHERE nth < 120
), predicted AS (
    SELECT series_id, fold, ahead[nth].ts AS ts, ahead[nth].y AS y, known[-1] AS prediction
    FROM walk
    WHERE nth > 0
)
SELECT
    series_id,
    fold,
    min(ts) AS val_start,
    count(y - prediction) AS n_scored,
    avg(abs(y - prediction) / greatest(abs(y), 2 ^ (-52))) AS mape,
    avg(mape) OVER (PARTITION BY series_id) AS cv_mape
FROM predicted
GROUP BY series_id, fold
