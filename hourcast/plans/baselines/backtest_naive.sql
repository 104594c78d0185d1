-- Fold scores of repeating the price 24 rows earlier.
-- uses: frame_rows, expanding_folds
SELECT
    series_id,
    fold,
    min(ts) AS val_start,
    count(y - yesterday) AS n_scored,
    avg(abs(y - yesterday) / greatest(abs(y), 2 ^ (-52))) AS mape,
    avg(mape) OVER (PARTITION BY series_id) AS cv_mape
FROM frame_rows JOIN expanding_folds USING (series_id, ts)
WHERE fold_role = 'validation'
GROUP BY series_id, fold
