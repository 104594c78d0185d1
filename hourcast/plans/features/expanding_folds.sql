-- The training and validation rows of three folds of 24.
-- uses: frame_rows
SELECT
    series_id, fold, ts, row_idx,
    CASE WHEN row_idx < n - 24 * (3 - fold) THEN 'train' ELSE 'validation' END AS fold_role
FROM (SELECT *, unnest([0, 1, 2]) AS fold FROM frame_rows)
WHERE n > 72 AND row_idx < n - 24 * (2 - fold)
