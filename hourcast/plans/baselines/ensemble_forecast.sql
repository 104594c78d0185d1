-- Three least-squares lines per series, each predicted one row at a time.
-- uses: frame_rows
WITH RECURSIVE lines AS (
    SELECT
        series_id,
        fold,
        avg(y) FILTER (is_sample) AS mean_y,
        CASE WHEN count(DISTINCT yesterday) FILTER (is_sample) > 1
            THEN regr_slope(y, yesterday) FILTER (is_sample) ELSE 0
        END AS b,
        mean_y - b * avg(yesterday) FILTER (is_sample) AS a
    FROM (
        SELECT *, row_idx < n - 24 * (3 - fold) AND y - yesterday IS NOT NULL AS is_sample
        FROM (SELECT *, unnest([0, 1, 2]) AS fold FROM frame_rows WHERE n > 1096)
    )
    GROUP BY series_id, fold
), ends AS (
    SELECT
        series_id,
        list(ts ORDER BY ts) FILTER (split = 'pred') AS ahead,
        list(y ORDER BY ts) FILTER (split = 'train') AS known
    FROM frame_rows
    WHERE row_idx >= n - 24
    GROUP BY series_id
), walk AS (
    SELECT series_id, fold, mean_y, a, b, ahead, 0 AS nth, known
    FROM lines JOIN ends USING (series_id)
    UNION ALL
    SELECT
        series_id, fold, mean_y, a, b, ahead, nth + 1,
        list_append(known, coalesce(a + b * known[-24], mean_y))
    FROM walk
    WHERE nth < len(ahead)
)
SELECT
    series_id,
    ahead[nth] AS ts,
    max(known[-1]) FILTER (fold = 0) AS pred_fold_0,
    max(known[-1]) FILTER (fold = 1) AS pred_fold_1,
    max(known[-1]) FILTER (fold = 2) AS pred_fold_2,
    avg(known[-1]) AS prediction
FROM walk
WHERE nth > 0
GROUP BY ALL
