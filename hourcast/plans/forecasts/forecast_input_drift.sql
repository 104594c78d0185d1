-- Each input on the day-ahead rows, against its values on the last fold's training samples.
-- uses: model_frame, series_origins
WITH lagged AS (
    SELECT
        * EXCLUDE (day_key, year),
        row_number() OVER w - 1 AS row_idx,
        count(*) FILTER (split = 'train') OVER (PARTITION BY series_id) AS n,
        lag(y, 24) OVER w AS lag_24_y,
        lag(y, 48) OVER w AS lag_48_y,
        lag(y, 72) OVER w AS lag_72_y,
        lag(y, 96) OVER w AS lag_96_y,
        lag(y, 120) OVER w AS lag_120_y,
        lag(y, 144) OVER w AS lag_144_y,
        lag(y, 256) OVER w AS lag_256_y,
        lag(y, 400) OVER w AS lag_400_y,
        lag(y, 512) OVER w AS lag_512_y,
        lag(y, 724) OVER w AS lag_724_y,
        lag(y, 1024) OVER w AS lag_1024_y
    FROM model_frame
    WINDOW w AS (PARTITION BY series_id ORDER BY ts)
),
used AS (
    SELECT
        series_id,
        split,
        COLUMNS(* EXCLUDE (series_id, split, ts, y, row_idx, n, origin))::DOUBLE
    FROM lagged JOIN series_origins USING (series_id)
    WHERE n > 1096 AND (
        split = 'pred' AND ts <= origin + INTERVAL 24 HOURS
        OR y IS NOT NULL AND row_idx >= 1024 AND row_idx < n - 24
    )
),
cells AS (
    FROM used UNPIVOT INCLUDE NULLS (x FOR feature IN (COLUMNS(* EXCLUDE (series_id, split))))
),
learned AS (
    SELECT
        series_id,
        feature,
        count(x) AS n_train,
        min(x) AS train_min,
        max(x) AS train_max,
        avg(x) AS mean,
        stddev_pop(x) AS deviation
    FROM cells
    WHERE split = 'train'
    GROUP BY ALL
)
SELECT
    series_id,
    feature,
    coalesce(n_train, 0) AS n_train,
    train_min,
    train_max,
    count(*) AS n_forecast,
    count(*) - count(x) AS n_missing,
    count(*) FILTER (x < train_min - 1e-9 OR x > train_max + 1e-9) AS n_outside,
    CASE WHEN train_max - train_min > 1e-9 THEN (avg(x) - mean) / deviation END AS mean_shift
FROM cells LEFT JOIN learned USING (series_id, feature)
WHERE split = 'pred'
GROUP BY series_id, feature, learned.n_train, train_min, train_max, mean, deviation
