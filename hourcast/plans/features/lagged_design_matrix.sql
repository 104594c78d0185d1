-- Labelled rows with their price lags and covariates.
-- uses: model_frame
SELECT
    series_id,
    ts,
    row_number() OVER w - 1 AS row_idx,
    y,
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
    lag(y, 1024) OVER w AS lag_1024_y,
    * EXCLUDE (series_id, ts, y, split, day_key, year)
FROM model_frame
WHERE split = 'train'
WINDOW w AS (PARTITION BY series_id ORDER BY ts)
QUALIFY row_idx >= 1024 AND y IS NOT NULL
