-- Means and deviations of the 10 and 20 rows that end 24 rows back.
-- uses: load_prices
SELECT
    series_id, ts, y,
    avg(y) OVER w10 AS rolling_shift_24_mean_10_y,
    stddev_samp(y) OVER w10 AS rolling_shift_24_std_10_y,
    avg(y) OVER w20 AS rolling_shift_24_mean_20_y,
    stddev_samp(y) OVER w20 AS rolling_shift_24_std_20_y
FROM load_prices
WINDOW
    w10 AS (PARTITION BY series_id ORDER BY ts ROWS BETWEEN 33 PRECEDING AND 24 PRECEDING),
    w20 AS (PARTITION BY series_id ORDER BY ts ROWS BETWEEN 43 PRECEDING AND 24 PRECEDING)
