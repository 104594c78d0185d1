-- Highs and lows of the 10 and 20 rows that end 24 rows back.
-- uses: load_prices
SELECT
    series_id, ts, y,
    max(y) OVER w10 AS rolling_shift_24_max_10_y,
    min(y) OVER w10 AS rolling_shift_24_min_10_y,
    max(y) OVER w20 AS rolling_shift_24_max_20_y,
    min(y) OVER w20 AS rolling_shift_24_min_20_y
FROM load_prices
WINDOW
    w10 AS (PARTITION BY series_id ORDER BY ts ROWS BETWEEN 33 PRECEDING AND 24 PRECEDING),
    w20 AS (PARTITION BY series_id ORDER BY ts ROWS BETWEEN 43 PRECEDING AND 24 PRECEDING)
