-- Sine and cosine of every price hour's month and hour.
-- uses: load_prices
SELECT
    series_id,
    ts,
    sin(2 * pi() * month(ts) / 12) AS month_sin,
    cos(2 * pi() * month(ts) / 12) AS month_cos,
    sin(2 * pi() * hour(ts) / 24) AS day_sin,
    cos(2 * pi() * hour(ts) / 24) AS day_cos
FROM load_prices
