-- All rows with filled daily rates and time-of-day flags, after the warm-up.
-- uses: clock_features, load_gas_prices, load_fx_rates
WITH filled AS (
    SELECT
        c.*,
        last_value(gas_price IGNORE NULLS) OVER w AS gas_price,
        last_value(fx_rate IGNORE NULLS) OVER w AS fx_rate
    FROM clock_features c
    LEFT JOIN load_gas_prices USING (day_key)
    LEFT JOIN load_fx_rates USING (day_key)
    WINDOW w AS (PARTITION BY series_id ORDER BY ts)
)
SELECT
    *,
    gas_price / nullif(fx_rate, 0) AS gas_fx_ratio,
    (dayofweek < 5 AND hour BETWEEN 9 AND 17)::INT AS is_business_time,
    (hour BETWEEN 6 AND 9)::INT AS is_morning,
    (hour BETWEEN 10 AND 14)::INT AS is_noon,
    (hour BETWEEN 15 AND 21)::INT AS is_evening,
    (hour NOT BETWEEN 6 AND 21)::INT AS is_night
FROM filled
WHERE day_key >= DATE '2021-01-03'
