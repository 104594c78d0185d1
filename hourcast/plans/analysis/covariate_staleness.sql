-- The age of the filled gas price and exchange rate.
-- uses: series_hours, load_gas_prices, load_fx_rates
WITH ages AS (
    SELECT
        series_id,
        split,
        day_key - max(day_key) FILTER (gas_price IS NOT NULL) OVER w AS gas_price,
        day_key - max(day_key) FILTER (fx_rate IS NOT NULL) OVER w AS fx_rate
    FROM series_hours
    LEFT JOIN load_gas_prices USING (day_key)
    LEFT JOIN load_fx_rates USING (day_key)
    WINDOW w AS (PARTITION BY series_id ORDER BY ts)
    QUALIFY day_key >= DATE '2021-01-03'
)
SELECT
    series_id,
    split,
    covariate,
    count(*) FILTER (age = 0) AS n_fresh,
    count(*) FILTER (age > 0) AS n_filled,
    count(*) FILTER (age IS NULL) AS n_missing,
    max(age)::INT AS max_age_days
FROM ages UNPIVOT INCLUDE NULLS (age FOR covariate IN (gas_price, fx_rate))
GROUP BY ALL
