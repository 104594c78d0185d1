-- The rates quoted on each hour's own day.
-- uses: series_hours, load_gas_prices, load_fx_rates
SELECT series_id, ts, gas_price, fx_rate
FROM series_hours
LEFT JOIN load_gas_prices USING (day_key)
LEFT JOIN load_fx_rates USING (day_key)
