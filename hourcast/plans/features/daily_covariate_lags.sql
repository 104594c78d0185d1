-- The five previous gas prices and exchange rates of each price hour.
-- uses: load_prices, load_gas_prices, load_fx_rates
WITH gas AS (
    SELECT
        day_key,
        lag(gas_price, 1) OVER w AS lag_1_gas_price,
        lag(gas_price, 2) OVER w AS lag_2_gas_price,
        lag(gas_price, 3) OVER w AS lag_3_gas_price,
        lag(gas_price, 4) OVER w AS lag_4_gas_price,
        lag(gas_price, 5) OVER w AS lag_5_gas_price
    FROM load_gas_prices
    WINDOW w AS (ORDER BY day_key)
), fx AS (
    SELECT
        day_key,
        lag(fx_rate, 1) OVER w AS lag_1_fx_rate,
        lag(fx_rate, 2) OVER w AS lag_2_fx_rate,
        lag(fx_rate, 3) OVER w AS lag_3_fx_rate,
        lag(fx_rate, 4) OVER w AS lag_4_fx_rate,
        lag(fx_rate, 5) OVER w AS lag_5_fx_rate
    FROM load_fx_rates
    WINDOW w AS (ORDER BY day_key)
)
SELECT series_id, ts, gas.* EXCLUDE (day_key), fx.* EXCLUDE (day_key)
FROM load_prices
LEFT JOIN gas ON gas.day_key = ts::DATE
LEFT JOIN fx ON fx.day_key = ts::DATE
