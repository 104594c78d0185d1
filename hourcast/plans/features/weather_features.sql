-- Prices with their zone's weather, current and 1 and 11 rows earlier.
-- uses: load_prices, weather_wide
WITH lagged AS (
    SELECT
        *,
        lag(city1_temp, 1) OVER w AS lag_1_city1_temp,
        lag(city1_temp, 11) OVER w AS lag_11_city1_temp,
        lag(city1_pres, 1) OVER w AS lag_1_city1_pres,
        lag(city1_pres, 11) OVER w AS lag_11_city1_pres,
        lag(city2_temp, 1) OVER w AS lag_1_city2_temp,
        lag(city2_temp, 11) OVER w AS lag_11_city2_temp,
        lag(city2_pres, 1) OVER w AS lag_1_city2_pres,
        lag(city2_pres, 11) OVER w AS lag_11_city2_pres,
        lag(city3_temp, 1) OVER w AS lag_1_city3_temp,
        lag(city3_temp, 11) OVER w AS lag_11_city3_temp,
        lag(city3_pres, 1) OVER w AS lag_1_city3_pres,
        lag(city3_pres, 11) OVER w AS lag_11_city3_pres,
        lag(city4_temp, 1) OVER w AS lag_1_city4_temp,
        lag(city4_temp, 11) OVER w AS lag_11_city4_temp,
        lag(city4_pres, 1) OVER w AS lag_1_city4_pres,
        lag(city4_pres, 11) OVER w AS lag_11_city4_pres,
        lag(city5_temp, 1) OVER w AS lag_1_city5_temp,
        lag(city5_temp, 11) OVER w AS lag_11_city5_temp,
        lag(city5_pres, 1) OVER w AS lag_1_city5_pres,
        lag(city5_pres, 11) OVER w AS lag_11_city5_pres,
        lag(city6_temp, 1) OVER w AS lag_1_city6_temp,
        lag(city6_temp, 11) OVER w AS lag_11_city6_temp,
        lag(city6_pres, 1) OVER w AS lag_1_city6_pres,
        lag(city6_pres, 11) OVER w AS lag_11_city6_pres,
        lag(city7_temp, 1) OVER w AS lag_1_city7_temp,
        lag(city7_temp, 11) OVER w AS lag_11_city7_temp,
        lag(city7_pres, 1) OVER w AS lag_1_city7_pres,
        lag(city7_pres, 11) OVER w AS lag_11_city7_pres,
        lag(city8_temp, 1) OVER w AS lag_1_city8_temp,
        lag(city8_temp, 11) OVER w AS lag_11_city8_temp,
        lag(city8_pres, 1) OVER w AS lag_1_city8_pres,
        lag(city8_pres, 11) OVER w AS lag_11_city8_pres,
        lag(city9_temp, 1) OVER w AS lag_1_city9_temp,
        lag(city9_temp, 11) OVER w AS lag_11_city9_temp,
        lag(city9_pres, 1) OVER w AS lag_1_city9_pres,
        lag(city9_pres, 11) OVER w AS lag_11_city9_pres
    FROM weather_wide
    WINDOW w AS (PARTITION BY zone_id ORDER BY ts)
)
SELECT series_id, ts, y, zone_id, lagged.* EXCLUDE (zone_id, ts)
FROM load_prices
LEFT JOIN price_series USING (series_id)
LEFT JOIN lagged USING (zone_id, ts)
