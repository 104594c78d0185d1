-- Prices with their zone's generation 24 feed rows earlier.
-- uses: load_prices, load_generation
WITH lagged AS (
    SELECT
        zone_id,
        ts,
        lag(fueloil, 24) OVER w AS lag_24_fueloil,
        lag(black_coal, 24) OVER w AS lag_24_black_coal,
        lag(lignite, 24) OVER w AS lag_24_lignite,
        lag(geothermal, 24) OVER w AS lag_24_geothermal,
        lag(natural_gas, 24) OVER w AS lag_24_natural_gas,
        lag(river, 24) OVER w AS lag_24_river,
        lag(dammed_hydro, 24) OVER w AS lag_24_dammed_hydro,
        lag(biomass, 24) OVER w AS lag_24_biomass,
        lag(import_coal, 24) OVER w AS lag_24_import_coal,
        lag(asphaltite_coal, 24) OVER w AS lag_24_asphaltite_coal,
        lag(wind, 24) OVER w AS lag_24_wind,
        lag(sun, 24) OVER w AS lag_24_sun,
        lag(import_export, 24) OVER w AS lag_24_import_export,
        lag(wasteheat, 24) OVER w AS lag_24_wasteheat
    FROM load_generation
    WINDOW w AS (PARTITION BY zone_id ORDER BY ts)
)
SELECT series_id, ts, y, zone_id, lagged.* EXCLUDE (zone_id, ts)
FROM load_prices
LEFT JOIN price_series USING (series_id)
LEFT JOIN lagged USING (zone_id, ts)
