-- The weather of every listed city.
-- uses: load_weather
SELECT zone_id, list_pos, ts, city, air_temp, pres
FROM zone_cities JOIN load_weather USING (latitude, longitude)
