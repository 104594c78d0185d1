-- Nine cities side by side at the times of the first one that reports.
-- uses: city_weather
SELECT
    zone_id,
    ts,
    max(air_temp) FILTER (list_pos = 1) AS city1_temp,
    max(pres) FILTER (list_pos = 1) AS city1_pres,
    max(air_temp) FILTER (list_pos = 2) AS city2_temp,
    max(pres) FILTER (list_pos = 2) AS city2_pres,
    max(air_temp) FILTER (list_pos = 3) AS city3_temp,
    max(pres) FILTER (list_pos = 3) AS city3_pres,
    max(air_temp) FILTER (list_pos = 4) AS city4_temp,
    max(pres) FILTER (list_pos = 4) AS city4_pres,
    max(air_temp) FILTER (list_pos = 5) AS city5_temp,
    max(pres) FILTER (list_pos = 5) AS city5_pres,
    max(air_temp) FILTER (list_pos = 6) AS city6_temp,
    max(pres) FILTER (list_pos = 6) AS city6_pres,
    max(air_temp) FILTER (list_pos = 7) AS city7_temp,
    max(pres) FILTER (list_pos = 7) AS city7_pres,
    max(air_temp) FILTER (list_pos = 8) AS city8_temp,
    max(pres) FILTER (list_pos = 8) AS city8_pres,
    max(air_temp) FILTER (list_pos = 9) AS city9_temp,
    max(pres) FILTER (list_pos = 9) AS city9_pres
FROM city_weather
WHERE list_pos BETWEEN 1 AND 9
GROUP BY zone_id, ts
QUALIFY min(list_pos) = min(min(list_pos)) OVER (PARTITION BY zone_id)
