-- The fate of every raw row of the three large feeds.
-- uses: timed_ticks, timed_generation, timed_weather
WITH raw AS (
    SELECT
        'price_ticks' AS feed, tick_id AS id, series_id::VARCHAR AS subject, ts, fetched_at,
        [price] AS measures
    FROM timed_ticks
    UNION ALL
    SELECT 'generation_records', record_id, zone_id::VARCHAR, ts, fetched_at, [
        fueloil, black_coal, lignite, geothermal, natural_gas, river, dammed_hydro, biomass,
        import_coal, asphaltite_coal, wind, sun, import_export, wasteheat
    ]
    FROM timed_generation
    UNION ALL
    SELECT
        'weather_obs', obs_id, [latitude + 0, longitude + 0]::VARCHAR, ts, fetched_at,
        [air_temp, pres]
    FROM timed_weather
), fated AS (
    SELECT feed, CASE
        WHEN row_number() OVER (PARTITION BY feed, id) > 1 THEN 'repeat'
        WHEN ts IS NULL THEN 'rejected'
        WHEN ts < DATE '2021-01-01' THEN 'too_early'
        WHEN rank() OVER (PARTITION BY feed, subject, ts ORDER BY fetched_at DESC, id DESC) > 1
            THEN 'superseded'
        WHEN len([x FOR x IN measures IF isfinite(x)]) < len(measures) THEN 'incomplete'
        ELSE 'complete'
    END AS outcome
    FROM raw
), cells AS (
    SELECT
        feed,
        unnest(['repeat', 'rejected', 'too_early', 'superseded', 'incomplete', 'complete'])
            AS outcome
    FROM (SELECT unnest(['price_ticks', 'generation_records', 'weather_obs']) AS feed)
)
SELECT feed, outcome, count(fated.feed) AS n_rows
FROM cells LEFT JOIN fated USING (feed, outcome)
GROUP BY ALL
