-- Every usable generation record with the columns in use.
-- uses: timed_generation
SELECT
    zone_id,
    ts,
    CASE WHEN isfinite(fueloil) THEN fueloil END AS fueloil,
    CASE WHEN isfinite(black_coal) THEN black_coal END AS black_coal,
    CASE WHEN isfinite(lignite) THEN lignite END AS lignite,
    CASE WHEN isfinite(geothermal) THEN geothermal END AS geothermal,
    CASE WHEN isfinite(natural_gas) THEN natural_gas END AS natural_gas,
    CASE WHEN isfinite(river) THEN river END AS river,
    CASE WHEN isfinite(dammed_hydro) THEN dammed_hydro END AS dammed_hydro,
    CASE WHEN isfinite(biomass) THEN biomass END AS biomass,
    CASE WHEN isfinite(import_coal) THEN import_coal END AS import_coal,
    CASE WHEN isfinite(asphaltite_coal) THEN asphaltite_coal END AS asphaltite_coal,
    CASE WHEN isfinite(wind) THEN wind END AS wind,
    CASE WHEN isfinite(sun) THEN sun END AS sun,
    CASE WHEN isfinite(import_export) THEN import_export END AS import_export,
    CASE WHEN isfinite(wasteheat) THEN wasteheat END AS wasteheat,
    fetched_at,
    record_id
FROM timed_generation
WHERE ts >= DATE '2021-01-01'
