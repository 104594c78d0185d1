-- The rates carried forward within each series.
-- uses: join_daily_covariates
SELECT
    series_id,
    ts,
    last_value(gas_price IGNORE NULLS) OVER w AS gas_price,
    last_value(fx_rate IGNORE NULLS) OVER w AS fx_rate
FROM join_daily_covariates
WINDOW w AS (PARTITION BY series_id ORDER BY ts)
