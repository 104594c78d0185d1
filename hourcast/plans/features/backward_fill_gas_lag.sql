-- The previous gas price, filled from each series' next known value.
-- uses: daily_covariate_lags
SELECT d.series_id, d.ts, k.lag_1_gas_price, k.ts AS source_ts
FROM daily_covariate_lags d
ASOF LEFT JOIN (SELECT * FROM daily_covariate_lags WHERE lag_1_gas_price IS NOT NULL) k
    ON d.series_id = k.series_id AND d.ts <= k.ts
