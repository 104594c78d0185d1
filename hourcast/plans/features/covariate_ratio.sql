-- The gas price over the exchange rate on every frame row.
-- uses: model_frame
SELECT series_id, ts, gas_fx_ratio FROM model_frame
