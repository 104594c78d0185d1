-- Observed and future hours together.
-- uses: load_prices, future_frame
SELECT * FROM load_prices UNION ALL SELECT * FROM future_frame
