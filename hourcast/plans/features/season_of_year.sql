-- The season of every price hour.
-- uses: load_prices
SELECT
    series_id,
    ts,
    [1, 1, 2, 2, 2, 3, 3, 3, 4, 4, 4, 1][month(ts)] AS season
FROM load_prices
