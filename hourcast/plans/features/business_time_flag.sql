-- Whether every price hour lies in weekday office hours.
-- uses: load_prices
SELECT
    series_id,
    ts,
    (isodow(ts) <= 5 AND hour(ts) BETWEEN 9 AND 17)::INT AS is_business_time
FROM load_prices
