-- The calendar parts of every price hour.
-- uses: load_prices
SELECT
    series_id,
    ts,
    month(ts)::INT AS month,
    hour(ts)::INT AS hour,
    year(ts)::INT AS year,
    (isodow(ts) - 1)::INT AS dayofweek,
    quarter(ts)::INT AS quarter,
    day(ts)::INT AS day,
    week(ts)::INT AS weekofyear
FROM load_prices
