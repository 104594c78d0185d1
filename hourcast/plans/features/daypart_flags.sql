-- The part of the day of every price hour.
-- uses: load_prices
SELECT
    series_id,
    ts,
    (hour(ts) BETWEEN 6 AND 9)::INT AS is_morning,
    (hour(ts) BETWEEN 10 AND 14)::INT AS is_noon,
    (hour(ts) BETWEEN 15 AND 21)::INT AS is_evening,
    (hour(ts) NOT BETWEEN 6 AND 21)::INT AS is_night
FROM load_prices
