-- The features of the next 120 hours.
-- uses: clock_features
SELECT * FROM clock_features WHERE split = 'pred'
