-- The features of observed hours.
-- uses: clock_features
SELECT * FROM clock_features WHERE split = 'train'
