-- The observed label and covariates.
-- uses: model_frame
SELECT * EXCLUDE (split, day_key, year) FROM model_frame WHERE split = 'train'
