-- The observed prices that reach a model.
-- uses: frame_rows
SELECT series_id, ts, y FROM frame_rows WHERE split = 'train'
