-- The position of every frame row in its series.
-- uses: frame_rows
SELECT series_id, ts, row_idx FROM frame_rows
