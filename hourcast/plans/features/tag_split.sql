-- The split and step of every frame row.
-- uses: frame_rows
SELECT series_id, ts, split, step FROM frame_rows
