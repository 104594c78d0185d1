-- The observed price and covariates, one value per row, and a blank row that names them all.
-- uses: model_frame
SELECT series_id, ts, feature, x
FROM (
    SELECT series_id, ts, COLUMNS(* EXCLUDE (series_id, ts, split, day_key, year))::DOUBLE
    FROM model_frame
    WHERE split = 'train'
    UNION ALL BY NAME
    SELECT NULL::BIGINT AS series_id
) UNPIVOT INCLUDE NULLS (x FOR feature IN (COLUMNS(* EXCLUDE (series_id, ts))))
