-- The newest generation record of each zone and time.
-- uses: conform_columns
SELECT * EXCLUDE (fetched_at, record_id)
FROM conform_columns
QUALIFY row_number() OVER (PARTITION BY zone_id, ts ORDER BY fetched_at DESC, record_id DESC) = 1
