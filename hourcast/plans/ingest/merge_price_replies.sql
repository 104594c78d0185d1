-- The history after the replies, compared with the archive.
-- uses: newest_ticks, load_price_replies
SELECT
    series_id,
    ts,
    CASE WHEN tick_id IS NULL OR r.fetched_at >= t.fetched_at THEN r.y ELSE t.y END AS y,
    greatest(t.fetched_at, r.fetched_at) AS fetched_at,
    CASE
        WHEN tick_id IS NULL THEN 'inserted'
        WHEN r.fetched_at >= t.fetched_at AND r.y IS DISTINCT FROM t.y THEN 'changed'
        ELSE 'same'
    END AS outcome
FROM newest_ticks t FULL JOIN load_price_replies r USING (series_id, ts)
