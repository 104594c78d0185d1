-- Each series' columns ranked by their correlation with the price.
-- uses: frame_values
WITH pairs AS (
    SELECT series_id, b.feature, a.x + 0 * b.x AS u, b.x + 0 * a.x AS v
    FROM frame_values a JOIN frame_values b USING (series_id, ts)
    WHERE a.feature = 'y'
), scores AS (
    SELECT
        series_id,
        feature,
        count(u) AS n_pairs,
        CASE WHEN min(u) < max(u) AND min(v) < max(v) THEN corr(u, v) END AS corr
    FROM pairs
    GROUP BY ALL
)
SELECT *, (row_number() OVER ranking)::INT AS corr_rank
FROM scores
WINDOW ranking AS (PARTITION BY series_id ORDER BY round(corr, 6) DESC NULLS LAST, feature)
