-- The correlation of every two columns over the rows that have both.
-- uses: frame_values
WITH pairs AS (
    SELECT a.feature AS col_a, b.feature AS col_b, a.x + 0 * b.x AS u, b.x + 0 * a.x AS v
    FROM frame_values a
    JOIN frame_values b
        ON a.series_id IS NOT DISTINCT FROM b.series_id AND a.ts IS NOT DISTINCT FROM b.ts
)
SELECT
    col_a,
    col_b,
    count(u) AS n_pairs,
    CASE WHEN min(u) < max(u) AND min(v) < max(v) THEN corr(u, v) END AS corr
FROM pairs
GROUP BY ALL
