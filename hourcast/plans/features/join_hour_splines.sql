-- The twelve hour splines of every price hour.
-- uses: load_prices
WITH splined AS (
    SELECT *, [
        if(d < 1, 4 - 6 * d ^ 2 + 3 * d ^ 3, greatest(2 - d, 0) ^ 3) / 6
        FOR d IN [abs((12 * hour(ts) / 23 - j + 3 + 12) % 12 - 2) FOR j IN range(12)]
    ] AS basis
    FROM load_prices
)
SELECT
    series_id,
    ts,
    basis[1] AS spline_0,
    basis[2] AS spline_1,
    basis[3] AS spline_2,
    basis[4] AS spline_3,
    basis[5] AS spline_4,
    basis[6] AS spline_5,
    basis[7] AS spline_6,
    basis[8] AS spline_7,
    basis[9] AS spline_8,
    basis[10] AS spline_9,
    basis[11] AS spline_10,
    basis[12] AS spline_11
FROM splined
