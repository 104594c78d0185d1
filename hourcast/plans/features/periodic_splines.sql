-- Cubic splines of the time of day and quadratic splines of the time of week.
-- uses: load_prices
WITH placed AS (
    SELECT *, hour(ts) + minute(ts) / 60 AS h, 24 * (isodow(ts) - 1) + h AS x FROM load_prices
), splined AS (
    SELECT series_id, ts, [
        if(d < 1, 4 - 6 * d ^ 2 + 3 * d ^ 3, greatest(2 - d, 0) ^ 3) / 6
        FOR d IN [abs((h - j + 3 + 24) % 24 - 2) FOR j IN range(24)]
    ] AS daily, [
        CASE WHEN d < 0.5 THEN 0.75 - d ^ 2 WHEN d < 1.5 THEN (1.5 - d) ^ 2 / 2 ELSE 0 END
        FOR d IN [abs((x / 24 - j + 2 + 7) % 7 - 1.5) FOR j IN range(7)]
    ] AS weekly
    FROM placed
)
SELECT
    series_id,
    ts,
    daily[1] AS hour_spline_0,
    daily[2] AS hour_spline_1,
    daily[3] AS hour_spline_2,
    daily[4] AS hour_spline_3,
    daily[5] AS hour_spline_4,
    daily[6] AS hour_spline_5,
    daily[7] AS hour_spline_6,
    daily[8] AS hour_spline_7,
    daily[9] AS hour_spline_8,
    daily[10] AS hour_spline_9,
    daily[11] AS hour_spline_10,
    daily[12] AS hour_spline_11,
    daily[13] AS hour_spline_12,
    daily[14] AS hour_spline_13,
    daily[15] AS hour_spline_14,
    daily[16] AS hour_spline_15,
    daily[17] AS hour_spline_16,
    daily[18] AS hour_spline_17,
    daily[19] AS hour_spline_18,
    daily[20] AS hour_spline_19,
    daily[21] AS hour_spline_20,
    daily[22] AS hour_spline_21,
    daily[23] AS hour_spline_22,
    daily[24] AS hour_spline_23,
    weekly[1] AS week_spline_0,
    weekly[2] AS week_spline_1,
    weekly[3] AS week_spline_2,
    weekly[4] AS week_spline_3,
    weekly[5] AS week_spline_4,
    weekly[6] AS week_spline_5,
    weekly[7] AS week_spline_6
FROM splined
