-- Holidays in the three and seven calendar rows after each price hour.
-- uses: load_prices, load_calendar
WITH counts AS (
    SELECT
        day_key,
        if(count(*) OVER w3 = 3, sum(is_ramadan) OVER w3, NULL)::INT
            AS ramadan_in_next_3_days,
        if(count(*) OVER w3 = 3, sum(is_public_holiday) OVER w3, NULL)::INT
            AS public_holiday_in_next_3_days,
        if(count(*) OVER w3 = 3, sum(is_religious_day) OVER w3, NULL)::INT
            AS religious_day_in_next_3_days,
        if(count(*) OVER w3 = 3, sum(is_national_day) OVER w3, NULL)::INT
            AS national_day_in_next_3_days,
        if(count(*) OVER w7 = 7, sum(is_ramadan) OVER w7, NULL)::INT
            AS ramadan_in_next_7_days,
        if(count(*) OVER w7 = 7, sum(is_public_holiday) OVER w7, NULL)::INT
            AS public_holiday_in_next_7_days,
        if(count(*) OVER w7 = 7, sum(is_religious_day) OVER w7, NULL)::INT
            AS religious_day_in_next_7_days,
        if(count(*) OVER w7 = 7, sum(is_national_day) OVER w7, NULL)::INT
            AS national_day_in_next_7_days
    FROM load_calendar
    WINDOW
        w3 AS (ORDER BY day_key ROWS BETWEEN 1 FOLLOWING AND 3 FOLLOWING),
        w7 AS (ORDER BY day_key ROWS BETWEEN 1 FOLLOWING AND 7 FOLLOWING)
)
SELECT series_id, ts, counts.* EXCLUDE (day_key)
FROM load_prices JOIN counts ON day_key = ts::DATE
