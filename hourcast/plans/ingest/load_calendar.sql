-- Each day's first valid calendar line as flags.
SELECT
    try_strptime(calendar_date, '%Y-%m-%d')::DATE AS day_key,
    (weekend_flag = 'Y')::INT AS is_weekend,
    (ramadan_flag = 'Y')::INT AS is_ramadan,
    (religious_day_flag_sk IS DISTINCT FROM 100)::INT AS is_religious_day,
    (national_day_flag_sk IS DISTINCT FROM 200)::INT AS is_national_day,
    (public_holiday_flag = 'Y')::INT AS is_public_holiday
FROM calendar_lines
WHERE strftime(day_key, '%Y-%m-%d') = calendar_date
    AND weekend_flag IN ('Y', 'N')
    AND ramadan_flag IN ('Y', 'N')
    AND public_holiday_flag IN ('Y', 'N')
QUALIFY row_number() OVER (PARTITION BY day_key ORDER BY line_no) = 1
