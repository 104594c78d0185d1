-- Each day's first exchange rate line, numbered by date.
WITH first_lines AS (
    SELECT try_strptime(date_text, '%m/%d/%Y')::DATE AS day_key, price
    FROM fx_lines
    WHERE strftime(day_key, '%m/%d/%Y') = date_text
    QUALIFY row_number() OVER (PARTITION BY day_key ORDER BY line_no) = 1
)
SELECT
    day_key,
    CASE WHEN isfinite(price) THEN price END AS fx_rate,
    row_number() OVER (ORDER BY day_key) - 1 AS row_idx
FROM first_lines
